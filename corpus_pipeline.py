"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, including extra columns with arbitrary names. Texts are never truncated, and every
stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from eventmart.llm.frames import scratch_tables
from eventmart.llm.jobs import (
    build_mixture_levels,
    read_documents,
    training_token_count,
)
from eventmart.llm.language import fit_language_model, filter_by_language_score
from eventmart.llm.mixing import MixtureConfig, apply_mixture, plan_mixture
from eventmart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from eventmart.llm.packing import pack_documents
from eventmart.llm.personal_data import redact_pii
from eventmart.session import build_session
from eventmart.sources.tables import table_path
from eventmart.sources.workspace import make_unique_path, tune_shuffle_partitions

MIN_LANGUAGE_SCORE = 0.65
MIXTURE_TOKEN_FRACTION = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents with a low language score.

    Also drops texts that are null, contain no letters or tie between two languages. A missing ``lang`` is filled in,
    and duplicate rows get the same result.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Rows with no id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, words=5))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholder tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep 80% of the tokens by downsampling domains, languages and sources that exceed their target weight.

    Samples without replacement so that ``doc_id`` remains a key. A null language or source forms its own group, null
    text counts as one token, and duplicate rows are kept or dropped together.
    """
    config = MixtureConfig(
        build_mixture_levels(), share=MIXTURE_TOKEN_FRACTION, max_epochs=1
    )
    return apply_mixture(
        docs,
        plan_mixture(docs, config, training_token_count(spark)),
        config,
        epoch_column=None,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, returning one row per chunk with its token ids and checksum.

    Null or empty text produces only the end-of-document token.
    """
    chunks = pack_documents(docs, window=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage is materialized as Parquet under ``spark.checkpoint.dir`` and read back. Only the final output is
    retained. If ``output_dir`` is given, the final output is written there; the directory must not already exist.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    output_path = output_dir or make_unique_path(spark, last_name)
    with tune_shuffle_partitions(
        spark, table_path(sf_dir, "documents")
    ), scratch_tables(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline from the command line, or with ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        print(
            f"Packed {run(spark, args.tables, args.output).count()} pieces into {args.output}"
        )


if __name__ == "__main__":
    main()
