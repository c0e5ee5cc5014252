"""Predefined corpus jobs: ``(spark, tables_dir) -> DataFrame`` functions over ``documents`` and ``embeddings``.

Jobs that can be expressed in plain SQL are followed by a constant with the reference query (DuckDB dialect). Only
the tests run these queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from eventmart.llm.language import fit_language_model, identify_languages
from eventmart.llm.mixing import MixtureLevel, MixtureConfig, mix_to_weights
from eventmart.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from eventmart.llm.packing import pack_documents
from eventmart.llm.personal_data import CORE_RECOGNIZERS, personal_data_spans
from eventmart.llm.repeats import remove_duplicate_substrings
from eventmart.llm.secret_scan import GENERIC_RULES, secret_spans
from eventmart.llm.tokens import broadcast_vocabulary, token_count
from eventmart.llm.top_k import quantize_vector, top_inner_products
from eventmart.sources.tables import table_path
from eventmart.sources.workspace import checkpoint_df, tune_shuffle_partitions

# Default mixture: sources per curated domain (unlisted sources count as web) and target weights.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "encyclopedias": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "encyclopedias": 0.15, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain in the default mixture."""
    return coalesce(
        *(
            when(source.isin(*names), domain)
            for domain, names in DOMAIN_SOURCES.items()
        ),
        lit("web"),
    )


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the default mixture hierarchy: weighted domains, then weighted languages, then equally weighted sources."""
    return [
        MixtureLevel(source_to_domain(col("source")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def training_token_count(spark: SparkSession) -> Column:
    """Count a document's training tokens, including the end-of-document token."""
    return token_count(col("text"), broadcast_vocabulary(spark)) + 1


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the corpus to the default mixture, using its total token count as the budget.

    Returns one row per sampled copy of a document, with at most three copies each.
    """
    docs_df = read_documents(spark, tables_dir).withColumn(
        "domain", source_to_domain(col("source"))
    )
    token_counts_df = checkpoint_df(
        docs_df.select(
            "doc_id",
            "domain",
            "lang",
            "source",
            training_token_count(spark).alias("n_tokens"),
        )
    )
    return mix_to_weights(
        token_counts_df,
        MixtureConfig(build_mixture_levels(), max_epochs=3),
        col("n_tokens"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each piece's position and a checksum of its token ids."""
    pieces_df = pack_documents(read_documents(spark, tables_dir), window=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on five-word shingles."""
    with tune_shuffle_partitions(spark, table_path(tables_dir, "documents")):
        return near_duplicate_groups(
            read_documents(spark, tables_dir), SimilarityConfig(threshold=0.85, words=5)
        )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 85 * (p.n + q.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs_df = read_documents(spark, tables_dir).select(
        "doc_id", is_held_out, "text", "lang"
    )
    model = fit_language_model(docs_df.filter(~col("held_out")))
    return identify_languages(docs_df.drop("lang"), model).drop("text")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the secrets detected in each document, with counts and a digest for the generic kinds."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        read_documents(spark, tables_dir), secret_spans(col("text")), kinds
    )


def personal_data_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the PII detected in each document, with counts and a digest for the core kinds."""
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return _build_span_report(
        read_documents(spark, tables_dir), personal_data_spans(col("text")), kinds
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized to steps of 1/64."""
    embeddings_df = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", quantize_vector(col("embedding"), 64).alias("vector")
    )
    with tune_shuffle_partitions(spark, table_path(tables_dir, "embeddings")):
        return top_inner_products(
            vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
        )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove substrings of at least 400 bytes that repeat anywhere in the corpus.

    Returns removal statistics and a digest of the remaining content for each document.
    """
    with tune_shuffle_partitions(spark, table_path(tables_dir, "documents")):
        deduplicated_df = remove_duplicate_substrings(
            read_documents(spark, tables_dir).select("doc_id", "text"), min_bytes=400
        )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _build_span_report(
    docs_df: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and a list of all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return docs_df.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
