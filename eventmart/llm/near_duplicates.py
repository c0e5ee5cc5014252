"""Near-duplicate detection using MinHash LSH with tensored banding.

Documents with identical shingle sets are deduplicated first. The rest become candidates if they share a bucket in any
hash table, and match if their full shingle sets are similar. Buckets are never expanded into all pairs or truncated:

1. Large near-duplicate groups and boilerplate would create a hot bucket in every table. These hot-key documents
   (``in_crowd``) are bucketed once by their rarest shingles instead (prefix filtering), which separates documents
   with little other overlap.
2. Each bucket member is compared with the pivot, the bucket's most representative member. This clusters a
   near-duplicate group of any size with a few comparisons per document.
3. Members still in different clusters are compared in bounded-size blocks, where a bitmap filter prunes nearly all
   non-matching pairs.

All three steps are exact: they lose no match that verifying every candidate pair would find.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    rebatch_by_key,
)
from eventmart.llm.components import connected_components, with_component_id
from eventmart.llm.frames import Keep, scratch_tables, unwrap_rows, wrap_rows
from eventmart.llm.shingles import (
    BandingConfig,
    are_similar,
    hash_shingles,
    may_be_similar,
    shingle_set,
    sketch,
)
from eventmart.sources.workspace import checkpoint_df

_EDGES_SCHEMA = "a long, b long"
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``.

    The default banding has a false negative rate of 1 in 11,000 at similarity 0.8, 1 in 300,000 at 0.85, and 1 in
    40 million at 0.9. ``block_rows`` is the number of bucket members per block, which bounds task memory.
    """

    threshold: float = 0.8
    words: int = 5
    banding: BandingConfig = BandingConfig()
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "The threshold must lie between 0.5 and 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The component id is the smallest id in the connected component, and that document is the one kept. Full texts
    are compared, and the threshold is inclusive. Texts that are null or have no words never match. Rows with the
    same id are each returned and treated as versions of one document. Rows with a null id skip matching and are
    kept with a null component. Empty input returns no rows, and extra columns are ignored.
    """
    texts = docs.select(
        exact_column(id_column).cast("long").alias("id"),
        exact_column(text_column).alias("text"),
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as persist:
        sketched = texts.select(
            "id", sketch(col("text"), config.words, config.banding).alias("sketch")
        )
        sketches = persist(sketched.select("id", "sketch.*"))
        unique_sketches = persist(_deduplicate_sketches(sketches))
        candidate_sketches = _find_lsh_candidates(
            unique_sketches, config, persist
        ).join(unique_sketches.select("id", "size", "parity"), "id")
        # Deduplicate so that a pair isn't verified once for every combination of its duplicate rows.
        candidates = persist(candidate_sketches.join(texts, "id").distinct())
        entries, hot_key_docs = _build_lsh_entries(candidates), candidates.filter(
            "in_crowd"
        )
        if not hot_key_docs.isEmpty():
            entries = entries.unionByName(
                _build_prefix_filter_entries(hot_key_docs, config, persist)
            )
        members = persist(_get_bucket_members(entries))

        pivot_pairs = members.filter("id != pivot").select(
            col("id").alias("a"), col("pivot").alias("b")
        )
        clusters = connected_components(
            _verify_pairs(pivot_pairs, candidates, config), persist
        )
        cross_cluster_matches = _verify_pairs(
            _find_cross_cluster_pairs(members, clusters, candidates, config, persist),
            candidates,
            config,
        )
        cluster_edges = with_component_id(
            with_component_id(cross_cluster_matches, clusters, "a", "a"),
            clusters,
            "b",
            "b",
        )
        merged_clusters = connected_components(cluster_edges, persist)

        canonical_ids = unique_sketches.select("digest", col("id").alias("original"))
        rows = sketches.select("id", "size", "digest").join(
            canonical_ids, "digest", "left"
        )
        rows = rows.withColumn(
            "node", when(col("id").isNotNull(), coalesce("original", "id"))
        )
        rows = with_component_id(
            with_component_id(rows, clusters, "node", "node"),
            merged_clusters,
            "node",
            "node",
        )
        groups = rows.select("id", "size", "node", col("id").eqNullSafe(col("node")))
        return checkpoint_df(
            groups.toDF("doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept, with their columns unchanged.

    If several rows share a kept id, the one whose text sorts last is retained. Ties are broken by a hash of the other
    columns, so the result is independent of row order. All rows with a null id are retained.
    """
    groups = near_duplicate_groups(
        docs, config, id_column=id_column, text_column=text_column
    )
    tiebreaker = struct(*map(exact_column, docs.drop(text_column).columns)).cast(
        "string"
    )
    rows = wrap_rows(
        docs, doc_id=exact_column(id_column).cast("long"), others=xxhash64(tiebreaker)
    )
    canonical_rows = rows.join(
        groups.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    version_window = Window.partitionBy("doc_id").orderBy(
        col("row")[text_column].desc(), "others"
    )
    deduplicated = canonical_rows.withColumn(
        "version", row_number().over(version_window)
    ).filter("version = 1")
    return unwrap_rows(deduplicated).union(
        docs.filter(exact_column(id_column).isNull())
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    agg_exprs = (first(name).alias(name) for name in ("size", "half_keys", "parity"))
    return (
        sketches.filter("size > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *agg_exprs)
    )


def _find_lsh_candidates(
    unique_sketches: DataFrame, config: SimilarityConfig, persist: Keep
) -> DataFrame:
    """Return documents that share half keys with other documents in both key sets, ``firsts`` and ``seconds``.

    ``in_crowd`` flags documents with a hot key (shared by more than ``block_rows`` documents) in both sets.
    ``typicality`` increases with key frequency, and its low bits break ties consistently across buckets.
    """
    keys = unique_sketches.select("id", posexplode("half_keys").alias("place", "key"))
    shared_keys = keys.join(
        persist(keys.groupBy("key").count().filter("count > 1")), "key"
    )
    in_first_set = col("place") < config.banding.half_keys
    is_hot_key = col("count") > config.block_rows
    half_key = struct("key", is_hot_key.alias("is_common"))
    frequency_score = F.sum(ceil(8 * log2("count")))
    doc_keys = shared_keys.groupBy("id").agg(
        collect_set(when(in_first_set, half_key)).alias("firsts"),
        collect_set(when(~in_first_set, half_key)).alias("seconds"),
        (
            bool_or(in_first_set & is_hot_key) & bool_or(~in_first_set & is_hot_key)
        ).alias("in_crowd"),
        (shiftleft(frequency_score, 40) + shiftrightunsigned(xxhash64("id"), 24)).alias(
            "typicality"
        ),
    )
    return doc_keys.filter("size(firsts) > 0 and size(seconds) > 0")


def _build_lsh_entries(candidates: DataFrame) -> DataFrame:
    """Assign documents to a bucket per LSH table. Hot-key documents don't rely on these to match each other."""
    return (
        candidates.withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .filter(~(col("first.is_common") & col("second.is_common")))
        .withColumns(
            {
                "bucket": xxhash64("first.key", "second.key"),
                "is_needed": ~col("in_crowd"),
            }
        )
        .select("bucket", "id", "typicality", "is_needed")
    )


def _build_prefix_filter_entries(
    hot_key_docs: DataFrame, config: SimilarityConfig, persist: Keep
) -> DataFrame:
    """Bucket hot-key documents by prefix filtering, so every similar pair collides on its rarest shared shingle.

    In ascending frequency order, both documents need enough shingles from that one on to reach the required overlap.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                hashes, sizes = hash_shingles(batch["text"][row_slice], config.words)
                exploded = (
                    batch[row_slice]
                    .drop_columns("text")
                    .take(lengths_to_parent_indices(sizes))
                )
                yield exploded.append_column("shingle", pa.array(hashes.view(np.int64)))

    schema = "id long, typicality long, size long, shingle long"
    shingles = hot_key_docs.select("id", "typicality", "size", "text").mapInArrow(
        explode_shingles, schema
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    shared_shingles = shingles.join(
        persist(shingle_stats.filter("count > 1")), "shingle"
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("id", "size").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    numerator, denominator = config.ratio.as_integer_ratio()
    prefix_filter = col("left") * denominator >= col("size") * numerator
    positional_filter = (
        col("left") * (denominator + numerator)
        >= (col("size") + col("smallest")) * numerator
    )
    prefixes = shared_shingles.withColumn("left", suffix_length).filter(
        prefix_filter & positional_filter
    )
    return persist(
        prefixes.select(
            col("shingle").alias("bucket"),
            "id",
            "typicality",
            lit(True).alias("is_needed"),
        )
    )


def _get_bucket_members(entries: DataFrame) -> DataFrame:
    """Return one row per ``id`` in each multi-member ``bucket``, with the bucket's ``pivot`` and ``population``.

    Near duplicates collide in most tables, so buckets with identical members are deduplicated.
    """
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("population"),
        bool_or("is_needed").alias("is_needed"),
        max_by("id", "typicality").alias("pivot"),
        bit_xor(xxhash64("id")).alias("roll"),
    )
    by_membership = buckets.filter("population > 1 and is_needed").groupBy(
        "pivot", "population", "roll"
    )
    return entries.select("bucket", "id").join(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roll"), "bucket"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``a``, ``b``) pairs whose exact Jaccard similarity meets the threshold."""

    def select_texts(side: str) -> DataFrame:
        return candidates.select(
            col("id").alias(side), col("text").cast("binary").alias(f"text_{side}")
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(lambda text: shingle_set(text, config.words))
        threshold = config.ratio
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"], strict=True)
            is_match = [
                are_similar(get_shingles(a.as_py()), get_shingles(b.as_py()), threshold)
                for a, b in text_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    return (
        pairs.distinct()
        .join(select_texts("a"), "a")
        .join(select_texts("b"), "b")
        .mapInArrow(verify, _EDGES_SCHEMA)
    )


def _find_cross_cluster_pairs(
    members: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    persist: Keep,
) -> DataFrame:
    """Return pairs that share a bucket, belong to different clusters and are not pruned by the similarity bounds."""
    non_pivots = members.filter("population > 2 and id != pivot").select("bucket", "id")
    clustered = persist(with_component_id(non_pivots, clusters, "id", "cluster"))
    block_counts = persist(_count_blocks(clustered, config.block_rows))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _filter_pairs_by_bitmap(tiles, config.ratio)
            for tiles in rebatch_by_key(batches, "tile", _BATCH_ROWS)
        )

    tiles = _replicate_to_tiles(
        clustered.join(block_counts, "bucket").join(
            candidates.select("id", "size", "parity"), "id"
        )
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, _EDGES_SCHEMA)
    )


def _count_blocks(clustered: DataFrame, block_rows: int) -> DataFrame:
    """Return each multi-cluster bucket's largest cluster (``home``) and the block counts inside and outside it."""
    buckets = (
        clustered.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("cluster", "count").alias("home"),
            F.max("count").alias("most"),
            F.sum("count").alias("total"),
        )
    )
    return buckets.filter("total > most").select(
        "bucket",
        "home",
        ceil(col("most") / block_rows).alias("home_blocks"),
        ceil((col("total") - col("most")) / block_rows).alias("stray_blocks"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` that pairs its ``block`` with a ``partner`` block.

    At least one block in each tile is from outside the bucket's largest cluster.
    """
    minority_blocks = col("stray_blocks")
    dominant_blocks = col("home_blocks")
    id_hash = xxhash64("id")
    is_minority = col("cluster") != col("home")
    block = when(is_minority, pmod(id_hash, minority_blocks)).otherwise(
        minority_blocks + pmod(id_hash, dominant_blocks)
    )
    partners = sequence(
        lit(0),
        when(is_minority, minority_blocks + dominant_blocks).otherwise(minority_blocks)
        - 1,
    )
    tile = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    ).alias("tile")
    replicated = members.withColumn("block", block).withColumn(
        "partner", explode(partners)
    )
    return replicated.select(
        tile, "block", "partner", "id", "cluster", "size", "parity"
    )


def _filter_pairs_by_bitmap(
    tiles: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Return the distinct cross-cluster pairs that pass the bitmap filter. The batch must contain complete tiles."""
    tiles = tiles.sort_by([("tile", "ascending"), ("block", "ascending")])
    keys, blocks, partners, ids, clusters, sizes = (
        tiles[name].to_numpy()
        for name in ("tile", "block", "partner", "id", "cluster", "size")
    )
    # In a single-block tile, pair each row with all later rows. Otherwise pair the lower block with the higher block.
    starts = np.searchsorted(keys, keys)
    ends = np.searchsorted(keys, keys, side="right")
    lower_offsets = lengths_to_offsets(blocks < partners)
    partner_starts = np.where(
        blocks == partners,
        np.arange(len(keys)) + 1,
        starts + lower_offsets[ends] - lower_offsets[starts],
    )
    pair_counts = np.where(blocks > partners, 0, ends - partner_starts)
    pairs = np.stack(
        [
            lengths_to_parent_indices(pair_counts),
            concat_ranges(partner_starts, pair_counts),
        ]
    )
    pairs = pairs[:, clusters[pairs[0]] != clusters[pairs[1]]]
    id_pairs = np.unique(
        np.sort(
            ids[pairs[:, may_be_similar(pairs, sizes, tiles["parity"], threshold)]],
            axis=0,
        ),
        axis=1,
    )
    return pa.record_batch({"a": id_pairs[0], "b": id_pairs[1]})
