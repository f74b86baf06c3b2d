"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Exact duplicates are reduced to one representative. Documents whose sketches match in a band share a
bucket. Buckets are never expanded into all pairs: members are verified against the most central
one, the pivot, which resolves nearly all buckets. In the rest, members may be similar to each other
but not to the pivot. To avoid missing these links, the documents are regrouped by their rarest
shingles, one of which any two linked sets must share (prefix filtering). They are then compared
with further pivots until the remaining members of a group are connected or provably dissimilar.

Intermediate tables are stored as Parquet. Most are small and read several times, and a checkpoint
would store them uncompressed and launch one task per shuffle partition on every read.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    nvl,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from seriesforge.llm.batches import band_keys, apply_arrow_udf, sanitize_text, to_lists
from seriesforge.llm.components import find_connected_components
from seriesforge.llm.sketches import compute_fast_sketches, shingle_hashes, shingle_set
from seriesforge.llm.skew import (
    HotKeys,
    broadcast_if_small,
    top_ranks_per_group,
    find_hot_keys,
    lookup_join,
    salted_join,
    with_salt,
)
from seriesforge.workspace import materialise_as_parquet

# Hot buckets are detected on a 1-in-N sample of documents. This only affects load balancing.
_CANDIDATE_DETECTION_STEP = 32
_CENTRES_PER_DOCUMENT = 2
_PIVOT_GROWTH = 32
# Up to this rank, Spark applies the window group limit before the shuffle.
_MAX_PIVOTS = 999


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets reach ``percent`` Jaccard similarity.

    With the default bands, a pair at exactly 75% shares no bucket with a probability of about 2e-6.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` common elements meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        total_size = size.cast("long") + other_size
        return (100 + self.percent) * overlap >= self.percent * total_size


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    within: str | None = None,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words have no shingles and no links. Rows with a null id are excluded.
    Rows with the same id count as one document; if their texts differ, the one with the most
    shingles is used. Texts are not truncated. Links are verified on words, while ``n_shingles``
    counts 64-bit hashes. If ``within`` names a column, only documents with the same value in it are
    compared. All other columns except ``doc_id`` and ``text`` are ignored.
    """
    scope = xxhash64(within) if within else lit(0)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", sanitize_text("text").alias("text"), scope.alias("scope")
    )
    sketches = materialise_as_parquet(_compute_sketches(texts, similarity), "sketches")
    exact_duplicates = _find_exact_duplicates(sketches)
    representatives = sketches.join(
        broadcast_if_small(exact_duplicates), "doc_id", "left_anti"
    )
    roots = _find_components(representatives, texts.drop("scope"), similarity)

    original_roots = roots.toDF("original", "root")
    duplicate_roots = lookup_join(
        exact_duplicates, original_roots, ["original"], ["doc_id"], "left"
    )
    all_roots = duplicate_roots.select("doc_id", coalesce("root", "original")).union(
        roots
    )
    component = coalesce("root", "doc_id")
    return sketches.join(all_roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near-duplicates, keeping rows with their group's smallest id or a null id unchanged."""
    duplicates = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(materialise_as_parquet(duplicates, "dropped"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each id's ``scope``, ``n_shingles``, text ``digest`` and LSH ``buckets``."""

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        hashes, counts = shingle_hashes(batch, similarity.shingle_words)
        non_empty_sketches = compute_fast_sketches(
            hashes, counts, similarity.bands * similarity.band_rows
        )[counts > 0]
        keys = band_keys(non_empty_sketches, similarity.bands).view(np.int64).ravel()
        buckets = to_lists(keys, np.where(counts > 0, similarity.bands, 0))
        return pa.StructArray.from_arrays([counts, buckets], ["n_shingles", "buckets"])

    return_type = "struct<n_shingles: bigint, buckets: array<bigint>>"
    sketches = texts.select(
        "doc_id",
        "scope",
        _text_digest().alias("digest"),
        apply_arrow_udf(
            texts.sparkSession, sketch_batch, return_type, col("text")
        ).alias("sketch"),
    ).select("doc_id", "scope", "digest", "sketch.*")
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("n_shingles"), "digest")
    ranked = sketches.withColumn("place", row_number().over(dedup_window))
    return ranked.filter("place = 1").drop("place")


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to its ``original``, the smallest id with the same text."""
    dedup_keys = ["scope", "digest"]
    non_empty_docs = sketches.filter("n_shingles > 0").select("doc_id", *dedup_keys)
    groups = non_empty_docs.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("original"), _count()
    )
    groups = materialise_as_parquet(groups.filter("count > 1"), "originals")
    members = lookup_join(
        non_empty_docs,
        groups,
        dedup_keys,
        ["doc_id"],
        hot=find_hot_keys(groups, dedup_keys),
    )
    return materialise_as_parquet(
        members.filter("doc_id > original").select("doc_id", "original"), "copies"
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return connected components (``node``, ``root``) of verified links between distinct texts."""
    members, hot = _build_band_buckets(sketches)
    # The source of a group of edited copies falls in its largest buckets, making it the best pivot.
    centrality = members.groupBy("doc_id").agg((-F.sum("count")).alias("turn"))
    candidates = broadcast_if_small(
        materialise_as_parquet(
            centrality.join(sketches.drop("buckets"), "doc_id"), "known"
        )
    )
    texts = texts.join(candidates, "doc_id").filter(_text_digest() == col("digest"))
    texts = texts.select("doc_id", "scope", "text").dropDuplicates(["doc_id"])
    texts = materialise_as_parquet(texts, "candidate-texts")

    members = members.join(candidates, "doc_id").selectExpr(
        "bucket",
        "doc_id",
        "turn",
        "n_shingles",
        "n_shingles AS shareable",
        "doc_id AS component",
    )
    links, members = _link_to_centres(members, hot, texts, similarity)
    roots = find_connected_components(links)
    unresolved = (
        _find_unresolved_members(members, roots, hot, similarity)
        .select("doc_id", "component")
        .distinct()
    )
    if (unresolved := materialise_as_parquet(unresolved, "undecided")).isEmpty():
        return roots

    members, hot = _build_shingle_buckets(unresolved, texts, similarity)
    pivot_count = 1
    while not (
        members := materialise_as_parquet(
            _find_unresolved_members(members, roots, hot, similarity), "open"
        )
    ).isEmpty():
        pivot_count = min(pivot_count * _PIVOT_GROWTH, _MAX_PIVOTS)
        pivots, pairs = _generate_pivot_pairs(members, pivot_count, hot, similarity)
        links = _verified(pairs, texts, similarity)
        if not links.isEmpty():
            roots = find_connected_components(roots.union(links))
        members = members.join(pivots, ["bucket", "doc_id"], "left_anti")
    return roots


def _build_band_buckets(sketches: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return members of shared buckets with an approximate bucket ``count``, and the hot keys."""
    memberships = _explode_buckets(sketches, "buckets").select("doc_id", "bucket")
    sampled_buckets = memberships.filter(
        F.hash("doc_id") % _CANDIDATE_DETECTION_STEP == 0
    ).groupBy("bucket")
    estimated_sizes = sampled_buckets.agg(
        (F.count("*") * _CANDIDATE_DETECTION_STEP).alias("count")
    )
    hot = find_hot_keys(estimated_sizes, ["bucket"])
    count = F.count("*").over(Window.partitionBy("bucket", "_slice")) * col("_slices")
    members = with_salt(memberships, ["bucket"], ["doc_id"], hot).withColumn(
        "count", count
    )
    return (
        materialise_as_parquet(
            members.filter("count > 1").select("bucket", "doc_id", "count"), "members"
        ),
        hot,
    )


def _build_shingle_buckets(
    docs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, HotKeys]:
    """Bucket documents by their rarest shingles and return the members and hot keys.

    If a shingle is the rarest that two documents share, their overlap is limited to that shingle
    and more frequent ones. ``shareable`` holds this upper bound per document and bucket. Shingles
    confined to one component are ignored, which prunes large groups of documents that have only a
    passage in common.
    """

    def hash_shingles(batch: pa.Array) -> pa.ListArray:
        hashes, counts = shingle_hashes(batch, similarity.shingle_words)
        return to_lists(hashes.view(np.int64), counts)

    component_sizes = materialise_as_parquet(
        docs.groupBy("component").agg(F.count("*").alias("turn")), "turns"
    )
    docs = broadcast_if_small(
        lookup_join(docs, component_sizes, ["component"], ["doc_id"])
    )
    shingles = apply_arrow_udf(
        docs.sparkSession, hash_shingles, "array<bigint>", col("text")
    ).alias("set")
    shingle_sets = materialise_as_parquet(
        texts.join(docs, "doc_id").select(*docs.columns, "scope", shingles), "shingles"
    )
    memberships = _explode_buckets(
        shingle_sets.withColumn("n_shingles", F.size("set")), "set"
    )
    shared_shingles = (
        memberships.groupBy("bucket")
        .agg(_count(), _has_multiple_components())
        .filter("is_mixed")
    )
    shared_shingles = materialise_as_parquet(
        shared_shingles.drop("is_mixed"), "shared-shingles"
    )
    hot = find_hot_keys(shared_shingles, ["bucket"])

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    members = lookup_join(memberships, shared_shingles, ["bucket"], ["doc_id"], hot=hot)
    members = members.withColumn("shareable", row_number().over(frequency_window))
    can_reach_threshold = similarity.is_reached(
        col("shareable"), col("n_shingles"), col("shareable")
    )
    return (
        materialise_as_parquet(
            members.filter(can_reach_threshold).drop("count"), "members"
        ),
        hot,
    )


def _explode_buckets(docs: DataFrame, keys_col: str) -> DataFrame:
    """Explode ``keys_col`` into one row per key, combined with the scope to form a ``bucket``."""
    exploded = docs.withColumn("bucket", explode(keys_col))
    return exploded.withColumn("bucket", expr("bucket ^ scope")).drop(keys_col, "scope")


def _link_to_centres(
    members: DataFrame, hot: HotKeys, texts: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's verified links to its most central pivots, and the remaining members.

    A pivot is removed from its bucket only if it was compared with all the other members.
    """
    pivots, pairs = _generate_pivot_pairs(
        members.withColumn("waits", lit(False)), 1, hot, similarity
    )
    pivot_rank = dense_rank().over(
        Window.partitionBy("doc_id").orderBy("pivot_turn", "pivot_id")
    )
    pairs = materialise_as_parquet(
        pairs.withColumn("is_chosen", pivot_rank <= _CENTRES_PER_DOCUMENT), "pairs"
    )
    incomplete_buckets = pairs.filter("NOT is_chosen").select("bucket").distinct()
    completed_pivots = pivots.join(incomplete_buckets, "bucket", "left_anti")
    links = _verified(pairs.filter("is_chosen"), texts, similarity)
    return links, members.join(completed_pivots, ["bucket", "doc_id"], "left_anti")


def _generate_pivot_pairs(
    members: DataFrame, count: int, hot: HotKeys, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``count`` pivots per bucket, ranked by ``turn``, and their candidate pairs."""
    pivot_order = ["turn", "doc_id"]
    pivots = materialise_as_parquet(
        top_ranks_per_group(members.filter("NOT waits"), "bucket", pivot_order, count),
        "pivots",
    )
    pivot_lookup = pivots.select(
        "bucket", struct(*members.drop("bucket").columns).alias("pivot")
    )
    can_reach_threshold = similarity.is_reached(
        least("shareable", "pivot.shareable"),
        col("n_shingles"),
        col("pivot.n_shingles"),
    )
    pairs = (
        salted_join(members, pivot_lookup, ["bucket"], ["doc_id"], hot=hot)
        .filter("waits OR (turn, doc_id) > (pivot.turn, pivot.doc_id)")
        .filter((col("component") != col("pivot.component")) & can_reach_threshold)
        .selectExpr(
            "bucket", "doc_id", "pivot.doc_id AS pivot_id", "pivot.turn AS pivot_turn"
        )
    )
    return pivots, pairs


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs that meet the threshold, comparing full word shingle sets, not hashes."""

    def compute_overlap(pivot_texts: pa.Array, member_texts: pa.Array) -> pa.Array:
        sizes = []
        cached_text = None
        pivot_shingles = set()
        for pivot_text, text in zip(
            pivot_texts.to_pylist(), member_texts.to_pylist(), strict=True
        ):
            if pivot_text != cached_text:
                cached_text = pivot_text
                pivot_shingles = shingle_set(pivot_text, similarity.shingle_words)
            member_shingles = shingle_set(text, similarity.shingle_words)
            sizes.append(
                [
                    len(pivot_shingles & member_shingles),
                    len(pivot_shingles),
                    len(member_shingles),
                ]
            )
        return pa.array(sizes, pa.list_(pa.int64()))

    pairs = materialise_as_parquet(
        pairs.select("doc_id", "pivot_id").distinct(), "pairs"
    )
    text_pairs = salted_join(
        texts.join(broadcast_if_small(pairs), "doc_id"),
        texts.selectExpr("doc_id AS pivot_id", "text AS pivot_text"),
        ["pivot_id"],
        ["doc_id"],
        hot=find_hot_keys(pairs.groupBy("pivot_id").count(), ["pivot_id"]),
    )
    binary_cols = (col(name).cast("binary") for name in ("pivot_text", "text"))
    sizes = apply_arrow_udf(
        pairs.sparkSession, compute_overlap, "array<bigint>", *binary_cols
    )
    overlaps = text_pairs.select("doc_id", "pivot_id", sizes.alias("sizes"))
    meets_threshold = similarity.is_reached(*(col("sizes")[i] for i in range(3)))
    return materialise_as_parquet(
        overlaps.filter(meets_threshold).drop("sizes"), "links"
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, hot: HotKeys, similarity: SimilaritySettings
) -> DataFrame:
    """Update each member's component and return those that may link to another in their bucket.

    A bucket's largest component is flagged ``waits`` and excluded from pivot selection: once all
    other members have been pivots, no comparisons remain.
    """
    members_with_roots = members.join(
        broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
    )
    members = materialise_as_parquet(
        members_with_roots.withColumn("component", nvl("root", "doc_id")).drop("root"),
        "rooted",
    )
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_components(),
        F.min("n_shingles").alias("smallest"),
        max_by("component", "turn").alias("largest_component"),
    )
    candidates = salted_join(
        members, bucket_stats.filter("is_mixed"), ["bucket"], ["doc_id"], hot=hot
    )
    can_reach_threshold = similarity.is_reached(
        col("shareable"), col("n_shingles"), col("smallest")
    )
    in_largest_component = col("component") == col("largest_component")
    return candidates.filter(can_reach_threshold).select(
        *members.drop("waits").columns, in_largest_component.alias("waits")
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_mixed")


def _count() -> Column:
    return F.count("*").alias("count")
