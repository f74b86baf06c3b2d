"""Source mixing to target weights by capped water-filling, using only Spark SQL functions.

Sizes are word counts. Each document is repeated once per full epoch of its source. For the final,
fractional epoch, documents are sampled in a seeded random order until the total is closest to the
target, so each source deviates from its target by at most half a document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from seriesforge.functions.projection import aggregate
from seriesforge.llm.skew import find_hot_keys, lookup_join
from seriesforge.workspace import materialise, materialise_as_parquet

# The random order is split into 2 ** 12 strata. Only the stratum containing the cutoff is sorted.
_STRATUM_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus size, capped at ``max_epochs`` per source.

    ``weights`` maps sources (None for null) to weights; unlisted sources get weight 0. A sequence
    of weights is instead assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def with_repeats(docs: DataFrame, mix: MixSettings) -> DataFrame:
    """Add each document's ``size`` and ``repeats``, and its source's ``source_size`` and ``target``.

    Null text has size 0, and a null source is treated as a regular source. Sources with no words
    or zero weight are not sampled. If all sources reach their cap, the mix stays below its budget.
    Duplicate rows are counted separately, and rows with the same ``doc_id`` (or the same text, if
    the id is null) are sampled together. The result depends on the seed but not on partitioning.
    """
    fallback_key = when(col("doc_id").isNull(), col("text"))
    hashed_docs = docs.select(
        struct("*").alias("row"),
        struct(isnull("source").alias("is_null"), col("source").alias("name")).alias(
            "key"
        ),
        xxhash64(lit(mix.seed), "doc_id", fallback_key).alias("draw"),
        _word_count("text").alias("size"),
    )
    doc_sizes = materialise_as_parquet(hashed_docs.drop("row"), "sizes")
    totals = aggregate(
        doc_sizes, ["key"], {"source_size": "sum(size)", "count": "count(*)"}
    )
    sources = _with_targets(_with_weights(totals, mix.weights), mix)
    plan = materialise(_with_cutoffs(sources, doc_sizes))

    joined = lookup_join(
        hashed_docs, plan, ["key"], ["draw"], hot=find_hot_keys(plan, ["key"])
    )
    in_last_epoch = coalesce(col("draw") <= col("cutoff"), lit(False))
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    row = row.withField("repeats", col("epochs") + in_last_epoch.cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def mix_documents(docs: DataFrame, mix: MixSettings) -> DataFrame:
    """Return the mixed corpus, replicating each row unchanged by its ``with_repeats`` count."""
    packed = docs.select("doc_id", "source", "text", struct("*").alias("original"))
    copies = array_repeat("original", col("repeats").cast("int"))
    return with_repeats(packed, mix).select(inline(copies))


def _word_count(text_col: str) -> Column:
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("key.name").eqNullSafe(k), float(w)) for k, w in weights.items()
        )
        return materialise(sources.withColumn("weight", coalesce(*cases, lit(0.0))))

    # There may be millions of sources, so row numbers are computed per range partition.
    partitioned = materialise_as_parquet(
        sources.repartitionByRange("key").withColumn("part", spark_partition_id()),
        "sources",
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = partitioned.groupBy("part").count().select("part", offset.alias("before"))
    index = (
        col("before") + row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    )
    weight = get(lit([float(w) for w in weights]), (index % len(weights)).cast("int"))
    weighted = partitioned.join(broadcast(offsets), "part").withColumn("weight", weight)
    return materialise(weighted.drop("part", "before"))


def _with_targets(sources: DataFrame, mix: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(mix.max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * mix.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        (next_level,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _with_cutoffs(sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add full ``epochs`` and ``cutoff``, the fractional epoch's highest draw (null if none)."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumn("epochs", epochs)
    remainders = sources.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    shift = 64 - _STRATUM_BITS
    stratified = doc_sizes.withColumn("stratum", shiftright("draw", shift))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    strata = stratified.groupBy("key", "stratum").agg(F.sum("size").alias("size"))
    stratum_remainders = strata.join(remainders, "key").withColumn(
        "rest", col("rest") - sum_preceding_words("stratum")
    )
    cutoff_strata = materialise(
        stratum_remainders.filter("rest > 0 AND rest <= size").drop("size")
    )

    boundary_docs = lookup_join(stratified, cutoff_strata, ["key", "stratum"], ["draw"])
    draws = boundary_docs.groupBy("key", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    flagged_draws = draws.withColumn(
        "fits", sum_preceding_words("draw") + col("size") / 2 <= col("rest")
    )
    cutoff = coalesce(
        F.max(when(col("fits"), col("draw"))), try_subtract(F.min("draw"), lit(1))
    )
    return sources.join(
        flagged_draws.groupBy("key").agg(cutoff.alias("cutoff")), "key", "left"
    )
