"""Approximate nearest neighbour search by cosine similarity, using a kd-tree on random projections.

The upper tree levels are fitted on a sample and assign every row to a cell; the lower levels are
built in the task that processes the cell. Each query searches its home cell first to get a k-th
best score, then is routed only to the other cells where the chi-square stopping condition is not
yet met. Large cells are split into shards, and each shard processes its queries in small blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    nvl,
    sequence,
    shiftleft,
    size,
    xxhash64,
)

from seriesforge.functions.vectors import to_matrix, to_vectors
from seriesforge.llm.batches import apply_arrow_udf, to_lists
from seriesforge.llm.kd_tree import KdTree
from seriesforge.llm.projected_search import Projection, Shard, chi_square_quantile
from seriesforge.llm.skew import top_ranks_per_group
from seriesforge.session import create_local_df
from seriesforge.workspace import materialise, materialise_as_parquet

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_CELLS = 32
_MIN_SAMPLE_PER_CELL = 16
_BLOCK_VALUES = 1 << 13


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Each true neighbour is found with probability at least ``confidence``.

    Cells are fitted on the projections of at most ``sample_rows`` rows, but all rows are indexed.
    ``shard_values`` is the approximate limit on the vector components a task holds in memory.
    """

    projections: int = 12
    confidence: float = 0.98
    sample_rows: int = 100_000
    shard_values: int = 1 << 22
    seed: int = 42


def filter_valid_vectors(
    rows: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the ``vec_id`` and ``embedding`` of valid rows, and the number of dimensions.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    Also drops vectors whose length differs from ``dimensions`` (default: the most common length).
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    valid_df = (
        rows.select(col("vec_id").cast("long"), "embedding").dropna().filter(is_valid)
    )
    if dimensions is None:
        dimensions = (
            valid_df.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
        )
    return valid_df.filter(size("embedding") == dimensions), dimensions


def find_nearest_vectors(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs go through ``filter_valid_vectors`` and are deduplicated by id, keeping the minimum
    vector. The score is the double-precision cosine similarity of the original vectors.
    Self-matches are excluded and ties are broken by ascending id. If there are fewer than k
    candidates, all are returned.
    """
    spark = rows.sparkSession
    rows, dimensions = filter_valid_vectors(rows)
    queries = _deduplicate_vectors(filter_valid_vectors(queries, dimensions)[0])
    # Among identical vectors, only the k + 1 smallest ids can appear in a result.
    rows = top_ranks_per_group(
        _deduplicate_vectors(rows), "embedding", ["vec_id"], k + 1
    ).drop("rank")
    rows = materialise_as_parquet(rows, "vectors")
    if rows.isEmpty():
        return _rank_top_k(create_local_df(spark, [], _RESULT_SCHEMA), k)

    index = _Index(rows, dimensions, settings)
    queries = materialise(queries.withColumn("cell", index.own_cell()))
    neg_inf = lit(float("-inf"))
    home_top_k = materialise(
        _rank_top_k(index.search(queries.withColumn("floor", neg_inf), k), k)
    )

    min_scores = home_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    bounded = queries.join(min_scores, "vec_id", "left").withColumn(
        "floor", nvl("score", neg_inf)
    )
    routed = bounded.withColumn("cells", index.other_cells()).withColumn(
        "cell", explode("cells")
    )
    return _rank_top_k(index.search(routed, k).unionByName(home_top_k.drop("rank")), k)


class _Index:
    """Vectors partitioned into cells and shards, with a small kd-tree for routing queries."""

    def __init__(self, rows: DataFrame, dimensions: int, settings: IndexSettings):
        self._spark = rows.sparkSession
        shape = dimensions, settings.projections
        self._projection = Projection(
            np.random.default_rng(settings.seed).standard_normal(shape),
            chi_square_quantile(settings.confidence, settings.projections),
        )
        rows_per_shard = max(settings.shard_values // dimensions, 1)
        sample = self._sample(rows, settings)
        num_cells = max(_MIN_CELLS, 2 * rows.count() // rows_per_shard)
        self._tree = KdTree(
            sample, max(-(-len(sample) // num_cells), _MIN_SAMPLE_PER_CELL)
        )

        self._rows = materialise_as_parquet(
            rows.withColumn("cell", self.own_cell()), "cells"
        )
        num_shards = ceil(count("*") / rows_per_shard).alias("shards")
        # Small enough to broadcast: one row per cell, and fewer cells than sampled rows.
        self._shards = broadcast(self._rows.groupBy("cell").agg(num_shards))

    def own_cell(self) -> Column:
        """Return the home cell, which contains the projection of ``embedding``."""
        projection, tree = self._projection, self._tree

        def assign_cells(vectors: pa.ListArray) -> pa.Array:
            return pa.array(tree.leaf_of(projection.of(to_matrix(vectors))))

        return apply_arrow_udf(self._spark, assign_cells, "long", col("embedding"))

    def other_cells(self) -> Column:
        """Return the cells left to search after ``cell``, given the minimum score ``floor``."""
        projection, tree = self._projection, self._tree

        def route_queries(
            vectors: pa.ListArray, min_scores: pa.Array, home_cells: pa.Array
        ) -> pa.ListArray:
            points = projection.of(to_matrix(vectors))
            radii = projection.radius(min_scores.to_numpy())
            routes = []
            for block in np.array_split(np.arange(len(points)), -(-len(points) // 256)):
                in_radius = tree.gaps(points[block]) <= radii[block, None]
                in_radius[np.arange(len(block)), home_cells.to_numpy()[block]] = False
                cells = np.nonzero(in_radius)[1].astype(np.int32)
                routes.append(to_lists(cells, in_radius.sum(axis=1)))
            return pa.concat_arrays(routes)

        inputs = map(col, ("embedding", "floor", "cell"))
        return apply_arrow_udf(self._spark, route_queries, "array<int>", *inputs)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top k matches per shard of ``cell`` that score at least ``floor``."""
        projection = self._projection
        rows = self._rows.join(self._shards, "cell").selectExpr(
            "shiftleft(cell, 32) + pmod(xxhash64(vec_id), shards) AS shard",
            "vec_id",
            "embedding",
        )
        first_shard = shiftleft(col("cell").cast("long"), 32)
        shard_id = explode(
            sequence(first_shard, first_shard + col("shards") - 1)
        ).alias("shard")
        shard_queries = queries.join(self._shards, "cell")
        shard_queries = shard_queries.select(shard_id, "vec_id", "embedding", "floor")
        combined = rows.unionByName(shard_queries, allowMissingColumns=True)
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = combined.repartition(num_partitions, "shard").withColumn(
            "asks", isnotnull("floor")
        )
        sorted_df = partitioned.sortWithinPartitions("shard", "asks", "vec_id")
        return sorted_df.mapInArrow(
            lambda batches: _search_shards(batches, projection, k), _RESULT_SCHEMA
        )

    def _sample(self, rows: DataFrame, settings: IndexSettings) -> np.ndarray:
        projection = self._projection
        id_hash = xxhash64(lit(settings.seed), "vec_id")

        def project(vectors: pa.ListArray) -> pa.ListArray:
            return to_vectors(projection.of(to_matrix(vectors)))

        downsampled = rows.filter(
            id_hash % max(rows.count() // settings.sample_rows, 1) == 0
        )
        point = apply_arrow_udf(self._spark, project, "array<double>", col("embedding"))
        projected = downsampled.select(id_hash.alias("draw"), point.alias("point"))
        sample = projected.orderBy("draw").limit(settings.sample_rows).toArrow()
        return to_matrix(sample["point"].combine_chunks())


def _search_shards(
    batches: Iterator[pa.RecordBatch], projection: Projection, k: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's rows, then run its queries. Rows must precede queries within a shard."""
    shard = None
    for (_, is_query), group in groupby(
        _split_batches_by_shard(batches), lambda item: item[0]
    ):
        chunks = (chunk for _, chunk in group)
        if not is_query:
            rows = pa.concat_batches(list(chunks))
            shard = Shard(
                rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), projection
            )
            continue
        block_size = max(_BLOCK_VALUES // len(projection.directions), 1)
        for block in (
            c.slice(start, block_size)
            for c in chunks
            for start in range(0, len(c), block_size)
        ):
            query_ids = block["vec_id"].to_numpy()
            min_scores = block["floor"].to_numpy()
            ids, scores = shard.search(
                query_ids, to_matrix(block["embedding"]), min_scores, k
            )
            is_match = np.isfinite(scores)
            columns = [
                np.repeat(query_ids, is_match.sum(axis=1)),
                ids[is_match],
                scores[is_match],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches at shard boundaries and between a shard's indexed rows and its queries."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero(
                (shard_ids[1:] != shard_ids[:-1]) | (is_query[1:] != is_query[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield (shard_ids[start], is_query[start]), batch.slice(start, stop - start)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_ranks_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")
