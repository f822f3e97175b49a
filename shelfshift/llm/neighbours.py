"""Approximate nearest neighbour search using stable projections (Sun et al., "SRS", 2014).

Under a Gaussian projection to m dimensions, a pair's squared distance is the true squared distance times a
chi-square variable with m degrees of freedom. The search visits candidates in a kd-tree of the projections,
nearest first, and computes their exact distances on the original vectors. It terminates early once a point
closer than the current k-th best is unlikely to have a projected distance as large as the next candidate's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfshift.llm.kd_tree import KdTree, squared_norms
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CELL_KEY = ("length", "shard", "block")
_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class SearchOptions:
    """Search settings. Each of the ``k`` true neighbours is found with probability at least ``confidence``.

    One task searches a shard of about ``shard_rows`` vectors for a block of up to about ``block_rows`` queries.
    A shard is shuffled and indexed once per block, so smaller blocks are used only to avoid idle cores.
    """

    k: int = 10
    projected_dimensions: int = 10
    confidence: float = 0.99
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.k, self.projected_dimensions, self.shard_rows, self.block_rows) < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError("sizes must be positive, and confidence between 0 and 1")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection on the power series of the incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class ProjectedIndex:
    """An index over one shard's vectors, backed by a kd-tree of their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, options: SearchOptions
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._k = options.k
        self._stretch = chi_square_quantile(
            options.confidence, options.projected_dimensions
        )
        shape = (options.projected_dimensions, vectors.shape[1])
        self._directions = np.random.default_rng(options.seed).normal(size=shape)
        self._tree = KdTree(self._project(vectors))

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds identical vectors identically, so duplicates stay at distance 0.
        return np.column_stack(
            [(vectors * direction).sum(axis=1) for direction in self._directions]
        )

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return neighbour ids and distances, nearest first, and the number of exact distances computed."""
        ids = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        n_evaluated = 0
        kth_distance = math.inf
        for rows, projected_sq_distances in self._tree.nearest_first(
            self._project(query[None])[0], 4 * self._k
        ):
            rows = rows[projected_sq_distances <= self._stretch * kth_distance**2]
            if not len(rows):
                break
            rows = rows[self._ids[rows] != query_id]
            exact_distances = np.sqrt(squared_norms(self._vectors[rows] - query))
            n_evaluated += len(rows)
            ids = np.concatenate(
                [ids, self._ids[rows[exact_distances <= kth_distance]]]
            )
            distances = np.concatenate(
                [distances, exact_distances[exact_distances <= kth_distance]]
            )
            top_k = np.lexsort((ids, distances))[: self._k]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == self._k:
                kth_distance = distances[-1]
        return ids, distances, n_evaluated


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Find each query's nearest vectors, excluding its own id. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance as ``score``. Ties go to the
    smaller id. Every vector is indexed, and every query block is searched against every shard.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the greatest vector. A query is compared only with
    vectors of the same dimension. Extra columns are ignored, and empty input returns no rows.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(*_to_numpy_arrays(shard), options)
        query_ids, query_vectors = _to_numpy_arrays(block)
        ids, distances, _ = zip(*map(index.nearest, query_ids, query_vectors))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
            schema=_RESULT_SCHEMA,
        )

    vectors, queries = (
        materialize(_clean_vectors(df), "vectors", free_shuffles=True)
        for df in (vectors, queries)
    )
    grid = _parts(vectors, options.shard_rows, "shards").join(
        _parts(queries, options.block_rows, "blocks"), "length"
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    grid = materialize(
        grid.withColumn("blocks", F.expr(f"greatest(blocks, {n_cores} div shards)")),
        "grid",
    )
    # Cells are small to shuffle but CPU-heavy to search. A fixed partition count stops Spark coalescing them by size.
    n_tasks = min(
        grid.agg(F.expr("sum(shards * blocks)")).first()[0] or 1,
        _TASKS_PER_CORE * n_cores,
    )
    cells = _group_by_cell(queries, grid, "block", "shard", n_tasks).cogroup(
        _group_by_cell(vectors, grid, "shard", "block", n_tasks)
    )
    candidates = cells.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= options.k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return (
        valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .groupBy("vec_id")
        .agg(
            F.max("embedding").alias("embedding"),
            F.size(F.max("embedding")).alias("length"),
        )
    )


def _parts(vectors: DataFrame, rows_per_partition: int, output_col: str) -> DataFrame:
    return vectors.groupBy("length").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_col)
    )


def _group_by_cell(
    vectors: DataFrame, grid: DataFrame, hash_axis: str, replica_axis: str, n_tasks: int
) -> GroupedData:
    """Group rows by grid cell, hash-partitioning along ``hash_axis`` and replicating along ``replica_axis``."""
    cells = skew_join(vectors, grid, ["length"]).selectExpr(
        "vec_id",
        "embedding",
        "length",
        f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
        f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
    )
    return (
        cells.toDF(*cells.columns).repartition(n_tasks, *_CELL_KEY).groupBy(*_CELL_KEY)
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )
