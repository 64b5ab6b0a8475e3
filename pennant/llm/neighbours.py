"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to the cell that its projections on a few random directions fall
into, on a grid with random offsets.  A query does not look into its own cell alone: the
cells around it are visited in the order of the estimated chance that a neighbour lies
there, until the chances add up to the wanted success.  Candidates of all cells and tables
are merged and ranked by exact distance.

Cell width and chances follow the distance at which neighbours are found, measured for a
bounded number of queries against all vectors.  Data with close neighbours need a few
cells; data whose neighbours are hardly nearer than everything else need many.

A query that finds too few neighbours, or whose last one lies beyond the distance the cells
were laid for, stands in a sparser region.  Such queries are searched again with cells laid
for them, and the last few are compared with every vector.

Vectors that are null, all zero or hold null or non-finite components take no part, and so
do vectors of another length than the commonest.  Equal distances are ordered by the
smaller id.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.llm.batches import MIX, mixed
from pennant.session import materialize

NEIGHBOURS = 10
# Queries that measure the neighbour distance (the documented bound of the fit).
PILOT_QUERIES = 64
# Vectors, and queries, that one task compares at a time.
TILE_ROWS = 20_000


@dataclass(frozen=True)
class Grid:
    """Random directions and offsets of all tables, in units of the cell width."""

    directions: np.ndarray  # tables x vector length x functions
    offsets: np.ndarray  # tables x functions
    spread: float  # standard deviation of a neighbour's projection, in cells
    success: float  # chance to cover in each table
    tiles: int
    reach: float  # distance up to which neighbours are found reliably

    def projected(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table] + self.offsets[table]

    def cells(self, corners: np.ndarray, table: int) -> np.ndarray:
        """One number per grid cell (a row of integers)."""
        out = np.full(corners.shape[:-1], np.uint64(table + 1))
        for i in range(corners.shape[-1]):
            out = mixed(out * MIX + corners[..., i].astype(np.int64).view(np.uint64))
        return out.view(np.int64)

    def probes(self, place: np.ndarray, table: int) -> np.ndarray:
        """Cells around a projected query, likeliest first, that cover ``success``."""
        corners, chance = np.zeros((1, 0)), np.ones(1)
        for x in place:
            slots = np.arange(np.floor(x - 3 * self.spread), np.floor(x + 3 * self.spread) + 1)
            edges = _normal((np.append(slots, slots[-1] + 1) - x) / self.spread)
            corners = np.column_stack([np.repeat(corners, len(slots), axis=0), np.tile(slots, len(corners))])
            chance = np.outer(chance, np.diff(edges)).ravel()
            likely = chance > 1e-6
            corners, chance = corners[likely], chance[likely]
        order = np.argsort(-chance, kind="stable")
        needed = int(np.searchsorted(np.cumsum(chance[order]), self.success)) + 1
        return self.cells(corners[order[:needed]], table)


def _normal(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to about 1e-4."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * z + 0.07056 * z**3, -700, 700)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Rough distances of all queries to all vectors, for picking."""
    squares = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    return np.sqrt(np.maximum(squares, 0))


def usable(vectors: DataFrame, ident: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of vectors that can be compared."""
    v = F.col("vector")
    rows = vectors.select(F.col(ident).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (sizes["n"] if sizes else 0))


def fit_grid(rows: DataFrame, queries: DataFrame, functions: int = 8, tables: int = 2, success: float = 0.85,
             width: float = 2.0, seed: int = 11) -> Grid | None:
    """Measure the distance to the tenth neighbour for a few queries and lay the grids accordingly."""
    pilot = [(r["vec_id"], r["vector"]) for r in queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOT_QUERIES).collect()]
    if not pilot:
        return None
    ids, points = np.array([i for i, _ in pilot]), np.array([p for _, p in pilot])

    def nearest(batches):
        best = np.full((len(points), NEIGHBOURS), np.inf)
        for batch in batches:
            d = _distances(points, _matrix(batch.column("vector")))
            d[batch.column("vec_id").to_numpy()[None, :] == ids[:, None]] = np.inf
            best = np.sort(np.hstack([best, d]), axis=1)[:, :NEIGHBOURS]
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(points)), NEIGHBOURS), "distance": best.ravel()})

    found = rows.mapInArrow(nearest, "query long, distance double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    summary = found.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).where(
        F.col("distance") < float("inf")).groupBy("query").agg(F.max("distance").alias("distance"))
    reach = summary.agg(F.percentile("distance", 0.75)).first()[0] or 1.0
    reach = max(reach, 1e-9)
    cell = width * reach
    rng = np.random.default_rng(seed)
    return Grid(rng.normal(size=(tables, points.shape[1], functions)) / cell, rng.uniform(size=(tables, functions)),
                1 / width, success, max(1, round(rows.count() * tables / TILE_ROWS)), reach)


def one_cell(length: int) -> Grid:
    """A grid without directions: all vectors share its cell, so every query meets every vector."""
    return Grid(np.zeros((1, length, 0)), np.zeros((1, 0)), 1.0, 1.0, 1, np.inf)


def _tile(cells: np.ndarray, tiles: int) -> np.ndarray:
    return (mixed(cells.view(np.uint64)) % np.uint64(tiles)).astype(np.int64)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, **options) -> DataFrame:
    """The ``k`` nearest ``rows`` found for each of ``queries`` (both ``vec_id`` and ``vector``), without itself.

    A query has fewer than ``k`` rows only if there are no more.
    """
    grid = fit_grid(rows, queries, **options)
    if grid is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts, waiting = [], queries.count()
    while waiting:
        found = materialize(_search(rows, queries, grid, k))
        if grid.reach == np.inf:
            parts.append(found)
            break
        settled = found.where((F.col("rank") == k) & (F.col("score") <= grid.reach)).select("query_id")
        parts.append(found.join(settled, "query_id", "left_semi"))
        queries = materialize(queries.join(settled, F.col("vec_id") == F.col("query_id"), "left_anti"))
        before, waiting = waiting, queries.count()
        # Cells that settle less than half of the queries do not pay.
        if waiting <= PILOT_QUERIES or 2 * waiting > before:
            grid = one_cell(grid.directions.shape[1])
        else:
            grid = fit_grid(rows, queries, **options)
    return functools.reduce(DataFrame.union, parts)


def _search(rows: DataFrame, queries: DataFrame, grid: Grid, k: int) -> DataFrame:
    """The ``k`` nearest of the rows in the cells that each query visits.

    Cells are dealt to tiles.  A tile with many vectors or queries, such as one with a
    large group of near copies, is cut into blocks of ``TILE_ROWS``, each a task of its own,
    that returns at most ``k`` rows per query.
    """
    result = "query_id long, vec_id long, score double"

    def hashed(batches):
        for batch in batches:
            for table in range(len(grid.offsets)):
                cells = grid.cells(np.floor(grid.projected(_matrix(batch.column("vector")), table)), table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_tile(cells, grid.tiles)), pa.array(cells), *batch.columns], ["tile", "cell", "vec_id", "vector"])

    def probing(batches):
        for batch in batches:
            for i, vector in enumerate(_matrix(batch.column("vector"))):
                cells = np.concatenate([grid.probes(grid.projected(vector, t), t) for t in range(len(grid.offsets))])
                tiles = _tile(cells, grid.tiles)
                order = np.argsort(tiles, kind="stable")
                found, starts = np.unique(tiles[order], return_index=True)
                n = len(found)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found), pa.ListArray.from_arrays(np.append(starts, len(cells)).astype(np.int32), cells[order]),
                    batch.column("vec_id").take(pa.array([i] * n)), batch.column("vector").take(pa.array([i] * n)),
                ], ["tile", "cells", "vec_id", "vector"])

    index = materialize(rows.mapInArrow(hashed, "tile long, cell long, vec_id long, vector array<double>"))
    asked = materialize(queries.mapInArrow(probing, "tile long, cells array<long>, vec_id long, vector array<double>"))

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias(name))

    cut = blocks(index, "row_blocks").join(blocks(asked, "query_blocks"), "tile")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own blocks, for every block of the other side."""
        return (table.join(cut, "tile").withColumn(own[:-1], F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("row_blocks", "query_blocks"))

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = _compare(left.combine_chunks(), right.combine_chunks(), k)
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["tile", "row_block", "query_block"]
    near = (dealt(index, "row_blocks", "query_blocks").groupBy(*keys)
            .cogroup(dealt(asked, "query_blocks", "row_blocks").groupBy(*keys)).applyInArrow(compare, result)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _compare(rows: pa.Table, queries: pa.Table, k: int) -> dict[str, np.ndarray]:
    """The ``k`` nearest rows of each query among the rows whose cells it visits."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        cells, ids = rows["cell"].to_numpy(), rows["vec_id"].to_numpy()
        vectors = _matrix(rows["vector"].combine_chunks())
        order = np.argsort(cells, kind="stable")
        cells, ids, vectors = cells[order], ids[order], vectors[order]
        for query, point, visited in zip(queries["vec_id"].to_pylist(), _matrix(queries["vector"].combine_chunks()),
                                         queries["cells"]):
            visited = visited.values.to_numpy()
            first, last = np.searchsorted(cells, visited, "left"), np.searchsorted(cells, visited, "right")
            counts = last - first
            at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            at = at[np.unique(ids[at], return_index=True)[1]]  # two tables may name a vector twice
            at = at[ids[at] != query]
            score = np.sqrt(((vectors[at] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], score))[:k]
            out["query_id"].append(np.full(len(best), query))
            out["vec_id"].append(ids[at][best])
            out["score"].append(score[best])
    return {name: np.concatenate(v) if v else np.zeros(0) for name, v in out.items()}


def query_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector among all others."""
    rows = usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))
