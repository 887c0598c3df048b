"""Exact search for the highest inner products, with a vector-approximation file.

Vectors count as whole numbers: every component x becomes ``floor(SCALE * x)``. They are stored
in blocks, each with a coarse grid of its own: one byte per component names the cell that holds
it. The search reads that small file first, then few of the exact vectors:

* A scan of the cells bounds every inner product from both sides. For each query the highest
  ``count``-th lower bound of any block is a score that the result is certain to reach.
* In each block, the vectors whose upper bound reaches that score are read exactly, highest
  bound first, until no unread one can still enter the best ``count``.

Queries are blocks too and meet the blocks of vectors in a join, dealt out over slices of them.

Defined results: vectors that are null, empty, of another length than most, or hold null or
non-finite components take no part, nor do those too long for 64-bit products (2^31 after
scaling). A repeated query is answered once; repeated candidates count one by one, but never for
a query of the same id. With fewer candidates than asked for, all are returned. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import materialized, table

BEST = 5
QUERY_STEP = 50
SCALE = 256
CELLS = 64
BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 2048
BLOCKS_PER_SLICE = 32
LONGEST = 2.0**31


def _whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled components of the batch's vectors that take part."""
    values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * SCALE)
        fit = np.isfinite(values).all(axis=1) & (np.sqrt((scaled**2).sum(axis=1)) < LONGEST)
    return ids[fit].astype(np.int64), scaled[fit].astype(np.int32)


def _blocks(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """(ids, exact, base, width, cells): blocks of at most ``rows`` vectors with their approximation.

    A component lies in [base + cell * width, base + cell * width + width - 1].
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_values = _whole_vectors(batch, size)
            for at in range(0, len(all_ids), rows):
                ids, values = all_ids[at:at + rows], all_values[at:at + rows]
                base = values.min(axis=0).astype(np.int64)
                width = (values.max(axis=0) - base) // CELLS + 1
                cells = ((values - base) // width).astype(np.uint8)
                parts = {"ids": ids, "exact": values, "base": base, "width": width, "cells": cells}
                yield pa.record_batch({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})

    return (vectors.where((F.size("embedding") == size) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(run, "ids binary, exact binary, base binary, width binary, cells binary"))


def _bounds(row: dict, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of all inner products (queries by vectors), and what to add for the upper ones.

    The lower bound of a vector with the query's own id is minus infinity.
    """
    base, width = (np.frombuffer(row[name], np.int64).astype(np.float64) for name in ("base", "width"))
    cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1).astype(np.float64)
    spread = width - 1
    rounding = np.abs(queries) @ (np.abs(base) + CELLS * width) * 1e-12
    lower = (queries * width) @ cells.T
    lower += (queries @ base + np.minimum(queries, 0) @ spread - rounding)[:, None]
    own, order = np.frombuffer(row["query_ids"], np.int64), np.argsort(ids, kind="stable")
    first, end = np.searchsorted(ids[order], own, "left"), np.searchsorted(ids[order], own, "right")
    for query in np.flatnonzero(first < end):
        lower[query, order[first[query]:end[query]]] = -np.inf
    return lower, np.abs(queries) @ spread + 2 * rounding


def _read_best(query: np.ndarray, exact: np.ndarray, ids: np.ndarray, upper: np.ndarray, floor: float,
               count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's best vectors for one query, read in descending order of ``upper``."""
    order = np.flatnonzero(upper >= floor)
    order = order[np.argsort(-upper[order], kind="stable")]
    found, scores = order[:0], np.zeros(0, np.int64)
    step = 4 * count
    for at in range(0, len(order), step):
        if len(scores) == count and upper[order[at]] < scores[-1]:
            break
        part = order[at:at + step]
        found = np.concatenate([found, part])
        scores = np.concatenate([scores, (exact[part].astype(np.int64) * query).sum(axis=1)])
        best = np.lexsort((ids[found], -scores))[:count]
        found, scores = found[best], scores[best]
    return ids[found], scores


def _meetings(blocks: DataFrame, queries: DataFrame, columns: list[str]) -> DataFrame:
    """Every block of queries beside every block of vectors, of which ``columns`` are read."""
    slices = max(1, blocks.count() // BLOCKS_PER_SLICE)
    last = queries.agg(F.max("query_block")).first()[0] or 0
    stored = blocks.select(F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int").alias("slice"), *columns)
    stored = stored.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    asked = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return asked.join(stored, ["query_block", "slice"])


def highest_products(vectors: DataFrame, is_query: Column, count: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` highest inner products of each query's vector."""
    usual = (vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
             .orderBy(F.desc("count"), "size").first())
    size = usual["size"] if usual else 1
    blocks = materialized(_blocks(vectors, size, BLOCK_ROWS), "vector_file")
    asked = vectors.where(is_query).dropDuplicates(["vec_id"])
    gathered = asked.repartition(max(1, -(-asked.count() // QUERY_BLOCK_ROWS)))
    queries = materialized(_blocks(gathered, size, QUERY_BLOCK_ROWS).select(
        F.spark_partition_id().alias("query_block"), F.monotonically_increasing_id().alias("query_row"),
        F.col("ids").alias("query_ids"), F.col("exact").alias("queries")), "query_blocks")

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                yield row, np.frombuffer(row["ids"], np.int64), np.frombuffer(row["queries"], np.int32).reshape(-1, size)

    def certain_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for block, floors in reached.items():
                yield pa.record_batch({"query_row": pa.array(np.full(len(floors), block, np.int64)),
                                       "place": pa.array(np.arange(len(floors), dtype=np.int32)), "floor": pa.array(floors)})
            reached.clear()

        for row, ids, asked_for in rows_of(batches):
            lower, _ = _bounds(row, ids, asked_for.astype(np.float64))
            floors = (np.partition(lower, -count, axis=1)[:, -count] if len(ids) >= count else np.full(len(lower), -np.inf))
            before = reached.get(row["query_row"])
            reached[row["query_row"]] = floors if before is None else np.maximum(before, floors)
            if len(reached) > BLOCKS_PER_SLICE:
                yield from told()
        yield from told()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, asked_for in rows_of(batches):
            lower, spread = _bounds(row, ids, asked_for.astype(np.float64))
            exact, floors = np.frombuffer(row["exact"], np.int32).reshape(-1, size), np.array(row["floors"])
            upper = lower + spread[:, None]
            upper[np.isneginf(upper)] = np.nan  # compares as out of reach, whatever the floor
            hits = [(k, *_read_best(asked_for[k].astype(np.int64), exact, ids, upper[k], floors[k], count))
                    for k in np.flatnonzero((upper >= floors[:, None]).any(axis=1))]
            own = np.frombuffer(row["query_ids"], np.int64)
            for k, found, scores in hits:
                yield pa.record_batch({"query_id": pa.array(np.full(len(found), own[k])), "vec_id": pa.array(found), "score": pa.array(scores)})

    approximated = _meetings(blocks, queries, ["ids", "base", "width", "cells"])
    floors = (approximated.select("query_row", "query_ids", "queries", "ids", "base", "width", "cells")
              .mapInArrow(certain_scores, "query_row long, place int, floor double")
              .groupBy("query_row", "place").agg(F.max("floor").alias("floor"))
              .groupBy("query_row").agg(F.array_sort(F.collect_list(F.struct("place", "floor")))["floor"].alias("floors")))
    bounded = queries.join(materialized(floors, "floors"), "query_row")
    hits = (_meetings(blocks, bounded, ["ids", "base", "width", "cells", "exact"])
            .select("query_ids", "queries", "floors", "ids", "base", "width", "cells", "exact")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def highest_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest whole-number inner products of every vector whose id is divisible by 50."""
    return highest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
