"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are assigned to lists round centroids. A query visits its nearest lists. There the
vectors are rotated and compared in column blocks: after each block a test on the distance so far,
scaled to all dimensions, abandons candidates that are unlikely to reach the best ones found. Those
that remain are scored on the original vectors in double precision.

Vectors are dealt by hash into shares of bounded size, each with a part of every list, so a list that
holds a third of all vectors is spread like any other. Groups of queries meet each share once, and
only a query's best candidates leave it. Centroids come from a sample of ``TRAINING_VECTORS``; every
vector is indexed.

Defined results: vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part; repeated ids are searched like any others, without the
query's own id; with fewer candidates than asked for, all are returned. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import materialized, table

NEIGHBOURS = 20
QUERY_STEP = 20
TRAINING_VECTORS = 20_000
VECTORS_PER_LIST = 400
MOST_LISTS = 1024
# Embeddings spread over many directions, so neighbours lie in many lists; most of a list is
# abandoned after its first columns.
PROBED_SHARE = 0.8
BLOCK_ROWS = 2048
COLUMN_BLOCK = 16
# Larger values abandon fewer candidates that belong to the result.
CAUTION = 2.1
# Pairs are followed one by one once at most this share of them is left.
FEW = 1 / 16
# Allowance for 32-bit arithmetic, relative to squared lengths.
ROUNDING = 1e-5
# Pairs of a query and a vector compared at a time, times their components.
VALUES_HELD = 1 << 22
# Vectors are dealt into at least so many shares, and shares of at most about this size.
LEAST_SHARES = 16
SHARE_BYTES = 1 << 24
QUERY_BYTES = 1 << 22


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): rows that take part, with components as 32-bit floats in bytes."""
    usual = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten()
            values = flat.cast(pa.float32()).to_numpy(zero_copy_only=False).reshape(-1, size)
            fit = np.isfinite(values).all(axis=1) & values.any(axis=1)
            yield pa.record_batch({"vec_id": batch.column("vec_id").filter(pa.array(fit)),
                                   "vector": pa.array([row.tobytes() for row in values[fit]], pa.binary())})

    return (vectors.where((F.size("embedding") == size) & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(run, "vec_id long, vector binary"))


def _rows(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float32).reshape(len(column), -1)


def centroids(vectors: DataFrame, total: int, rounds: int = 8) -> np.ndarray:
    """Centres of the lists, by k-means on a bounded sample."""
    share = min(1.0, TRAINING_VECTORS / max(1, total))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(2 * TRAINING_VECTORS)
    found = sample.select("vector").toPandas()["vector"].tolist()
    values = np.unique(np.frombuffer(b"".join(found), np.float32).reshape(len(found), -1), axis=0)
    random = np.random.default_rng(7)
    lists = int(min(len(values), MOST_LISTS, max(1, total // VECTORS_PER_LIST)))
    centres = values[random.choice(len(values), lists, replace=False)]
    for _ in range(rounds):
        nearest = _nearest_lists(values, centres, 1)[:, 0]
        for k in range(lists):
            own = values[nearest == k]
            centres[k] = own.mean(axis=0) if len(own) else values[random.integers(len(values))]
    return centres


def _nearest_lists(values: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    closeness = values @ centres.T - (centres**2).sum(axis=1) / 2
    if count == 1:
        return closeness.argmax(axis=1)[:, None]
    return np.argpartition(-closeness, count - 1, axis=1)[:, :count] if count < len(centres) else np.tile(
        np.arange(len(centres)), (len(values), 1))


def _in_lists(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """(list, vec_id, vector): every vector with the list of its nearest centre."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = _nearest_lists(_rows(batch.column("vector")), centres, 1)[:, 0]
                yield pa.record_batch({"list": pa.array(lists.astype(np.int32)), "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})

    return vectors.mapInArrow(assign, "list int, vec_id long, vector binary")


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` best (row, id, score) of each row, best first."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    stays = np.append(np.ones(min(count, len(rows)), bool), rows[count:] != rows[:-count])
    return rows[stays], ids[order][stays], scores[order][stays]


def _lengths(turned: np.ndarray) -> np.ndarray:
    """Squared lengths of rotated vectors up to the end of each column block, one row a block."""
    return np.cumsum(np.add.reduceat(turned**2, np.arange(0, turned.shape[1], COLUMN_BLOCK), axis=1), axis=1).T.copy()


def _promising(queries: np.ndarray, query_lengths: np.ndarray, values: np.ndarray, lengths: np.ndarray, floors: np.ndarray,
               stops: list[int]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pairs (place of the vector, place of the query) whose score may reach the query's floor, and the stops that paid.

    Columns are added up to each of ``stops``, the ends of column blocks. Once the test on the distance so far
    leaves few pairs, only those go on. A stop pays if its test abandons most pairs; the last one always stays.
    """
    size, at, paid, products = queries.shape[1], 0, [], None
    for seen in stops:
        added = values[:, at:seen] @ queries[:, at:seen].T
        products = added if products is None else products + added
        at, block = seen, (seen - 1) // COLUMN_BLOCK
        # Distances so far may be this share of the squared distance at which the score is the floor.
        share = seen / size * (1 + CAUTION / seen**0.5) ** 2 if seen < size else 1.0
        of_query = (query_lengths[block] - (share + ROUNDING) * query_lengths[-1]) / 2 + share * floors
        of_vector = (lengths[block] - (share + ROUNDING) * lengths[-1]) / 2
        abandoned = products < of_query + of_vector[:, None]
        gone = np.count_nonzero(abandoned) / abandoned.size
        if gone > 0.5 and seen < size:
            paid.append(seen)
        if gone > 1 - FEW:
            break
    return *np.divmod(np.flatnonzero(~abandoned), len(queries)), [*paid, size]


def best_in_share(query_ids: np.ndarray, queries: np.ndarray, lists: np.ndarray, ids: np.ndarray, values: np.ndarray, centres: np.ndarray,
            rotation: np.ndarray, probes: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, id, score) of the best candidates for each query in the lists it visits."""
    visited = np.zeros((len(centres), len(queries)), bool)
    visited[_nearest_lists(queries, centres, probes), np.arange(len(queries))[:, None]] = True
    turned_queries, turned = queries @ rotation, values @ rotation
    query_lengths, lengths = _lengths(turned_queries), _lengths(turned)
    every_stop = [*range(COLUMN_BLOCK, values.shape[1], COLUMN_BLOCK), values.shape[1]]
    stops = every_stop
    floors = np.full(len(queries), -np.inf, np.float32)
    found, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    order = np.argsort(lists, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
        asking = np.flatnonzero(visited[lists[own[0]]])
        for first in range(0, len(own), BLOCK_ROWS):
            block = own[first:first + BLOCK_ROWS]
            step = max(1, VALUES_HELD // (len(block) * queries.shape[1]))
            for at in range(0, len(asking), step):
                part = asking[at:at + step]
                places, rows, stops = _promising(turned_queries[part], query_lengths[:, part], turned[block], lengths[:, block],
                                                 floors[part], stops)
                rows, places = part[rows], block[places]
                other = ids[places] != query_ids[rows]
                rows, places = rows[other], places[other]
                scores = np.einsum("ij,ij->i", queries[rows].astype(np.float64), values[places].astype(np.float64))
                found.append((rows, ids[places], scores))
                held += len(rows)
                if held >= len(queries) * count:
                    found, held = [_best(*map(np.concatenate, zip(*found)), count)], 0
                    ends = np.cumsum(np.bincount(found[0][0], minlength=len(queries)))
                    full = np.diff(ends, prepend=0) == count
                    floors[full] = found[0][2][ends[full] - 1]
                    stops = every_stop  # higher floors may make more of them pay
    return _best(*map(np.concatenate, zip(*found)), count)


def nearest(vectors: DataFrame, is_query, count: int = NEIGHBOURS, probed_share: float = PROBED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest found for each row where ``is_query`` holds."""
    vectors = materialized(usable_vectors(vectors), "vectors")
    total = vectors.count()
    if not total:
        return vectors.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score")
    centres = centroids(vectors, total)
    size = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0].astype(np.float32)
    probes = max(1, int(np.ceil(probed_share * len(centres))))
    asked = vectors.where(is_query)
    shares = max(LEAST_SHARES, -(-total * size * 4 // SHARE_BYTES))
    groups = max(1, -(-asked.count() * size * 4 // QUERY_BYTES))

    def search(key: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        rows, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query_ids = asked["vec_id"].to_numpy()
        if len(asked) and len(stored):
            rows, ids, scores = best_in_share(query_ids, _rows(asked["vector"]), stored["list"].to_numpy(), stored["vec_id"].to_numpy(),
                                              _rows(stored["vector"]), centres, rotation, probes, count)
        return pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores})

    def numbers(many: int):
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1)))

    def part(many: int):
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(many)).cast("int")

    stored = _in_lists(vectors, centres).withColumn("share", part(shares)).withColumn("group", numbers(groups))
    asked = asked.withColumn("group", part(groups)).withColumn("share", numbers(shares))
    hits = (asked.groupBy("share", "group").cogroup(stored.groupBy("share", "group"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
