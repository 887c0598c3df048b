"""Best-fit packing of tokenised documents into sequences of at most ``CAPACITY`` tokens.

The plan is made on the histogram of piece lengths, which has at most ``CAPACITY`` entries
however many documents there are: lengths from long to short, each placed into the fullest
open sequences that still have room, whole runs of equal sequences at a time. Pieces then take
the planned slots by their rank among pieces of equal length.

Only documents longer than a sequence are cut. Defined results: a null or empty text is one
piece that holds the end id alone; repeated rows are packed like any others; without documents
there are no sequences. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.subwords import encoder, vocabulary_path
from tavola.llm.tables import materialized, table

CAPACITY = 4096
END_ID = 1
# Ids of so many documents are held at a time.
ENCODED_TOGETHER = 500
# Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 200_000


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's ids with the end id, cut to capacity."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in (whole.slice(at, ENCODED_TOGETHER) for whole in batches for at in range(0, whole.num_rows, ENCODED_TOGETHER)):
            owners, pieces, starts, lengths, sums, parts = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(owners, pa.int64())), "piece": pa.array(pieces, pa.int32()),
                       "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                       "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.record_batch(columns | ({"ids": pa.array(parts, pa.binary())} if with_ids else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> dict[int, np.ndarray]:
    """Slots for ``histogram`` (length to count): per length, rows that together cover its ranks.

    A row is (first rank, pieces per sequence, first sequence, offset): the pieces from that
    rank on fill consecutive sequences, each with so many pieces from that offset on.
    """
    rooms: list[int] = []  # remaining room, sorted, of the open runs below
    runs: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, number of sequences)
    slots, opened = {}, 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total, rows = 0, histogram[length], []
        while rank < total:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = -(-(total - rank) // (capacity // length))
                leave(capacity, opened, count)
                opened += count
                continue
            room = rooms[at]
            first, count = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            each = room // length
            filled, rest = divmod(min(total - rank, count * each), each)
            rows.append((rank, each, first, capacity - room))
            rank += filled * each + rest
            leave(room - each * length, first, filled)
            if rest:
                leave(room - rest * length, first + filled, 1)
            used = filled + (rest > 0)
            leave(room, first + used, count - used)
        slots[length] = np.array(rows, np.int64)
    return slots


def _ranked(pieces: DataFrame, largest: int) -> DataFrame:
    """``pieces`` with ``rank``: a number from 0 without gaps among pieces of equal length.

    Frequent lengths are split into groups by hash, ranked apart and shifted by the sizes of
    the groups before.
    """
    groups = -(-largest // RANKED_TOGETHER)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = split.groupBy("length", "part").count().select(
        "length", "part", F.expr("sum(count) over (partition by length order by part) - count").alias("before"))
    numbered = split.withColumn("within", F.expr("row_number() over (partition by length, part order by doc_id, piece) - 1"))
    return numbered.join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there."""
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    slots = pieces.sparkSession.sparkContext.broadcast(plan(histogram, capacity))
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                rows = slots.value[int(lengths[same[0]])]
                first, each, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[same], "right") - 1].T
                sequences[same] = sequence + (ranks[same] - first) // each
                offsets[same] = offset + (ranks[same] - first) % each * lengths[same]
            kept = {name: batch.column(name) for name in names}
            yield pa.record_batch(kept | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    ranked = _ranked(pieces, max(histogram.values())).select(*names, "rank")
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema]
    return ranked.mapInArrow(run, ", ".join([*fields, "sequence_id long", "offset long"]))


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                     with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes; ``with_ids`` adds its little-endian 32-bit ids.

    Places are found without the ids, which join them at the end, so they pass through no further Python process.
    """
    pieces = document_pieces(documents, vocabulary_path(tokenizer_dir), capacity, with_ids)
    if not with_ids:
        return pack(materialized(pieces, "pieces"), capacity)
    numbered = materialized(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack(numbered.drop("ids"), capacity)
    return places.join(numbered.select("row", "ids"), "row").select(*pieces.columns, "sequence_id", "offset")


def packed_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as best-fit finds."""
    return packed_documents(table(spark, data_dir, "documents"))
