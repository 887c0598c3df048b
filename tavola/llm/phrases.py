"""Phrase mining by set-oriented relations: which runs of words belong together.

Texts fall into pieces at punctuation and line ends, pieces into words; A-Z count as a-z. The
miner keeps a relation of occurrences, sorted by position, and lengthens phrases step by step:

* Occurrences that follow each other within a piece are merge-joined to longer ones.
* Grouping counts them; groups of at least ``min_count`` are frequent.
* A semi-join with the frequent groups leaves the relation from which the next length starts.
  It is a bitmap of bounded size, so now and then an infrequent phrase stays. That
  costs a little work and changes no count.

The relation is stored as rows that hold the sorted positions and phrases of about 512 KB of text.
Pieces lie apart in the numbering of positions, so neighbours in it are neighbours in a piece.

A phrase's score compares its count with what its parts would give by chance: for a cut into
``l`` and ``r`` occurrences it is ``1000 * a * n / (l * r)``, rounded down; the lowest cut counts.

Defined results: null and empty texts have no words; a null language is ``und``; each language is
counted on its own; repeated rows count again. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import materialized, table
from tavola.llm.textbytes import located_words, mix, text_blocks

MIN_COUNT = 100
LONGEST = 5
BEST = 2000
NO_LANGUAGE = "und"
# Bitmaps of frequent groups have this many bits for each, up to the most (16 MB).
BITS_PER_GROUP = 32
MOST_BITS = 1 << 27
# One document in so many is read first for how pairs are spelled.
SPELLING_ONE_IN = 16
# Words or phrases held at a time while a task counts them.
HELD = 1 << 20
# Rows that go to the JVM at a time.
REPORTED = 1 << 16

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True
_NEXT = np.uint64(0x9E3779B97F4A7C15)
# Keys that agree in all but so many bits are added up together: 4096 ranges.
_RANGE = np.uint64(52)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that begins with one phrase and ends with the other."""
    return mix(left * _NEXT + right)


def _sequences(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, positions, keys, bytes, starts, ends) of the words in each block of text.

    Keys differ between languages. Positions skip a number between pieces.
    """
    languages = batch.column("lang").fill_null(NO_LANGUAGE)
    for language in languages.unique().to_pylist():
        own = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=8).digest(), np.uint64)
        for _, _, data, offsets in text_blocks(batch.column("text").filter(pc.equal(languages, language))):
            keys, starts, ends = located_words(data, offsets, _BETWEEN)
            piece = np.cumsum(_ENDS[data], dtype=np.int64)[starts] + np.searchsorted(offsets, starts, "right")
            new = np.diff(piece, prepend=piece[:1]) > 0
            yield language, np.arange(len(starts)) + np.cumsum(new), mix(keys + own), data, starts, ends


def _neighbours(positions: np.ndarray) -> np.ndarray:
    """Places in a relation that the next position follows: its merge join with itself."""
    return np.flatnonzero(np.diff(positions) == 1)


def _frequent_filter(groups: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that every key in ``groups`` passes, and few others."""
    bits = 1 << 16
    while bits < min(MOST_BITS, BITS_PER_GROUP * groups.count()):
        bits *= 2
    slot = F.shiftright(F.col("key").bitwiseAND(F.lit(bits - 1)), 6)
    packed = groups.groupBy(slot.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(bits // 64, np.int64)
    marks[packed["slot"].to_numpy()] = packed["bits"].to_numpy()
    shared = groups.sparkSession.sparkContext.broadcast(marks.view(np.uint8))

    def passes(keys: np.ndarray) -> np.ndarray:
        places = keys & np.uint64(bits - 1)
        return (shared.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1

    return passes


def _word_counts(documents: DataFrame) -> DataFrame:
    """(lang, key, count) of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for language, words in held.items():
                keys, counts = np.unique(np.concatenate(words), return_counts=True)
                for at in range(0, len(keys), REPORTED):
                    own = keys[at:at + REPORTED].view(np.int64)
                    yield pa.record_batch({"lang": pa.array([language] * len(own), pa.string()), "key": pa.array(own),
                                           "count": pa.array(counts[at:at + REPORTED].astype(np.int64))})
            held.clear()

        for batch in batches:
            for language, _, words, *_ in _sequences(batch):
                held.setdefault(language, []).append(words)
                if sum(len(part) for parts in held.values() for part in parts) >= HELD:
                    yield from told()
        yield from told()

    return documents.mapInArrow(run, "lang string, key long, count long").groupBy("lang", "key").agg(F.sum("count").alias("count"))


def _pairs(words: np.ndarray, positions: np.ndarray, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbouring frequent words and the keys of the phrases they make."""
    fit = frequent(words)
    at = _neighbours(positions)
    at = at[fit[at] & fit[at + 1]]
    return at, _joined(words[at], words[at + 1])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _pair_counts(documents: DataFrame, frequent: Callable[[np.ndarray], np.ndarray], min_count: int) -> DataFrame:
    """(key, count) of every two neighbouring frequent words that occur at least ``min_count`` times.

    Most pairs are rare, so they are shuffled and added up in blocks, one for each range of keys.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def told() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            ranges, first = np.unique(keys >> _RANGE, return_index=True)
            slices = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
            return pa.record_batch({"range": pa.array(ranges.astype(np.int32)),
                                    "keys": pa.array([keys[at:end].tobytes() for at, end in slices], pa.binary()),
                                    "counts": pa.array([counts[at:end].astype(np.uint32).tobytes() for at, end in slices], pa.binary())})

        for batch in batches:
            for _, positions, words, *_ in _sequences(batch):
                held.append(_pairs(words, positions, frequent)[1])
                if sum(map(len, held)) >= HELD:
                    yield told()
        yield told()

    def often(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = _summed(keys, counts)
        stays = counts >= min_count
        return pa.record_batch({"key": pa.array(keys[stays].view(np.int64)), "count": pa.array(counts[stays])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                keys = np.concatenate([keys, np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.uint64)])
                counts = np.concatenate([counts, np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.uint32)])
                whole = keys >> _RANGE != keys[-1] >> _RANGE  # the last range may go on in the next batch
                yield often(keys[whole], counts[whole])
                keys, counts = _summed(keys[~whole], counts[~whole])
        yield often(keys, counts)

    return (documents.mapInArrow(count, "range int, keys binary, counts binary").repartition("range").sortWithinPartitions("range")
            .mapInArrow(add, "key long, count long"))


def _pair_relation(documents: DataFrame, frequent_words: Callable[[np.ndarray], np.ndarray],
                   frequent_pairs: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(positions, keys): sorted occurrences of frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, positions, words, *_ in _sequences(batch):
                at, keys = _pairs(words, positions, frequent_words)
                stays = frequent_pairs(keys)
                yield pa.record_batch({"positions": pa.array([positions[at[stays]].tobytes()], pa.binary()),
                                       "keys": pa.array([keys[stays].tobytes()], pa.binary())})

    return documents.mapInArrow(run, "positions binary, keys binary")


def _spelled_in(documents: DataFrame, frequent_words: Callable[[np.ndarray], np.ndarray], pairs: DataFrame) -> DataFrame:
    """(lang, key, left, right, words) of those ``pairs`` that ``documents`` hold."""
    wanted = _frequent_filter(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for language, positions, words, data, starts, ends in _sequences(batch):
                at, keys = _pairs(words, positions, frequent_words)
                found, first = np.unique(keys[wanted(keys)], return_index=True)
                new = ~np.isin(found, known, assume_unique=True)
                at, found = at[wanted(keys)][first[new]], found[new]
                known = np.concatenate([known, found])
                spelled = [[data[starts[k]:ends[k]].tobytes().lower().decode("utf-8", "replace") for k in (place, place + 1)]
                           for place in at.tolist()]
                yield pa.record_batch({
                    "lang": pa.array([language] * len(at), pa.string()), "key": pa.array(found.view(np.int64)),
                    "left": pa.array(words[at].view(np.int64)), "right": pa.array(words[at + 1].view(np.int64)),
                    "words": pa.array(spelled, pa.list_(pa.string()))})

    found = documents.mapInArrow(run, "lang string, key long, left long, right long, words array<string>")
    return materialized(found.dropDuplicates(["key"]).join(pairs.select("key"), "key", "left_semi"), "spelled")


def _spelled(documents: DataFrame, frequent_words: Callable[[np.ndarray], np.ndarray], pairs: DataFrame) -> DataFrame:
    """How each of ``pairs`` is spelled. Few documents tell most of them; all are asked for the rest."""
    few = _spelled_in(documents.where(F.pmod(F.xxhash64("text"), F.lit(SPELLING_ONE_IN)) == 0), frequent_words, pairs)
    return few.union(_spelled_in(documents, frequent_words, pairs.join(few, "key", "left_anti")))


def _extended(positions: bytes, keys: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions, keys, left and right parts of the phrases that neighbours in a relation make."""
    positions, keys = np.frombuffer(positions, np.int64), np.frombuffer(keys, np.uint64)
    at = _neighbours(positions)
    return positions[at], _joined(keys[at], keys[at + 1]), keys[at], keys[at + 1]


def _extended_counts(relation: DataFrame) -> DataFrame:
    """(key, left, right, count) of every phrase that is one word longer than those of ``relation``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for positions, keys in zip(batch.column("positions").to_pylist(), batch.column("keys").to_pylist()):
                _, longer, left, right = _extended(positions, keys)
                found, first, counts = np.unique(longer, return_index=True, return_counts=True)
                yield pa.record_batch({"key": pa.array(found.view(np.int64)), "left": pa.array(left[first].view(np.int64)),
                                       "right": pa.array(right[first].view(np.int64)), "count": pa.array(counts.astype(np.int64))})

    return (relation.select("positions", "keys").mapInArrow(run, "key long, left long, right long, count long")
            .groupBy("key").agg(F.min("left").alias("left"), F.min("right").alias("right"), F.sum("count").alias("count")))


def _extended_relation(relation: DataFrame, frequent: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(positions, keys): sorted occurrences of the frequent phrases one word longer than those of ``relation``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_extended(*row) for row in zip(batch.column("positions").to_pylist(), batch.column("keys").to_pylist())]
            kept = [(positions[stays], keys[stays]) for positions, keys, *_ in rows for stays in [frequent(keys)]]
            yield pa.record_batch({name: pa.array([part[k].tobytes() for part in kept], pa.binary()) for k, name in enumerate(("positions", "keys"))})

    return relation.select("positions", "keys").mapInArrow(run, "positions binary, keys binary")


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, words, count) of all frequent phrases of up to ``longest`` words, and (lang, n), the number of words."""
    documents = documents.select("lang", "text")
    often = F.col("count") >= min_count
    words = materialized(_word_counts(documents), "words")
    frequent_words = _frequent_filter(words.where(often))
    pairs = materialized(_pair_counts(documents, frequent_words, min_count), "pairs")
    relation = materialized(_pair_relation(documents, frequent_words, _frequent_filter(pairs)), "occurrences")
    level = materialized(pairs.join(_spelled(documents, frequent_words, pairs), "key").select(
        "lang", "key", "left", "right", "words", "count"), "phrases")
    single = (level.select("lang", F.col("left").alias("key"), F.slice("words", 1, 1).alias("words"))
              .union(level.select("lang", "right", F.slice("words", 2, 1))).distinct())
    found = [single.join(words.where(often), ["lang", "key"]).select("lang", "words", "count"), level.select("lang", "words", "count")]
    for _ in range(3, longest + 1):
        longer = materialized(_extended_counts(relation).where(often), "longer")
        relation = materialized(_extended_relation(relation, _frequent_filter(longer)), "occurrences")
        left = level.select("lang", F.col("key").alias("left"), F.col("words").alias("first_words"))
        right = level.select(F.col("key").alias("right"), F.slice("words", -1, 1).alias("last_word"))
        level = materialized(longer.join(left, "left").join(right, "right")
                             .select("key", "lang", F.concat("first_words", "last_word").alias("words"), "count"), "phrases")
        found.append(level.select("lang", "words", "count"))
    return functools.reduce(DataFrame.union, found), words.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of each language.

    A phrase that a longer one contains as often as it occurs at all says nothing of its own and is left out.
    """
    phrases, totals = frequent_phrases(documents, min_count, longest)
    phrases = materialized(phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a")), "phrases")
    candidates = phrases.where(F.size("words") > 1)
    size = F.size("words")

    lengths = F.filter(F.sequence(F.lit(2), F.lit(max(2, longest - 1))), lambda length: length < size)
    inside = F.flatten(F.transform(lengths, lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.array_join(F.slice("words", start, length), " "))))
    contained = (candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "a")
                 .groupBy("lang", "phrase").agg(F.max("a").alias("in_longer")))
    own = candidates.join(contained, ["lang", "phrase"], "left").where("in_longer is null or in_longer < a").drop("in_longer")

    part = phrases.select("lang", "phrase", "a")
    cuts = (own.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice("words", 1, F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, size), " "))
            .join(part.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    wide = {name: f"cast({name} as decimal(18,0))" for name in "alrn"}
    score = F.expr(f"(1000 * ({wide['a']} * {wide['n']})) div ({wide['l']} * {wide['r']})")
    lowest = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return lowest.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations(table(spark, data_dir, "documents"))
