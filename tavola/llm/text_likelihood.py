"""Likelihood of whole texts: a trained language model beside a word-frequency baseline.

One pass over the training texts gathers word counts, subword counts and training windows, which
hold every id of every text once as a target. Neighbour counts use all windows. The model starts
from a bounded number of them; then every task trains on all of its own and the results are
averaged. The scoring pass looks up frequent words in a table of bounded size; counts of the others are joined.

The model scores the text's subword ids (case folded, white space dropped) and an end id. The
baseline scores words, A-Z as a-z, and an end token, with add-one smoothing.

Defined results: null and empty texts consist of the end token; repeated rows get a score each;
without training texts the model keeps its initial weights. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import language_model as lm
from tavola.llm.subwords import SubwordEncoder, encoder, vocabulary_path
from tavola.llm.tables import id_fold, materialized, table
from tavola.llm.textbytes import SPACE, located_words, text_blocks

STARTING_WINDOWS = 12_000
# Windows per row between the steps, and at most per count of neighbours.
TOGETHER, COUNTED = 16, 20_000
LOOKED_UP = 100_000
END_WORD = 1
_WORDS_HELD = 1_000_000
_WORD, _SUBWORD, _SAMPLE = 0, 1, 2


def _read(texts: pa.Array, encode: SubwordEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its words and its subword ids with the end id; a word is encoded once per block of texts."""
    row = 0
    for _, _, data, offsets in text_blocks(texts):
        words, starts, ends = located_words(data, offsets, SPACE)
        words, bounds = words.view(np.int64), np.searchsorted(starts, offsets)
        coded = pa.array(words).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), len(coded.dictionary)
        at = np.empty(distinct, np.int64)
        at[codes] = np.arange(len(codes))
        lower = data.tobytes().lower()
        pieces = [encode[lower[start:end]] for start, end in zip(starts[at].tolist(), ends[at].tolist())]
        pieces.append(np.array([lm.END_ID], "<u2").tobytes())
        sizes = np.array([len(piece) // 2 for piece in pieces])
        codes = np.insert(codes, bounds[1:], distinct)
        lengths, stops = sizes[codes], np.cumsum(sizes[codes])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - stops + lengths, lengths)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(pieces), "<u2")[places]
        special = b"<|" in lower
        stops = [0, *stops[bounds[1:] + np.arange(len(bounds) - 1)].tolist()]
        for k, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = ids[stops[k]:stops[k + 1]]
            if special and "<|" in (text := texts[row].as_py() or ""):
                own = np.append(np.frombuffer(encode.encode(text), "<u2"), np.uint16(lm.END_ID))
            yield words[start:end], own
            row += 1


def _windows(ids: np.ndarray) -> np.ndarray:
    """The whole text in windows that share their border id, the last one padded."""
    count = -(-len(ids) // lm.WINDOW)
    text = np.full(count * lm.WINDOW + 1, lm.PADDING, "<u2")
    text[0], text[1:len(ids) + 1] = lm.START_ID, ids
    return text[np.arange(count)[:, None] * lm.WINDOW + np.arange(lm.WINDOW + 1)]


def gather(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(kind, key, n, ids): word counts by hash, subword counts by id, and up to TOGETHER of n training windows a row."""

    def counted(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"kind": pa.array(np.full(len(keys), kind, np.int8)), "key": pa.array(keys.astype(np.int64)),
                                "n": pa.array(counts.astype(np.int64)), "ids": pa.nulls(len(keys), pa.binary())})

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in held]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, "<u2")
        subwords, held = np.zeros(lm.IDS, np.int64), []
        for batch in batches:
            if not batch.num_rows:
                continue
            found = list(_read(batch.column("text"), encode))
            subwords += np.bincount(np.concatenate([ids for _, ids in found]), minlength=lm.IDS)
            windows = np.concatenate([_windows(ids) for _, ids in found])
            windows = windows[np.random.default_rng(len(windows)).permutation(len(windows))]
            rows = [windows[at:at + TOGETHER] for at in range(0, len(windows), TOGETHER)]
            yield pa.record_batch({"kind": pa.array(np.full(len(rows), _SAMPLE, np.int8)), "key": pa.nulls(len(rows), pa.int64()),
                                   "n": pa.array([len(row) for row in rows], pa.int64()), "ids": pa.array([row.tobytes() for row in rows], pa.binary())})
            words = np.concatenate([*(words for words, _ in found), np.full(batch.num_rows, END_WORD, np.int64)])
            held.append(np.unique(words, return_counts=True))
            if sum(len(k) for k, _ in held) > _WORDS_HELD:
                held = [merged(held)]
                if len(held[0][0]) > _WORDS_HELD // 2:
                    yield counted(_WORD, *held.pop())
        if held:
            yield counted(_WORD, *merged(held))
        used = np.flatnonzero(subwords)
        yield counted(_SUBWORD, used, subwords[used])

    return documents.mapInArrow(run, "kind byte, key long, n long, ids binary")


def train(gathered: DataFrame) -> tuple[dict[str, np.ndarray], lm.Vocabulary]:
    """The model's weights and vocabulary from what ``gather`` found."""
    counts = np.zeros(lm.IDS)
    for row in gathered.where(F.col("kind") == _SUBWORD).groupBy("key").agg(F.sum("n").alias("n")).collect():
        counts[row["key"]] = row["n"]
    vocabulary = lm.Vocabulary(counts)
    samples = gathered.where(F.col("kind") == _SAMPLE)
    windows, total = samples.select("ids"), samples.agg(F.sum("n")).first()[0]
    if not total:
        return lm.random_weights(), vocabulary
    vocabulary.follow(_neighbours(windows, vocabulary))
    share = min(1.0, STARTING_WINDOWS / total)
    start = windows.where(F.pmod(F.xxhash64("ids"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * STARTING_WINDOWS // TOGETHER)
    start = _stacked(start.toPandas()["ids"])
    start = np.tile(start, (min(8, -(-STARTING_WINDOWS // len(start))), 1))
    weights = lm.fit(lm.random_weights(), vocabulary, start)
    shared = gathered.sparkSession.sparkContext.broadcast((weights, vocabulary))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value[0], 0
        for batch in batches:
            if batch.num_rows:
                held = _stacked(batch.column("ids").to_pylist())
                own = lm.fit(own, shared.value[1], held, batch=min(512, max(64, len(held) // 300)))
                seen += len(held)
        if seen:
            yield pa.record_batch({"seen": pa.array([seen], pa.int64()), "weights": pa.array([(lm.as_vector(own).astype(np.float64) * seen).tobytes()], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sums = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                values = np.frombuffer(row["weights"], np.float64)
                seen, sums = seen + row["seen"], values if sums is None else sums + values
        if seen:
            yield pa.record_batch({"seen": pa.array([seen], pa.int64()), "weights": pa.array([sums.tobytes()], pa.binary())})

    kind = "seen long, weights binary"
    results = windows.mapInArrow(refine, kind).repartition(8).mapInArrow(add_up, kind).toPandas()
    if results.empty:
        return weights, vocabulary
    mean = sum(np.frombuffer(value, np.float64) for value in results["weights"]) / results["seen"].sum()
    return lm.from_vector(mean.astype(np.float32), weights), vocabulary


def _neighbours(windows: DataFrame, vocabulary: lm.Vocabulary) -> np.ndarray:
    """How often each pair of neighbouring ids occurs in all windows; the table has a fixed size."""
    size = lm.INPUTS * (lm.TOLD_APART + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            held = _stacked(batch.column("ids").to_pylist())
            for at in range(0, len(held), COUNTED):
                counts += np.bincount(vocabulary.pairs(held[at:at + COUNTED]), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"place": pa.array(used.astype(np.int32)), "n": pa.array(counts[used])})

    found = windows.mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size)
    counts[found["place"].to_numpy(int)] = found["n"].to_numpy(float)
    return counts


def _stacked(windows) -> np.ndarray:
    return np.frombuffer(b"".join(windows), "<u2").reshape(-1, lm.WINDOW + 1)


def text_likelihood(documents: DataFrame, training: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score, as log10 probabilities."""
    path = vocabulary_path(tokenizer_dir)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    gathered = materialized(gather(training.select(*columns), path), "gathered")
    counts = materialized(gathered.where(F.col("kind") == _WORD).groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    frequent = counts.orderBy(F.desc("n"), "key").limit(LOOKED_UP).toPandas().sort_values("key")
    model = documents.sparkSession.sparkContext.broadcast(
        (*train(gathered), frequent["key"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(float) + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, vocabulary, keys, logs = model.value
        encode = encoder(path, "<u2")
        for batch in batches:
            n_tokens, n_known, base, others, often, texts, scores = [], [], [], [], [], [], []
            for words, ids in _read(batch.column("text"), encode):
                texts.append(ids)
                if len(texts) == 200:
                    scores.append(lm.score_texts(weights, vocabulary, texts))
                    texts = []
                distinct, times = np.unique(np.append(words, END_WORD), return_counts=True)
                at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
                found = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                n_tokens.append(len(words) + 1)
                n_known.append(int(times[found].sum()))
                base.append(float((times[found] * logs[at[found]]).sum()) if len(keys) else 0.0)
                others.append(distinct[~found])
                often.append(times[~found].astype(np.int32))
            scores.append(lm.score_texts(weights, vocabulary, texts))
            yield pa.record_batch({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()), "base": pa.array(base, pa.float64()),
                "score": pa.array(np.concatenate(scores) / math.log(10)),
                "others": pa.array(others, pa.list_(pa.int64())), "often": pa.array(often, pa.list_(pa.int32()))})

    scored = materialized(
        documents.select(F.monotonically_increasing_id().alias("row"), *columns).mapInArrow(
            run, "row long, doc_id long, n_tokens long, n_known long, base double, score double, others array<long>, often array<int>"),
        "scored")
    rare = (scored.select("row", F.explode(F.arrays_zip("others", "often")).alias("word")).select("row", F.col("word.others").alias("key"), "word.often")
            .join(counts, "key").groupBy("row").agg(F.sum("often").alias("more"), F.sum(F.col("often") * F.log10(F.col("n") + 1)).alias("rest")))
    each = math.log10(totals["tokens"] + totals["distinct"] + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score")


def text_likelihood_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of six of seven folds."""
    documents = table(spark, data_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 7) == 2
    scored = text_likelihood(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
