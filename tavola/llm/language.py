"""Language identification: multinomial naive Bayes over hashed character n-grams.

Character n-grams are hashed to a fixed number of buckets. Training counts buckets per
language in Spark tasks and adds them up in Spark; the log-probability matrix has a fixed
size (buckets x languages) and goes to every task. Scoring sums the matrix rows of a
text's n-grams in numpy.

Defined results: a null text or one without a letter is ``und`` with score 0; so is every
text when no labelled text was given. Repeated rows give repeated results. Other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import id_fold, table

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Letters and a few number signs, which ``str.isalpha`` tells apart.
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK_CHARS = 1 << 20


def _gram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: bucket of each n-gram in ``ORDERS`` (one row per order), and text bounds.

    Texts are lower-cased and stand between spaces, two before and one after, so no n-gram of a text
    holds a letter of the next.
    """
    first = 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size + len(texts[end]) < _BLOCK_CHARS):
            size += len(texts[end]) + 1
            end += 1
        lowered = ["  " + text.lower() + " " for text in texts[first:end]]
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in lowered])])
        chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        value, grams = np.zeros(len(chars), np.uint32), []
        for order in range(1, max(ORDERS) + 1):
            shifted = chars if order == 1 else np.concatenate([chars[order - 1:], np.full(order - 1, 32, np.uint32)])
            value = (value ^ shifted) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if order in ORDERS:
                grams.append(((value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 15)).astype(np.int32))
        yield np.stack(grams), bounds
        first = end


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, counts array) totals over all rows of ``labelled`` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs.tolist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams, _ in _gram_blocks([texts[i] for i in np.flatnonzero(langs == lang)]):
                    total += np.bincount(grams.ravel(), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()),
                                   "n": pa.array(total[used], pa.int64())})

    rows = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n long"))
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their (buckets, languages) log-probability matrix, with add-one smoothing.

    What reaches the caller is at most one count per bucket and language. Languages are
    weighted alike: a text's evidence, not how often a language occurs, decides.
    """
    counts = gram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    totals = np.ones((BUCKETS, len(langs)))
    for k, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        totals[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return langs, np.log(totals / totals.sum(axis=0))


def _scorer(documents: DataFrame, langs: list[str], log_probs: np.ndarray):
    """A function for tasks: texts to (index of the best language, posterior, whether it has a letter, whether it fits).

    A text fits a language whose model makes it likelier than n-grams drawn at random would be.
    """
    model = documents.sparkSession.sparkContext.broadcast((langs, log_probs.astype(np.float32)))

    def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, matrix = model.value
        texts = [text or "" for text in texts]
        if not names:
            return np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool), np.zeros(len(texts), bool)
        columns = [np.ascontiguousarray(matrix[:, k]) for k in range(len(names))]
        sums, sizes = np.zeros((len(texts), len(names))), np.zeros(len(texts))
        first = 0
        for grams, bounds in _gram_blocks(texts):
            for k, column in enumerate(columns):
                total = sum(column[row] for row in grams)
                sums[first:first + len(bounds) - 1, k] = np.add.reduceat(total, bounds[:-1], dtype=np.float64)
            sizes[first:first + len(bounds) - 1] = len(ORDERS) * np.diff(bounds)
            first += len(bounds) - 1
        known = np.fromiter((any(found.group().isalpha() for found in _LETTER.finditer(text)) for text in texts), bool, len(texts))
        posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return sums.argmax(axis=1), np.where(known, posterior, 0.0), known, sums.max(axis=1) > -np.log(BUCKETS) * sizes

    return score


def predict(documents: DataFrame, langs: list[str], log_probs: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score): the most probable language and its posterior probability."""
    score = _scorer(documents, langs, log_probs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, posterior, known, _ = score(batch.column("text").to_pylist())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([langs[b] if ok else UNKNOWN for b, ok in zip(best, known)], pa.string()),
                "score": pa.array(posterior),
            })

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def document_languages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    model = train(documents.where(~held_out))
    return predict(documents, *model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def known_language_only(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents, all columns kept, whose language is recognised with ``min_score`` at least.

    Texts that fit none of the learned languages go, and so do null texts and those without a letter.
    """
    score = _scorer(documents, *train(documents))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, posterior, known, fits = score(batch.column("text").to_pylist())
            yield batch.filter(pa.array(known & fits & (posterior >= min_score)))

    return documents.mapInArrow(keep, documents.schema)
