"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Every class has a Gaussian with
its own mean and a covariance shrunk towards a multiple of the identity; a text's score is the
posterior of class 1 from the difference of Mahalanobis log-densities, computed with Cholesky
factors made once.

Class counts, sums and products are added up in Spark over all labelled rows. Defined results:
null and empty texts have the statistics of a text without words and get a score like any
other; repeated rows get equal scores; with fewer than two classes to learn from, every score
is the share of class 1 (0.5 without labels). Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tables import id_fold, materialized, table
from tavola.llm.textbytes import text_blocks, word_hashes

SHRINKAGE = 0.02
# The most that one word can add to the log-odds, so that a few words don't decide alone.
EVIDENCE_PER_WORD = 0.7
THRESHOLD = 0.3
# Character groups whose shares are statistics; bytes beyond ASCII count as letters.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"\n", b" \t", b"|", b"#$%&*@^~=<>{}[]\\/_+"]
_GROUP = np.full(256, len(_GROUPS), np.uint8)
for _number, _members in enumerate(_GROUPS):
    _GROUP[list(_members)] = _number
N_STATISTICS = len(_GROUPS) + 4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of character shares, then word statistics."""
    blocks = []
    for _, _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        sizes, counts = np.diff(offsets), np.diff(bounds)
        result = np.zeros((len(sizes), N_STATISTICS))
        group = _GROUP[data]
        for row in range(len(sizes)):
            if not counts[row]:
                continue
            shares = np.bincount(group[offsets[row]:offsets[row + 1]], minlength=len(_GROUPS) + 1)[:-1] / sizes[row]
            own = words[bounds[row]:bounds[row + 1]]
            distinct, often = np.unique(own, return_counts=True)
            result[row, :len(_GROUPS)] = np.sqrt(shares)
            result[row, len(_GROUPS):] = (np.log1p(counts[row]) / 4, np.log(sizes[row] / counts[row]),
                                          np.log(len(distinct) / counts[row]) / np.log1p(counts[row]),
                                          np.sqrt((own[1:] == own[:-1]).sum() / counts[row]))
        blocks.append(result)
    return np.concatenate(blocks) if blocks else np.zeros((0, N_STATISTICS))


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "statistics": pa.FixedSizeListArray.from_arrays(
                pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))})

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, statistics array<double>"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def train(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per class (log prior, mean, inverse Cholesky factor) from rows of (label, statistics)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            values = np.column_stack([np.ones(len(labels)), _matrix(batch.column("statistics"))])
            for label in np.unique(labels):
                own = values[labels == label]
                moments = (own.T @ own).ravel()
                yield pa.record_batch({"label": pa.array(np.full(len(moments), label, np.int32)),
                                       "place": pa.array(np.arange(len(moments), dtype=np.int32)), "moment": pa.array(moments)})

    sums = (labelled.select(F.col("label").cast("int").alias("label"), "statistics").where("label is not null")
            .mapInArrow(run, "label int, place int, moment double").groupBy("label", "place").agg(F.sum("moment").alias("moment"))
            .toPandas().sort_values(["label", "place"]))
    model, total = {}, 0.0
    for label, own in sums.groupby("label"):
        moments = own["moment"].to_numpy().reshape(N_STATISTICS + 1, -1)
        count, mean = moments[0, 0], moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / count - np.outer(mean, mean)
        scale = max(np.trace(covariance) / N_STATISTICS, 1e-6)
        shrunk = (1 - shrinkage) * covariance + (shrinkage * scale + 1e-9) * np.eye(N_STATISTICS)
        model[int(label)] = (np.log(count), mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
        total += count
    return {label: (log_count - np.log(total), mean, factor) for label, (log_count, mean, factor) in model.items()}


def score(documents: DataFrame, model: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> DataFrame:
    """(doc_id, score) from (doc_id, statistics): the posterior probability of class 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("statistics"))
            if {0, 1} <= model.keys():
                density = {label: prior + np.log(np.diag(factor)).sum() - (((values - mean) @ factor.T) ** 2).sum(axis=1) / 2
                           for label, (prior, mean, factor) in model.items()}
                prior = model[1][0] - model[0][0]
                most = EVIDENCE_PER_WORD * np.minimum(np.expm1(4 * values[:, len(_GROUPS)]), 1000)
                scores = 1 / (1 + np.exp(-prior - np.clip(density[1] - density[0] - prior, -most, most)))
            else:
                scores = np.full(len(values), 1.0 if 1 in model else 0.0 if 0 in model else 0.5)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores)})

    return documents.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def document_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    held_out = id_fold(F.col("doc_id"), 5) == 0
    documents = materialized(with_statistics(table(spark, data_dir, "documents")), "statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(documents.where(~held_out).join(labels, "doc_id"))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                          (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
