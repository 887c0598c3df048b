"""The exact vector search against a plain comparison of all vectors. Vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tavola.llm import vector_file

SCHEMA = "vec_id long, embedding array<float>, score string, ids int"


def plain(rows, is_query, count):
    whole = [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
             if vec_id is not None and vector and len(vector) == 8 and all(x is not None and math.isfinite(x) for x in vector)]
    for query_id, query in {vec_id: vector for vec_id, vector in whole if is_query(vec_id)}.items():
        scores = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id) for vec_id, vector in whole if vec_id != query_id)
        for rank, (score, vec_id) in enumerate(scores[:count], 1):
            yield query_id, rank, vec_id, -score


def test_highest_products_equal_a_plain_comparison(spark):
    draw = np.random.default_rng(5)
    vectors = [*draw.normal(size=(300, 8)), *np.round(draw.normal(size=(100, 8))), *draw.normal(size=(20, 8)) * 1000, *[np.ones(8)] * 40, np.zeros(8)]
    rows = [(i, np.float32(vector).tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000, None), (1010, []), (1020, [1.0] * 7), (1030, [None, *[1.0] * 7]), (1040, [math.inf, *[1.0] * 7]), (1050, [math.nan] * 8),
             (None, [1.0] * 8), (7, [2.0] * 8), (7, [2.0] * 8)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = vector_file.highest_products(table, F.col("vec_id") % 10 == 0, 5)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, lambda vec_id: vec_id % 10 == 0, 5))


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_file.highest_products(empty, F.lit(True)).collect() == []
    rows = [(0, [1.0] * 8), (1, [0.5] * 8), (2, [-1.0] * 8)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = vector_file.highest_products(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, lambda vec_id: vec_id == 0, 5))
