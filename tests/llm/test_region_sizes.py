"""Work of the similarity join on documents that share a passage but are otherwise different.

All texts are made up for the tests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tavola.llm import jaccard_join


def sharing_one_passage(spark, count, own_words=60, passage_words=50):
    """Texts of ``own_words`` words of their own, before a passage that all of them hold."""
    passage = " ".join(f"shared{k}" for k in range(passage_words))
    texts = [(i, " ".join(f"own{i}x{k}" for k in range(own_words)) + " " + passage) for i in range(count)]
    return spark.createDataFrame(texts, "doc_id long, text string")


def compared_pairs(spark, monkeypatch, documents):
    """How many pairs the join bounds by signatures, over all levels, and its result."""
    counts, bounded = [], jaccard_join._bounded

    def counted(pairs, owners, percent):
        counts.append(pairs.count())
        return bounded(pairs, owners, percent)

    with monkeypatch.context() as patch:
        patch.setattr(jaccard_join, "_bounded", counted)
        found = jaccard_join.similar_documents(documents).collect()
    return sum(counts), found


def test_compared_pairs_grow_with_the_documents_that_share_a_passage(spark, monkeypatch):
    few, _ = compared_pairs(spark, monkeypatch, sharing_one_passage(spark, 200))
    many, found = compared_pairs(spark, monkeypatch, sharing_one_passage(spark, 800))
    assert all(row.component_id == row.doc_id for row in found)
    assert many <= 4 * max(few, 200)


def test_frequent_shingles_count_each_text_once(spark):
    copies = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("one text that has been copied very often").alias("text"))
    hashes, counts = jaccard_join.frequent_shingles(copies, 5)
    assert len(hashes) == len(counts) == 0
    hashes, counts = jaccard_join.frequent_shingles(sharing_one_passage(spark, 800), 5)
    assert len(hashes) == 46 and (np.diff(hashes.astype(object)) > 0).all() and (counts == counts[0]).all()


def edited_copies(spark, count, words, edits, seed=3):
    """Copies of one text, each with up to ``edits`` words replaced in places of its own, and their groups by brute force."""
    random = np.random.default_rng(seed)
    texts = []
    for copy in range(count):
        own = [f"word{k}" for k in range(words + copy % 3)]
        for edit, place in enumerate(random.integers(0, words, random.integers(0, edits + 1))):
            own[place] = f"edit{copy}x{edit}"
        texts.append(own)
    sets = [{tuple(own[k:k + 5]) for k in range(len(own) - 4)} for own in texts]
    lowest = list(range(count))
    for a in range(count):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and lowest[a] != lowest[b]:
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if group == high else group for group in lowest]
    rows = [(i, " ".join(own)) for i, own in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string"), lowest


def test_compared_pairs_grow_with_the_copies_that_were_edited(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 60)
    documents, groups = edited_copies(spark, 400, words=90, edits=4)
    pairs, found = compared_pairs(spark, monkeypatch, documents)
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(groups))
    assert 1 < len(set(groups)) < 400
    assert pairs <= 4 * 400
