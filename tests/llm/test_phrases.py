"""Collocations against a plain count of every phrase. Texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from tavola.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words int, count long, key string"


def plain(rows, min_count, longest, best):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    for lang, found in counts.items():
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        inside = {longer[k:k + size] for longer, a in often.items() for size in range(2, len(longer))
                  for k in range(len(longer) - size + 1) if a >= often[longer[k:k + size]]}
        ranked = []
        for phrase in often.keys() - inside:
            cuts = [(1000 * found[phrase] * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -found[phrase], " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["New", "new", "york", "City", "é", "É", "漢字", "of", "the", "a-b", "x"]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(size))
    rows = [(text(draw.randint(1, 60)), draw.choice(["en", "fr", None, ""])) for _ in range(150)]
    rows += [*[("New York City of the x", "en")] * 30, (None, "en"), ("", "fr"), (" \t.", None), (text(5000), "en")]
    documents = spark.createDataFrame([(i, text, lang, 1, 2, "k") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for longest, best in ((5, 2000), (3, 4), (2, 2000)):
        got = phrases.collocations(documents, min_count=12, longest=longest, best=best)
        assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 12, longest, best))


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rare_pairs_are_added_up_but_not_handed_on(spark):
    texts = [f"often seen word{k} word{k + 1}" for k in range(400)]
    documents = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").repartition(4)
    pairs = phrases._pair_counts(documents, lambda keys: np.ones(len(keys), bool), 100)
    assert [row["count"] for row in pairs.collect()] == [400]
