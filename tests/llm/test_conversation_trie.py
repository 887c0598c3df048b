"""The conversation trie against one built from every prefix. Chat turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from tavola.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string"


def plain(rows, ids):
    told = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            told.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {conv_id: tuple(turn[2:] for turn in sorted(turns)) for conv_id, turns in told.items()}
    members = collections.defaultdict(list)
    for conv_id in sorted(sequences):
        for depth in range(len(sequences[conv_id]) + 1):
            members[sequences[conv_id][:depth]].append(conv_id)
    children = collections.Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    for prefix, own in members.items():
        ends = ",".join(str(conv_id) for conv_id in own if sequences[conv_id] == prefix)
        yield (own[0], len(prefix), members[prefix[:-1]][0] if prefix else -1, len(own), children[prefix], leaves[prefix],
               saved[prefix], hashlib.sha256(ends.encode()).hexdigest())


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "k") for row in rows], SCHEMA).repartition(4)


def nodes(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


@pytest.mark.parametrize("block_rows", ["3", "10000"])
def test_trie_equals_one_of_all_prefixes(spark, block_rows):
    draw = random.Random(9)
    rows = []
    for conv_id in range(-20, 180):
        rows += [(conv_id, turn, "user" if turn % 2 else None, draw.choice(["hi", "Hi", "né", None, "漢字"])) for turn in range(draw.randint(1, 7))]
    rows += [(conv_id, turn, "user", "copied") for conv_id in range(3000, 5100) for turn in (1, 2)]
    rows += [(9000, turn, "user", "long") for turn in range(400)] + [(9001, None, "user", "first"), (9001, 1, "user", "second"), (None, 1, "user", "lost")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block_rows)
    try:
        assert nodes(conversation_trie.prefix_trie(table(spark, rows))) == sorted(plain(rows, []))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_belong_to_the_root(spark):
    rows = [(5, 1, "user", "hello"), (6, 1, "user", "hello")]
    ids = spark.createDataFrame([(3,), (5,), (None,)], "conv_id long")
    assert nodes(conversation_trie.prefix_trie(table(spark, rows), ids)) == sorted(plain(rows, [3, 5]))
    assert nodes(conversation_trie.prefix_trie(table(spark, []), ids.limit(1))) == sorted(plain([], [3]))
    assert nodes(conversation_trie.prefix_trie(table(spark, []))) == []
