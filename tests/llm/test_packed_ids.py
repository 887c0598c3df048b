"""The packed result with token ids: the same places, and ids that take no part in finding them."""

from __future__ import annotations

import re

from tavola.llm import packing

# Made up for the test; some rows come twice.
TEXTS = [(1, "one short text"), (1, "one short text"), (2, None), (3, "many words " * 3000), (4, ""), (None, "no id")]


def test_ids_join_the_places_found_without_them(spark):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string")
    plain = packing.packed_documents(documents)
    packed = packing.packed_documents(documents, with_ids=True)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    key = [name for name in plain.columns]
    assert sorted(map(str, packed.select(key).collect())) == sorted(map(str, plain.collect()))
    assert all(len(row.ids) == 4 * row.length for row in packed.collect())
    python = [line for line in packed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInArrow" in line]
    assert python and not any(re.search(r"\bids#", line) for line in python)
