"""Exact similarity join of documents under Jaccard distance, by pivots.

A document is the set of its distinct word shingles; two documents link when their
similarity reaches a percentage. Jaccard distance is a metric, so distances to a shared pivot
bound the distance between two documents. The join runs on regions that recur:

* Documents without a common shingle lie at distance 1, where no pivot can tell them apart.
  The first regions therefore gather documents by their rarest shingles: as many of them as
  guarantee that linked documents meet in at least one region. The place of a shingle in a
  document's order bounds what it can share with others that meet it there first, and so the
  size of a partner: members without a partner of fitting size leave the region.
* In each region the most typical document is the pivot, the one with the smallest share of
  shingles that hardly recur. Copies that were each edited elsewhere resemble it more than each
  other, so it links most of them at once. Every other document is measured against it: first on parity signatures, which bound the similarity from above, then, where that
  bound allows a link, on whole sets. Those within the link distance are linked to it. They need no comparison with each other:
  the links to the pivot already connect them.
* Documents outside form the next region, together with the linked ones whose distance to the
  pivot lies within the triangle-inequality window of an outside one. That region is joined
  the same way. What is left after ``LEVELS`` is compared by signatures in blocks of each region,
  except members that the links found so far connect already; only pairs that can link become rows.

Exact copies share one class from the start. Shingles that recur in a fixed share of the distinct
texts sort last, which keeps regions small; the order does not affect results.

Defined results: null texts and texts without words have an empty set and link with nothing.
Repeated rows are copies of each other. Other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.tables import materialized, table
from tavola.llm.textbytes import mix, shingle_sets

WORDS = 5
PERCENT = 75
LEVELS = 3
# One distinct text in this many is looked at to find frequent shingles, those that occur
# FREQUENT_FROM times among them. The share is the same at every size, so regions don't grow with the data.
ORDER_SHARE = 16
FREQUENT_FROM = 2
# Bounds what every executor receives (12 bytes each); the most frequent ones count.
FREQUENT_AT_MOST = 1_000_000
# Members of a region are compared in blocks of about this many.
BLOCK = 500
# A class number holds a hash of so many bits; the bits above tell how untypical the set is.
HASH_BITS = 58
UNTYPICAL = 31
# Up to this many ids of documents to compare go to every executor, more are shuffled with the texts.
BROADCAST_OWNERS = 500_000


def _binary_sets(documents: DataFrame, words: int) -> DataFrame:
    """(hash, shingles): the hash in the class number and the sorted hashes, of which the upper six bytes are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            yield pa.record_batch({"hash": pa.array([_hash_of(s) for s in found], pa.int64()),
                                   "shingles": pa.array([s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in found],
                                                        pa.binary())})

    return documents.select("text").mapInArrow(run, "hash long, shingles binary").where("hash is not null")


def _from_binary(shingles: pa.BinaryScalar) -> np.ndarray:
    stored = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(stored, ((0, 0), (0, 2))).view(np.uint64).ravel()


def _hash_of(shingles: np.ndarray) -> int | None:
    """A hash of the whole set, null for an empty one."""
    size = len(shingles)
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(size))[0]) >> (64 - HASH_BITS) if size else None


def _class_of(shingles: np.ndarray, unusual: int) -> int | None:
    """The number of the set's class, null for an empty one; the fewer of its shingles are ``unusual``, the smaller."""
    size = len(shingles)
    return min(UNTYPICAL, 2 * (UNTYPICAL + 1) * unusual // size) << HASH_BITS | _hash_of(shingles) if size else None


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls into each of two to four places per shingle.

    The places are a power of two, so the halves of a signature combine to one of half as many.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    places = np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits)
    return np.packbits((places & 1).astype(bool)).view(np.int64)


def frequent_shingles(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of shingles that recur in a fixed share of the distinct texts, ordered by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), words)])
            yield pa.record_batch({"shingle": pa.array(found.view(np.int64))})

    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(ORDER_SHARE)) == 0).select("text").distinct()
    counts = (sample.mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").cast("int").alias("count"))
              .where(F.col("count") >= FREQUENT_FROM).orderBy(F.desc("count"), "shingle").limit(FREQUENT_AT_MOST).toArrow())
    hashes = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], counts["count"].to_numpy()[order]


def document_classes(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, class, signature, rare, common): set size, hash of the set, signature, region keys.

    The keys are the rarest shingles, one more than a linked document can lack; ``common``
    holds those among them that are frequent. The class is null for an empty set.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = frequent.value
        for batch in batches:
            sizes, classes, signatures, rare, common = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), words):
                size = len(found)
                sizes.append(size)
                signatures.append(_signature(found))
                keys = size + (-size * percent // 100) + 1 if size else 0
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1) if len(hashes) else None
                often = hashes[at] == found if len(hashes) else np.zeros(size, bool)
                classes.append(_class_of(found, size - int(often.sum())))
                first = found[~often][:keys]
                rare.append(first.view(np.int64))
                if often.any() and len(first) < keys:
                    rank = np.argsort(counts[at[often]], kind="stable")[:keys - len(first)]
                    common.append(found[often][rank].view(np.int64))
                else:
                    common.append(np.zeros(0, np.int64))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "class": pa.array(classes, pa.int64()), "signature": pa.array(signatures, pa.list_(pa.int64())),
                "rare": pa.array(rare, pa.list_(pa.int64())), "common": pa.array(common, pa.list_(pa.int64()))})

    return documents.mapInArrow(
        run, "doc_id long, n_shingles long, class long, signature array<long>, rare array<long>, common array<long>")


def _placed(classes: DataFrame, keys: str, first: Column, percent: int) -> DataFrame:
    """(key, class, size, most) of each region key; ``first`` is the place of the first one in its document's order.

    ``most`` is the size of the largest document that can link when this is the first shingle
    the two have in common: both then share nothing that sorts before it.
    """
    size = F.col("n_shingles")
    left = f"(n_shingles - place) * {100 + percent} div {percent}"
    return (classes.select(F.posexplode(keys).alias("place", "key"), "class", "n_shingles", first.alias("first"))
            .withColumn("place", F.col("place") + F.col("first"))
            .select("key", "class", size.cast("int").alias("size"), (F.expr(left) - size).cast("int").alias("most")))


def _with_pivots(rows: DataFrame) -> DataFrame:
    """(key, class, size, most, pivot) of every region with at least two classes; the pivot is the smallest, so the most typical.

    Grouping combines rows before the shuffle, and joining back lets Spark split a hot key.
    """
    fitting = rows.join(rows.groupBy("key").agg(F.min("size").alias("least")), "key").where("least <= most").drop("least")
    pivots = fitting.groupBy("key").agg(F.min("class").alias("pivot"), F.max("class").alias("last"))
    return fitting.join(pivots.where("pivot < last").drop("last"), "key")


def _bounded(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """(a, b, shared, total, possible): the most that each pair can share, judged by signatures.

    Every shingle that only one of two sets has flips one bit between their signatures. Those
    that differ in length even after the longer one is halved tell nothing (null) beyond the sizes.
    """
    sides = [owners.select(F.col("class").alias(side), F.col("size").alias(f"{side}_size"), F.col("signature").alias(f"{side}_bits"))
             for side in "ab"]

    def fitted(bits: str, other: str) -> Column:
        half = F.floor(F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(other), F.zip_with(
            F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))

    flipped = F.aggregate(F.zip_with(fitted("a_bits", "b_bits"), fitted("b_bits", "a_bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                          F.lit(0), lambda n, bits: n + bits)
    most = F.floor((F.col("a_size") + F.col("b_size") - flipped) / 2)
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", F.least(most, "a_size", "b_size").alias("shared"), (F.col("a_size") + F.col("b_size")).alias("sizes"))
            .select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("total"))
            .withColumn("possible", F.col("shared") * 100 >= F.col("total") * percent))


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, shared, total): sizes of intersection and union of each pair of classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = _from_binary(left), _from_binary(right)
                at = np.minimum(np.searchsorted(right, left), len(right) - 1)
                shared.append(int((right[at] == left).sum()))
                total.append(len(left) + len(right) - shared[-1])
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "shared": pa.array(shared, pa.int64()),
                                   "total": pa.array(total, pa.int64())})

    hashes = [F.col(side).bitwiseAND(F.lit((1 << HASH_BITS) - 1)).alias(f"{side}_hash") for side in "ab"]
    return (pairs.select("a", "b", *hashes)
            .join(sets.select(F.col("hash").alias("a_hash"), F.col("shingles").alias("left")), "a_hash")
            .join(sets.select(F.col("hash").alias("b_hash"), F.col("shingles").alias("right")), "b_hash")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long, shared long, total long"))


def _possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of classes within a region, not connected yet, whose signatures allow a link.

    ``members`` holds key, class, size, most, component and signature. Tasks get two blocks of a region at a time.
    """

    def fitting(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        classes, sizes, most, components, blocks = [table.column(name).to_numpy() for name in ("class", "size", "most", "component", "block")]
        across = table.column("left")[0] != table.column("right")[0]
        signatures = table.column("signature").combine_chunks()
        lengths, bits = signatures.value_lengths().to_numpy(), signatures.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
            halves = bits[starts[longer][:, None] + np.arange(2 * length)]
            rows = np.concatenate([own, longer])
            held = np.concatenate([bits[starts[own][:, None] + np.arange(length)], halves[:, :length] ^ halves[:, length:]])
            found, times = np.unique(components[rows], return_counts=True)
            apart = np.flatnonzero(components[rows] != found[times.argmax()])
            step = max(1, 1_000_000 // held.size)
            for at in range(0, len(apart), step):
                some = apart[at:at + step]
                one, other = rows[some][:, None], rows[None, :]
                flipped = np.bitwise_count(held[some][:, None] ^ held[None]).sum(axis=2, dtype=np.int64)
                both = sizes[one].astype(np.int64) + sizes[other]
                shared = np.minimum((both - flipped) // 2, np.minimum(sizes[one], sizes[other]))
                near = ((shared * 100 >= (both - shared) * percent) & (components[one] != components[other])
                        & (sizes[one] <= most[other]) & (sizes[other] <= most[one])
                        & ((some[:, None] < len(own)) | (np.arange(len(rows)) < len(own))))
                if across:
                    near &= blocks[one] != blocks[other]
                first, second = np.nonzero(near)
                yield classes[rows[some[first]]], classes[rows[second]]

    def run(table: pa.Table) -> pa.Table:
        one, other = [np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*fitting(table))] or [np.zeros(0, np.int64)] * 2
        return pa.table({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).drop("other", "blocks"))
    return placed.groupBy("key", "left", "right").applyInArrow(run, "a long, b long").distinct()


def class_links(documents: DataFrame, classes: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(a, b): links that connect every group of similar classes."""
    rare = _placed(classes, "rare", F.lit(0), percent)
    common = _placed(classes.where(F.size("common") > 0), "common", F.size("rare"), percent).distinct()
    together = "over (partition by key)"
    met = (rare.withColumn("mixed", F.expr(f"min(class) {together} < max(class) {together}"))
           .withColumn("least", F.expr(f"min(size) {together}")).where("mixed and least <= most"))
    regions = materialized(_with_pivots(materialized(met.drop("mixed", "least").distinct().union(common), "keys")), "regions")
    owners = materialized(
        classes.join(regions.select("class").distinct(), "class", "left_semi")
        .select("class", "doc_id", F.struct(F.col("n_shingles").alias("size"), "signature").alias("own"))
        .groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("own").alias("own"))
        .select("class", "doc_id", "own.*"), "signatures")

    linked = F.col("shared") * 100 >= F.col("total") * percent
    reach = 1 - percent / 100 + 1e-9

    def on_whole_sets(near: DataFrame) -> DataFrame:
        """(a, b, shared, total) of each pair."""
        needed = owners.join(near.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class", "left_semi")
        needed = needed.select("doc_id").distinct()
        few = needed.count() <= BROADCAST_OWNERS
        texts = documents.join(F.broadcast(needed) if few else needed, "doc_id", "left_semi")
        sets = materialized(_binary_sets(texts, words), "shingle_sets")
        return _measured(near, sets)

    def distances(pairs: DataFrame) -> DataFrame:
        """(a, b, shared, total) of each pair; for those that can't link, the most they can share."""
        bounded = materialized(_bounded(pairs, owners, percent), "bounded")
        measured = on_whole_sets(bounded.where("possible").select("a", "b"))
        return materialized(measured.union(bounded.where("not possible").drop("possible")), "distances")

    found = []
    for _ in range(LEVELS):
        measured = distances(regions.where("class <> pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b")).distinct())
        found.append(measured.where(linked).select("a", "b"))
        placed = regions.where("class <> pivot").join(measured.select(
            F.col("a").alias("class"), F.col("b").alias("pivot"), (~linked).alias("outside"),
            (1 - F.col("shared") / F.col("total")).alias("distance")), ["class", "pivot"])
        nearest = placed.where("outside").groupBy("key").agg(F.min("distance").alias("nearest"))
        rest = (placed.join(nearest, "key").where(F.col("outside") | (F.col("distance") >= F.col("nearest") - reach))
                .select("key", "class", "size", "most"))
        regions = materialized(_with_pivots(materialized(rest, "keys")), "regions")
        if regions.isEmpty():
            return functools.reduce(DataFrame.union, found)
    connected = connected_components(functools.reduce(DataFrame.union, found)).withColumnRenamed("node", "class")
    placed = (regions.drop("pivot").join(connected, "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    placed = placed.join(mixed, "key", "left_semi").join(owners.select("class", "signature"), "class")
    near = materialized(_possible_pairs(placed, percent), "possible_pairs")
    found.append(materialized(on_whole_sets(near).where(linked).select("a", "b"), "links"))
    return functools.reduce(DataFrame.union, found)


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``documents`` (doc_id, text).

    The component is the smallest doc_id that links reach, the document's own included.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes = materialized(document_classes(documents, words, percent), "classes")
    groups = connected_components(class_links(documents, classes, words, percent))
    grouped = (classes.select("doc_id", "n_shingles", "class")
               .join(groups.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("root", F.coalesce("component", "class")))
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (grouped.join(lowest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")))


def similar_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.75 or more."""
    return similar_documents(table(spark, data_dir, "documents"))


def one_per_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those similar to one with a smaller doc_id."""
    first = similar_documents(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").select(documents.columns)
