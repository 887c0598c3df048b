"""Menu items for customers who haven't bought them yet, learned from what all customers buy.

Two items are alike when the same customers buy both. Each customer gets the items most like
those they bought, and popular ones where nothing is alike. A customer who buys nearly everything
says little about which items belong together, so every customer's say is shared out over the
items they bought.

The menu is a short, fixed list, so likeness is a small matrix of item by item. Customers are
scored against it in batches: no table of customers by items is ever written or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.plans.binding import on_tables
from tavola.session import ensure_checkpoint_dir

PER_CUSTOMER = 5
# A customer's say in whole units, so that sums don't depend on their order.
SAY = 1 << 20
# Customers that a task adds up before it reports, so that reports stay few beside customers.
CUSTOMERS_PER_REPORT = 100_000
# Cells of a customer-by-item block that a task holds at once.
BLOCK_CELLS = 1 << 22


def _bought(batch: pa.RecordBatch, items: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix) blocks: 1 where the row's customer bought the item of that column."""
    rows = max(1, BLOCK_CELLS // len(items))
    for at in range(0, batch.num_rows, rows):
        part = batch.column("products").slice(at, rows)
        matrix = np.zeros((len(part), len(items)))
        matrix[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), np.searchsorted(items, part.flatten().to_numpy())] = 1
        yield at, matrix


def co_purchases(customers: DataFrame, items: np.ndarray) -> np.ndarray:
    """How much buying one item goes with buying another, summed over ``customers`` (their ``products``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(items), len(items)), np.int64)
        for batch in batches:
            for _, matrix in _bought(batch, items):
                total += (matrix.T @ (matrix * (SAY // matrix.sum(axis=1, keepdims=True)))).astype(np.int64)
        left, right = np.nonzero(total)
        yield pa.record_batch({"a": pa.array(left), "b": pa.array(right), "say": pa.array(total[left, right])})

    reports = max(1, customers.count() // CUSTOMERS_PER_REPORT)
    summed = customers.select("products").coalesce(reports).mapInArrow(run, "a long, b long, say long").groupBy("a", "b").agg(F.sum("say").alias("say")).toArrow()
    out = np.zeros((len(items), len(items)))
    out[summed["a"].to_numpy(), summed["b"].to_numpy()] = summed["say"].to_numpy()
    return out


def product_recommendations(purchases: DataFrame, k: int = PER_CUSTOMER) -> DataFrame:
    """(customer_id, rank, product_id): the best ``k`` items that each customer never bought.

    Fewer only if fewer are left. Items that nobody bought are never recommended, and
    purchases without a product are ignored.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    known = purchases.where("product_id is not null and customer_id is not null")
    customers = known.groupBy("customer_id").agg(F.collect_set("product_id").alias("products")).checkpoint()
    popular = known.select("customer_id", "product_id").distinct().groupBy("product_id").count().orderBy("product_id").toArrow()
    items, buyers = popular["product_id"].to_numpy(), popular["count"].to_numpy()
    say = co_purchases(customers, items)
    alike = say / np.sqrt(np.outer(np.diag(say), np.diag(say)))
    favoured = np.lexsort((items, -buyers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in _bought(batch, items):
                scores = np.where(matrix > 0, -np.inf, matrix @ alike)[:, favoured]
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(scores, best, axis=1)))
                yield pa.record_batch({
                    "customer_id": batch.column("customer_id").take(pa.array(at + row)),
                    "rank": pa.array((rank + 1).astype(np.int32)), "product_id": pa.array(items[favoured[best[row, rank]]])})

    return customers.mapInArrow(run, "customer_id long, rank int, product_id long")


product_recommendations_at = on_tables(product_recommendations, purchases="purchase_log")
