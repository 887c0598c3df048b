"""Which products are bought together: if-then rules from frequent sets of products.

A basket is the set of distinct products of one transaction. Sets of any size that enough baskets
hold come from Spark ML's parallel FP-growth, which builds one pattern tree per group of
products and never lists the subsets of a basket. Everything after it works on the frequent
sets alone, whose number depends on the support asked for and not on the number of baskets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.plans.binding import on_tables
from tavola.session import ensure_checkpoint_dir

MIN_SUPPORT = 0.001


def frequent_sets(baskets: DataFrame, least: int, total: int) -> DataFrame:
    """(products, transactions) of every set, in ascending order, that at least ``least`` of ``total`` baskets hold."""
    # Half a basket less keeps the product with ``total`` from rounding up to one basket more.
    found = FPGrowth(itemsCol="products", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("products"), F.col("freq").alias("transactions"))


def basket_rules(sales: DataFrame, min_support: float | str = MIN_SUPPORT) -> DataFrame:
    """One rule for each frequent set of two or more products and each product in it.

    ``antecedent`` holds the other products in ascending order, ``consequent`` is the product.
    ``transactions`` counts the baskets with the whole set; ``confidence`` is their share of those
    with the antecedent, and ``lift`` compares that with the consequent's share of all baskets.
    A set is frequent when it is in at least ``min_support`` of all baskets, compared exactly.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = sales.groupBy("txn_id").agg(F.collect_set("prod_id").alias("products")).select("products")
    total = max(1, sales.agg(F.count_distinct("txn_id")).first()[0])
    least = max(1, math.ceil(Fraction(str(min_support)) * total))
    sets = frequent_sets(baskets, least, total).checkpoint()

    parts = sets.where(F.size("products") > 1).select("products", "transactions", F.explode("products").alias("consequent"))
    rules = parts.withColumn("antecedent", F.array_remove("products", F.col("consequent")))
    held = sets.select(F.col("products").alias("antecedent"), F.col("transactions").alias("with_antecedent"))
    alone = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("consequent"), F.col("transactions").alias("with_consequent"))
    confidence = F.col("transactions") / F.col("with_antecedent")
    return rules.join(held, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "transactions", confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"))


basket_rules_at = on_tables(basket_rules, sales="shop_lines")
