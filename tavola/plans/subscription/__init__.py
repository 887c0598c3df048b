"""Subscription lifecycle analyses over the plan history.

Plan codes: 0 trial, 1 basic monthly, 2 pro monthly, 3 annual, 4 churn. A history row is
a state change with a start date and no end date. ``history`` is the raw table;
analyses that count rows or moves take the distinct history (exact repeats once).
Moves follow each customer's rows by start_date, ties by plan_id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import month_label, year_range
from tavola.functions.exact import exact_ratio, percent
from tavola.operators.shares import with_share
from tavola.operators.transitions import mean_pair_gap, pair_gap_bins, with_next
from tavola.plans.binding import on_tables

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
# Months between two payments; the other plans cost nothing.
PAID_EVERY = {BASIC: 1, PRO: 1, ANNUAL: 12}
# The last day that payments and survival look at by default.
UNTIL = "2021-12-31"


def with_next_plan(history: DataFrame) -> DataFrame:
    """Distinct history rows with the customer's next plan_id and start_date."""
    return with_next(history, "customer_id", ["start_date", "plan_id"],
                     {"next_plan_id": "plan_id", "next_start_date": "start_date"})


def total_customers(history: DataFrame) -> DataFrame:
    """Distinct subscription customers."""
    return history.agg(F.count_distinct("customer_id").alias("total_customers"))


def plan_signups(history: DataFrame) -> DataFrame:
    """Plan starts per plan over the distinct history; a repeat start counts again."""
    out = history.groupBy("plan_id", "plan_name").agg(F.count("customer_id").alias("customers_count"))
    return out.orderBy("plan_id", "plan_name")


def trial_conversions(history: DataFrame, trial: int = TRIAL, paid: Sequence[int] = (BASIC, PRO, ANNUAL, CHURN)
                      ) -> DataFrame:
    """Customers with a trial row and a row of any ``paid`` plan (order not checked)."""
    flags = history.groupBy("customer_id").agg(
        F.max((F.col("plan_id") == trial).cast("int")).alias("had_trial"),
        F.max(F.col("plan_id").isin(list(paid)).cast("int")).alias("had_paid"),
    )
    both = flags.where((F.col("had_trial") == 1) & (F.col("had_paid") == 1))
    return both.agg(F.count(F.lit(1)).alias("customers_paid_after_trial"))


def downgrades(history: DataFrame, from_plan: int = PRO, to_plan: int = BASIC) -> DataFrame:
    """Direct moves from ``from_plan`` to ``to_plan``; counts moves, not customers."""
    moves = with_next_plan(history).where((F.col("plan_id") == from_plan) & (F.col("next_plan_id") == to_plan))
    return moves.agg(F.count(F.lit(1)).alias("downgraded_customers"))


def churned_customers(history: DataFrame, churn: int = CHURN) -> DataFrame:
    """Customers who ever churned, even if they came back."""
    return history.where(F.col("plan_id") == churn).agg(F.count_distinct("customer_id").alias("churned_customers"))


def churn_rate(history: DataFrame, churn: int = CHURN) -> DataFrame:
    """Churned customers as a percentage of all customers."""
    return history.agg(percent(F.count_distinct(F.when(F.col("plan_id") == churn, F.col("customer_id"))),
                               F.count_distinct("customer_id")).alias("churn_percentage"))


def plan_mix_after_year(history: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers starting each plan after ``year``, as a share of all customers."""
    later = history.where(year_range("start_date", year, after=True))
    counts = later.groupBy("plan_id", "plan_name").agg(F.count_distinct("customer_id").alias("customers_count"))
    everyone = history.agg(F.count_distinct("customer_id"))
    return with_share(counts, "customers_count", everyone, "pct_customers", places=1).orderBy("plan_id", "plan_name")


def annual_customers(history: DataFrame, plan: int = ANNUAL, year: int = 2020) -> DataFrame:
    """Distinct customers with a ``plan`` row starting in ``year``."""
    rows = history.where((F.col("plan_id") == plan) & year_range("start_date", year))
    return rows.agg(F.count_distinct("customer_id").alias("annual_2020_customers"))


def _plan_rows(history: DataFrame, plan: int) -> DataFrame:
    return history.where(F.col("plan_id") == plan).select("customer_id", "start_date")


def avg_days_to_annual(history: DataFrame, from_plan: int = TRIAL, to_plan: int = ANNUAL) -> DataFrame:
    """Exact mean days over every (from, to) pair of a customer, rounded to whole days."""
    out = mean_pair_gap(_plan_rows(history, from_plan), _plan_rows(history, to_plan), "customer_id", "start_date", 0)
    return out.select(F.col("mean_gap").alias("avg_days_to_annual"))


def days_to_annual_bins(history: DataFrame, from_plan: int = TRIAL, to_plan: int = ANNUAL, width: int = 30
                        ) -> DataFrame:
    """(from, to) pairs counted in ``width``-day bins, labelled '1-30 days', '31-60 days', ...

    Bin b covers gaps b x width to (b + 1) x width - 1 and reads '(b x width + 1)-((b + 1) x width) days'.
    """
    bins = pair_gap_bins(_plan_rows(history, from_plan), _plan_rows(history, to_plan), "customer_id",
                         "start_date", width)
    label = F.concat((F.col("bin") * width + 1).cast("string"), F.lit("-"),
                     ((F.col("bin") + 1) * width).cast("string"), F.lit(" days"))
    return bins.orderBy("bin").select(label.alias("day_range"), F.col("pairs").alias("customers_count"))


def avg_days_basic_to_pro(history: DataFrame, from_plan: int = BASIC, to_plan: int = PRO, year: int = 2020
                          ) -> DataFrame:
    """Exact mean days over (from, to) pairs of a customer that both start in ``year``."""
    in_year = history.where(year_range("start_date", year))
    out = mean_pair_gap(_plan_rows(in_year, from_plan), _plan_rows(in_year, to_plan), "customer_id", "start_date", 0)
    return out.select(F.col("mean_gap").alias("avg_days_basic_to_pro"))


def transition_matrix(history: DataFrame) -> DataFrame:
    """Counts of direct moves between every pair of plans."""
    moves = with_next_plan(history).where(F.col("next_plan_id").isNotNull())
    out = moves.groupBy(F.col("plan_id").alias("from_plan_id"), F.col("next_plan_id").alias("to_plan_id")).agg(
        F.count(F.lit(1)).alias("moves"))
    return out.orderBy("from_plan_id", "to_plan_id")


def monthly_recurring_revenue(history: DataFrame) -> DataFrame:
    """Monthly revenue of the plans in force at each month's end; annual plans count a twelfth.

    A plan adds its price in its first month and takes it back in the month the next plan
    starts, so a running total over months replaces a row per customer and month.
    """
    twelfths = F.when(F.col("plan_id") == CHURN, 0).when(F.col("plan_id") == ANNUAL, F.col("price")).otherwise(F.col("price") * 12)
    moves = with_next_plan(history).withColumn("twelfths", F.coalesce(twelfths, F.lit(0)).cast("decimal(20,2)"))
    changes = moves.select(F.trunc("start_date", "MM").alias("month"), "twelfths").union(
        moves.where("next_start_date is not null").select(F.trunc("next_start_date", "MM"), -F.col("twelfths")))
    months = history.agg(F.trunc(F.min("start_date"), "MM").alias("first"), F.trunc(F.max("start_date"), "MM").alias("last")).where(
        "first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    per_month = months.join(changes.groupBy("month").agg(F.sum("twelfths").alias("change")), "month", "left")
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("month"))
    out = per_month.select(month_label("month").alias("year_month"), exact_ratio(total, F.lit(12)).alias("recurring_revenue"))
    return out.orderBy("year_month")


def payment_schedule(history: DataFrame, until: dt.date | str = UNTIL) -> DataFrame:
    """Every payment due up to ``until``: monthly or yearly from a plan's start while it is in force.

    A plan ends the day before the customer's next one starts, so of two changes on one day only
    the last counts. Payments keep the day of the month they started on; a shorter month takes
    its last day. ``amount`` is the plan's full price: changes refund nothing.
    """
    every = F.coalesce(*[F.when(F.col("plan_id") == plan, months) for plan, months in PAID_EVERY.items()])
    last = F.least(F.lit(str(until)).cast("date"), F.date_sub("next_start_date", 1))
    paid = with_next_plan(history).select("customer_id", "plan_id", "price", "start_date", every.alias("every"), last.alias("last"))
    paid = paid.where("every is not null and start_date <= last")
    months = 12 * (F.year("last") - F.year("start_date")) + F.month("last") - F.month("start_date")
    due = paid.select("*", F.explode(F.sequence(F.lit(0), months, F.col("every"))).alias("month")).withColumn(
        "payment_date", F.add_months("start_date", F.col("month")))
    return due.where("payment_date <= last").select("customer_id", "payment_date", "plan_id", F.col("price").alias("amount"))


def survival(history: DataFrame, until: dt.date | str = UNTIL) -> DataFrame:
    """Share of subscribers that stay longer than each length of stay (product-limit estimate).

    A stay runs from a customer's first plan to the first churn on or after that day. Customers
    who are still there at ``until`` count as at risk up to then, so they inform the estimate
    without being lost. Later rows are ignored, and so is whoever comes back.
    """
    last = F.lit(str(until)).cast("date")
    churned = F.col("plan_id") == CHURN
    stays = history.where(F.col("start_date") <= last).groupBy("customer_id").agg(
        F.min(F.when(~churned, F.col("start_date"))).alias("start"), F.collect_set(F.when(churned, F.col("start_date"))).alias("churns"))
    stays = stays.where("start is not null").withColumn("lost", F.expr("array_min(filter(churns, day -> day >= start))"))
    lengths = stays.groupBy(F.datediff(F.coalesce("lost", last), "start").alias("days")).agg(
        F.count("*").alias("ended"), F.count("lost").alias("customers_lost"))
    # One row per length of stay is left, so windows over all of them stay small.
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.desc("days")))).where("customers_lost > 0")
    share = F.product(1 - F.col("customers_lost") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "customers_lost", share.alias("surviving_share")).orderBy("days")


_RAW = {"history": "plan_history"}
_DISTINCT = {"history": "plan_history_distinct"}

total_customers_at = on_tables(total_customers, **_RAW)
plan_signups_at = on_tables(plan_signups, **_DISTINCT)
trial_conversions_at = on_tables(trial_conversions, **_RAW)
downgrades_at = on_tables(downgrades, **_DISTINCT)
churned_customers_at = on_tables(churned_customers, **_RAW)
churn_rate_at = on_tables(churn_rate, **_RAW)
plan_mix_after_year_at = on_tables(plan_mix_after_year, **_RAW)
annual_customers_at = on_tables(annual_customers, **_RAW)
avg_days_to_annual_at = on_tables(avg_days_to_annual, **_DISTINCT)
days_to_annual_bins_at = on_tables(days_to_annual_bins, **_DISTINCT)
avg_days_basic_to_pro_at = on_tables(avg_days_basic_to_pro, **_DISTINCT)
transition_matrix_at = on_tables(transition_matrix, **_DISTINCT)
monthly_recurring_revenue_at = on_tables(monthly_recurring_revenue, **_DISTINCT)
payment_schedule_at = on_tables(payment_schedule, **_DISTINCT)
survival_at = on_tables(survival, **_RAW)
