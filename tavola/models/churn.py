"""Churn propensity of active subscribers, learned from the plan history.

For a snapshot date D every customer gets features from its history up to D: current
plan, days on it, tenure, number of changes, past churns, whether it had a trial and
how many of its moves went to a cheaper plan. A customer is *active* at D when its
latest state is not churn. The label is whether a churn state starts in (D, D + horizon].

Scoring uses ``as_of``, by default the last start date, so every state change counts.
Training uses evenly spaced snapshots over the whole history up to ``as_of - horizon``, whose
labels are fully observed; a customer is one example in each of them. The model is a
Spark ML logistic regression, so training and scoring are distributed; features are
grouped aggregates per customer (map-side partial aggregation), never a per-customer
window over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.operators.transitions import with_next

CHURN_PLAN = 4
HORIZON_DAYS = 90
# Plan order by price, for counting moves to a cheaper plan: trial, basic, pro, annual.
PLAN_PRICE_RANK = {0: 0, 1: 1, 2: 2, 3: 3}
NUMERIC_FEATURES = ["days_in_plan", "tenure_days", "changes", "past_churns", "had_trial", "cheaper_moves"]


def _rank(plan: Column) -> Column:
    expr = F.lit(None)
    for code, rank in PLAN_PRICE_RANK.items():
        expr = F.when(plan == code, F.lit(rank)).otherwise(expr)
    return expr


TRAINING_SNAPSHOTS = 12


def _as_of_column(history: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """A one-row frame with the snapshot date ``_as_of``."""
    last = F.max("start_date") if as_of is None else F.lit(str(as_of)).cast("date")
    return history.agg(last.alias("_as_of"))


def _training_snapshots(history: DataFrame, as_of: dt.date | str | None, horizon_days: int) -> DataFrame:
    """At most ``TRAINING_SNAPSHOTS`` dates ``_as_of``, the last one ``horizon_days`` before ``as_of``."""
    span = history.agg(F.min("start_date").alias("first")).crossJoin(_as_of_column(history, as_of))
    last = F.date_sub("_as_of", horizon_days)
    back = F.floor(F.greatest(F.datediff(last, "first"), F.lit(0)) * F.col("step") / TRAINING_SNAPSHOTS).cast("int")
    steps = F.explode(F.sequence(F.lit(0), F.lit(TRAINING_SNAPSHOTS - 1))).alias("step")
    return span.select("*", steps).select(F.date_sub(last, back).alias("_as_of")).distinct()


def features_at(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per customer and snapshot date ``_as_of``, features from its distinct history up to then.

    ``snapshot`` has at most ``TRAINING_SNAPSHOTS`` rows and is broadcast to every task.
    """
    moves = with_next(history, "customer_id", ["start_date", "plan_id"],
                      {"_next_plan": "plan_id", "_next_start": "start_date"})
    rows = moves.crossJoin(F.broadcast(snapshot)).where(F.col("start_date") <= F.col("_as_of"))
    move_known = F.col("_next_start").isNotNull() & (F.col("_next_start") <= F.col("_as_of"))
    cheaper = move_known & (_rank(F.col("_next_plan")) < _rank(F.col("plan_id")))
    latest = F.struct("start_date", "plan_id")
    per_customer = rows.groupBy("customer_id", "_as_of").agg(
        F.max_by("plan_id", latest).alias("current_plan"),
        F.max("start_date").alias("_current_start"),
        F.min("start_date").alias("_first_start"),
        F.count(F.lit(1)).alias("changes"),
        F.sum((F.col("plan_id") == CHURN_PLAN).cast("int")).alias("past_churns"),
        F.max((F.col("plan_id") == 0).cast("int")).alias("had_trial"),
        F.sum(cheaper.cast("int")).alias("cheaper_moves"),
    )
    return per_customer.select(
        "customer_id", "_as_of", "current_plan",
        F.datediff("_as_of", "_current_start").alias("days_in_plan"),
        F.datediff("_as_of", "_first_start").alias("tenure_days"),
        "changes", "past_churns", "had_trial", "cheaper_moves",
    )


def active_at(features: DataFrame) -> DataFrame:
    """Customers whose latest state at the snapshot is not churn."""
    return features.where(F.col("current_plan") != CHURN_PLAN)


def labels(history: DataFrame, snapshot: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers and snapshots with a churn state starting in (snapshot, snapshot + horizon]."""
    window = history.crossJoin(F.broadcast(snapshot)).where(
        (F.col("plan_id") == CHURN_PLAN) & (F.col("start_date") > F.col("_as_of"))
        & (F.col("start_date") <= F.date_add("_as_of", horizon_days)))
    return window.select("customer_id", "_as_of").distinct().withColumn("label", F.lit(1.0))


def training_set(history: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = HORIZON_DAYS
                 ) -> DataFrame:
    """Active customers at each training snapshot with their features and observed label."""
    snapshot = _training_snapshots(history, as_of, horizon_days)
    active = active_at(features_at(history, snapshot))
    labelled = active.join(labels(history, snapshot, horizon_days), ["customer_id", "_as_of"], "left")
    return labelled.withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def _pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["current_plan"], outputCols=["plan_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["plan_vec", *NUMERIC_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def fit(train: DataFrame) -> PipelineModel:
    return _pipeline().fit(train)


def held_out_auc(history: DataFrame, as_of: dt.date | str | None = None, seed: int = 7) -> float:
    """Area under the ROC curve on about 30% of the customers, kept out of training in every snapshot."""
    data = training_set(history, as_of)
    kept_out = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(10)) < 3
    train, test = data.where(~kept_out), data.where(kept_out)
    scored = fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def churn_propensity(history: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = HORIZON_DAYS
                     ) -> DataFrame:
    """Score each subscriber active at ``as_of`` with the probability of churning within the horizon.

    Columns: customer_id, scored_at, current_plan, days_in_plan, tenure_days,
    churn_probability.
    """
    model = fit(training_set(history, as_of, horizon_days))
    current = active_at(features_at(history, _as_of_column(history, as_of)))
    scored = model.transform(current)
    return scored.select(
        "customer_id", F.col("_as_of").alias("scored_at"), "current_plan", "days_in_plan", "tenure_days",
        vector_to_array("probability")[1].alias("churn_probability"),
    )
