"""Which customers will buy in the coming week, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebay.operators.dashboard import valid_events

WEEK = dt.timedelta(days=7)
#: What is known of a customer; each number enters the model as the logarithm of itself plus one.
SIGNS = ("purchases", "purchases_lately", "events", "events_lately", "carts_lately",
         "days_since_purchase", "days_since_event", "days_known")


def _moment(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ") + "+00:00").cast("timestamp")


def customers_at(events: DataFrame, at: dt.datetime) -> DataFrame:
    """``SIGNS`` of every user with an event before ``at``, and whether they ``bought`` in the week from then.

    One aggregate per user; nothing from ``at`` on enters the signs."""
    known = F.col("ts") < _moment(at)
    lately = known & (F.col("ts") >= _moment(at - WEEK))
    purchase = F.col("event_type") == F.lit("purchase")

    def days(since: Column) -> Column:
        return (F.unix_micros(_moment(at)) - F.unix_micros(since)) / F.lit(86_400e6)

    return (events.where(F.col("user_id").isNotNull() & (F.col("ts") < _moment(at + WEEK))).groupBy("user_id")
            .agg(F.count_if(known & purchase).alias("purchases"), F.count_if(lately & purchase).alias("purchases_lately"),
                 F.count_if(known).alias("events"), F.count_if(lately).alias("events_lately"),
                 F.count_if(lately & (F.col("event_type") == F.lit("add_to_cart"))).alias("carts_lately"),
                 days(F.max(F.when(known & purchase, F.col("ts")))).alias("days_since_purchase"),
                 days(F.max(F.when(known, F.col("ts")))).alias("days_since_event"),
                 days(F.min("ts")).alias("days_known"),
                 F.coalesce(F.bool_or(~known & purchase), F.lit(False)).cast("double").alias("bought"))
            .where(F.col("events") > 0)
            # Who never bought counts as having bought before being known.
            .withColumn("days_since_purchase", F.coalesce("days_since_purchase", F.col("days_known") * 2 + 7)))


def _vectors(customers: DataFrame) -> DataFrame:
    logs = customers.select("user_id", "bought", "purchases", *[F.log1p(sign).alias(f"log_{sign}") for sign in SIGNS])
    return VectorAssembler(inputCols=[f"log_{sign}" for sign in SIGNS], outputCol="features").transform(logs)


def learn_week(events: DataFrame, start: dt.datetime) -> LogisticRegressionModel | None:
    """A model of who bought in the week from ``start``; none if nobody was known by then."""
    customers = _vectors(customers_at(events, start))
    if customers.isEmpty():
        return None
    return LogisticRegression(labelCol="bought", regParam=1e-3, maxIter=50).fit(customers)


def _scored(customers: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    # Sums in another order change the last digits of a fit; six decimals are the same on every run.
    if model is None:
        return customers.withColumn("chance", F.lit(0.5))
    return model.transform(_vectors(customers)).withColumn("chance", F.round(vector_to_array("probability")[1], 6))


def purchase_propensity(shop: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``probability`` of a purchase in the seven days from ``cutoff`` (UTC), for each user seen before it.

    Learned from the last whole week before ``cutoff``. Events from ``cutoff`` on are never read.
    Where no user was known a week earlier, there is nothing to learn from and everyone gets 0.5."""
    past = valid_events(shop).where(F.col("ts") < _moment(cutoff))
    return _scored(customers_at(past, cutoff), learn_week(past, cutoff - WEEK)).select(
        "user_id", F.col("chance").alias("probability"))


def propensity_backtest(shop: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """How well the same model predicts the last week before ``cutoff``, learned from the week before that.

    One row: users, the share of them that bought, their average probability, and the area under the
    ROC curve when ranked by probability and by their number of purchases."""
    past = valid_events(shop).where(F.col("ts") < _moment(cutoff))
    scored = _scored(customers_at(past, cutoff - WEEK), learn_week(past, cutoff - 2 * WEEK))

    def area(by: str) -> Column:
        ranked = scored.withColumn("rank_by", F.col(by).cast("double"))
        return F.lit(BinaryClassificationEvaluator(rawPredictionCol="rank_by", labelCol="bought", numBins=0).evaluate(ranked))

    return scored.agg(F.count(F.lit(1)).alias("users"), F.avg("bought").alias("buyers_share"),
                      F.avg("chance").alias("average_probability"), area("chance").alias("auc"),
                      area("purchases").alias("auc_by_purchases"))
