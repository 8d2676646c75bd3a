"""Fraud scores learned from labelled transactions of past days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import materialize

#: Weight of the penalty on large coefficients.
REGULARISATION = 0.01


def fraud_features() -> dict[str, Column]:
    """Numbers that tell how a transaction compares with its account's habits; none is ever null."""

    def log(c: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)).cast("double"), F.lit(0.0)))

    gap = F.col("seconds_since_previous")
    return {
        "amount": log(F.col("amount")),
        "amount_to_median": log(F.try_divide(F.col("amount"), F.col("account_median_amount"))),
        "is_outlier": F.coalesce(F.col("is_amount_outlier"), F.lit(False)).cast("double"),
        "is_travel": F.coalesce(F.col("is_impossible_travel"), F.lit(False)).cast("double"),
        "day_count": log(F.col("tx_count_24h")),
        "gap": log(gap),
        "is_first": gap.isNull().cast("double"),
        "distance": log(F.col("distance_km")),
        "is_night": F.coalesce(F.col("hour_of_day") < 6, F.lit(False)).cast("double"),
    }


def score_fraud(silver: DataFrame, split: dt.date) -> DataFrame:
    """Score the silver rows from day ``split`` on, learning from the labelled rows before it.

    Returns ``transaction_id``, ``is_fraud`` as it is in the row, and
    ``fraud_score`` (0 to 1, higher: fraud is likelier), which no label from
    ``split`` on has any part in. The classifier is a logistic regression over
    :func:`fraud_features`. Without labels of both kinds in the past, every
    row scores the past share of frauds, 0 if there is none.
    """
    features = fraud_features()
    rows = silver.select("transaction_id", "is_fraud", "event_date", *[c.alias(f"x_{n}") for n, c in features.items()])
    rows = materialize(rows, "fraud-features")
    past = rows.where((F.col("event_date") < F.lit(split)) & F.col("is_fraud").isNotNull())
    past = past.withColumn("label", F.col("is_fraud").cast("double"))
    later = rows.where(F.col("event_date") >= F.lit(split))
    known = {r["label"]: r["count"] for r in past.groupBy("label").count().collect()}
    if len(known) < 2:
        share = known.get(1.0, 0) / max(sum(known.values()), 1)
        return later.select("transaction_id", "is_fraud", F.lit(float(share)).alias("fraud_score"))
    steps = [
        VectorAssembler(inputCols=[f"x_{n}" for n in features], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=REGULARISATION),
    ]
    scored = Pipeline(stages=steps).fit(past).transform(later)
    return scored.select("transaction_id", "is_fraud", vector_to_array("probability")[1].alias("fraud_score"))
