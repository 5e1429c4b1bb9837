"""Predicting whether new accounts keep using the platform.

Features are first-week activity counts per new account (computed by Spark
aggregates); the label is activity in the third week.  A logistic regression from
Spark MLlib is fitted on accounts whose third week lies inside the log, then scores
accounts whose first week is complete.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.activity import cohort_accounts, activity_rows

FEATURES = ["first_week_events", "first_week_days", "first_week_likes", "first_week_posts", "first_week_follows"]


def first_week_features(staged: DataFrame, accounts: DataFrame, first: str, last: str) -> DataFrame:
    """Per account created in ``[first, last]``: first-week features and the return label."""
    cohort = cohort_accounts(accounts, first, last)
    daily = activity_rows(staged).groupBy("user_id", "ts_date", "event_name").agg(F.count(F.lit(1)).alias("n"))
    rows = daily.join(cohort, "user_id")
    offset = F.datediff("ts_date", "cohort_date")
    in_week = offset.between(0, 6)

    def week_count(kind=None):
        cond = in_week if kind is None else in_week & (F.col("event_name") == kind)
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    per_user = rows.groupBy("user_id").agg(
        week_count().alias("first_week_events"),
        F.count_distinct(F.when(in_week, F.col("ts_date"))).alias("first_week_days"),
        week_count("like").alias("first_week_likes"),
        week_count("post").alias("first_week_posts"),
        week_count("follow").alias("first_week_follows"),
        (F.count(F.when(offset.between(14, 20), F.lit(1))) > 0).cast("double").alias("label"),
    )
    joined = cohort.join(per_user, "user_id", "left")
    return joined.fillna(0, FEATURES + ["label"]).select(
        "user_id", "cohort_date", *[F.col(c).cast("double").alias(c) for c in FEATURES], "label"
    )


def return_model(training: DataFrame):
    """Fit the feature assembler and logistic regression on labelled accounts."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(training)


def predict_long_term_return(
    staged: DataFrame,
    accounts: DataFrame,
    train_first: str = "2025-03-03",
    train_last: str = "2025-03-10",
    score_last: str = "2025-03-24",
) -> DataFrame:
    """``user_id, cohort_date, first_week_events, return_probability`` for new accounts."""
    training = first_week_features(staged, accounts, train_first, train_last)
    model = return_model(training)
    scoring = first_week_features(staged, accounts, train_first, score_last)
    scored = model.transform(scoring)
    probability = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("user_id", "cohort_date", F.col("first_week_events").cast("bigint").alias("first_week_events"), probability.alias("return_probability"))
