"""Forecast which started lessons will be completed, learned from the log itself.

How a learner's activity up to an earlier moment relates to the completions after it is fitted
with a logistic regression, which is then applied to the activity up to now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import ntz_micros, ntz_seconds_between
from martlet.operators.accounts import ntz_literal
from martlet.session import scratch_path

KEYS = ["username", "lesson_id"]
FEATURES = ["lesson_pace", "day_pace", "learner_pace"]


def lesson_counts(activity: DataFrame, moments: dict[str, dt.datetime]) -> DataFrame:
    """One row per learner and lesson with counts of the events before each of some moments.

    For a moment named ``m`` these are ``n_m`` events on ``days_m`` days, ``done_m`` if one of them
    completed the lesson, and ``of_learner_m`` events of the learner in all lessons. ``first`` is
    the time of the first event. The log is read and shuffled once for all moments.
    """
    day = F.floor(ntz_micros("ts") / F.lit(86_400_000_000))
    # Dealt by day too, so that the events of a busy learner are counted in many tasks.
    events = (activity.where(F.col("ts") < ntz_literal(max(moments.values())))
              .select(*KEYS, day.alias("day"), "seq", "ts",
                      F.col("action").eqNullSafe("lesson_completed").alias("done"))
              .repartition(*KEYS, "day").distinct())
    before = {m: F.col("ts") < ntz_literal(moment) for m, moment in moments.items()}
    days = events.groupBy(*KEYS, "day").agg(
        F.min("ts").alias("first"), *[F.count_if(b).alias(f"n_{m}") for m, b in before.items()],
        *[F.max(b & F.col("done")).alias(f"done_{m}") for m, b in before.items()])
    lessons = days.groupBy(*KEYS).agg(
        F.min("first").alias("first"), *[F.sum(f"n_{m}").alias(f"n_{m}") for m in moments],
        *[F.count_if(F.col(f"n_{m}") > 0).alias(f"days_{m}") for m in moments],
        *[F.max(f"done_{m}").alias(f"done_{m}") for m in moments])
    learner = Window.partitionBy("username")  # at most one row per lesson
    return lessons.select("*", *[F.sum(f"n_{m}").over(learner).alias(f"of_learner_{m}")
                                 for m in moments])


def open_lessons(lessons: DataFrame, name: str, at: dt.datetime) -> DataFrame:
    """Lessons that were started but not completed before a moment, with the pace of the activity.

    Paces are logarithms of monthly rates since the log began, so that logs of different lengths
    compare: of events in the lesson, of days with one, and of the learner's events in all lessons.
    """
    length = lessons.agg(F.min("first").alias("first")).withColumn("at", ntz_literal(at)).select(
        F.greatest(ntz_seconds_between("first", "at"), F.lit(86_400.0)).alias("length"))
    pace = lambda count: F.log((F.col(f"{count}_{name}") + 0.5) * (30 * 86_400) / F.col("length"))
    return (lessons.where(f"n_{name} > 0 AND NOT done_{name}").join(F.broadcast(length))
            .withColumns({"lesson_pace": pace("n"), "day_pace": pace("days"),
                          "learner_pace": pace("of_learner")}))


def completion_forecast(activity: DataFrame, at: dt.datetime, until: dt.datetime) -> DataFrame:
    """Chance of each open lesson to be completed from ``at`` up to, not including, ``until``.

    Events from ``at`` on are ignored. The model learns from the completions in the same length of
    time before ``at``. With too short a log to learn from, every chance is 0.5.
    """
    spark = activity.sparkSession
    earlier = at - (until - at)
    counts = lesson_counts(activity, {"then": earlier, "now": at})
    # Written once, because fitting reads it several times.
    path = scratch_path(spark, "lesson_counts")
    counts.write.parquet(path)
    lessons = spark.read.schema(counts.schema).parquet(path)
    known = open_lessons(lessons, "then", earlier).select(
        *FEATURES, F.col("done_now").cast("double").alias("label"))
    now = open_lessons(lessons, "now", at)
    learned = known.agg(F.count_distinct("label")).first()[0]
    if learned < 2:
        return now.select(*KEYS, F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(known))
    # Only the fitted numbers go to the tasks: the model itself holds on to the session.
    odds = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients.toArray()):
        odds += F.col(feature) * float(weight)
    return now.select(*KEYS, (1 / (1 + F.exp(-odds))).alias("probability"))
