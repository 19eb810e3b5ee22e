"""Weekly retention of learners by the week in which they started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Learners of each starting week who are active in that week and every later one.

    Weeks start on Monday and run up to the last one in the log, idle ones included. Each
    learner's events are reduced to their set of weeks before the shuffle, so a very active
    learner weighs no more than any other.
    """
    week = F.trunc(F.to_date("ts"), "week")
    active = (activity.groupBy("username").agg(F.collect_set(week).alias("weeks"))
              .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("learners")))
    cohorts = active.where("week = cohort_week").select(
        "cohort_week", F.col("learners").alias("cohort_size"))
    last = activity.agg(F.max(week).alias("last_week"))  # one row
    weeks = cohorts.join(last, how="cross").select(
        "cohort_week", "cohort_size",
        F.posexplode(F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS")))
        .alias("week_number", "week"))
    learners = F.coalesce("learners", F.lit(0)).cast("bigint")
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week_number", learners.alias("learners"), "cohort_size",
        (learners / F.col("cohort_size")).alias("share"))
