"""How many learners are active, in which lessons, and where each of them stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A sketch of 2 ** 14 registers has a standard error of 0.8%, and is exact on small groups.
SKETCH_BITS = 14


def add_daily_learners(activity: DataFrame, store: str) -> None:
    """Append one summary of the active learners of each day in ``activity`` to ``store``.

    A summary is a mergeable sketch of the distinct usernames, a few kilobytes at most. Events
    of a day may be added in several calls, and again, without counting a learner twice.
    """
    (activity.groupBy(F.to_date("ts").alias("day"))
     .agg(F.hll_sketch_agg("username", F.lit(SKETCH_BITS)).alias("learners"))
     .write.mode("append").parquet(store))


def learners_by_period(spark: SparkSession, store: str) -> DataFrame:
    """Distinct learners per week and calendar month, from the stored daily summaries alone."""
    days = spark.read.schema("day DATE, learners BINARY").parquet(store)
    periods = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("period"), F.trunc("day", kind).alias("period_start"))
        for kind in ("week", "month")]))
    return (days.select(periods.alias("p"), "learners").groupBy("p.period", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).cast("double")
                 .alias("learners")))


def lesson_overlap(activity: DataFrame) -> DataFrame:
    """Learners that each pair of lessons shares, and learners active in either.

    Learners are first reduced to their sets of lessons, and equal sets to one row with a
    count, so pairs are formed from a few sets instead of from the log or from every learner.
    """
    pairs = activity.select("username", "lesson_id").distinct()
    sets = (pairs.groupBy("username").agg(F.sort_array(F.collect_set("lesson_id")).alias("own"))
            .groupBy("own").agg(F.count(F.lit(1)).alias("learners")))
    first = sets.select("own", "learners", F.explode("own").alias("lesson_a"))
    shared = (first.select("learners", "lesson_a", F.explode("own").alias("lesson_b"))
              .where("lesson_a < lesson_b").groupBy("lesson_a", "lesson_b")
              .agg(F.sum("learners").alias("both")))
    totals = pairs.groupBy("lesson_id").agg(F.count(F.lit(1)).alias("n"))
    # Every pair of lessons has a row, also those that share nobody.
    every = totals.select(F.col("lesson_id").alias("lesson_a"), F.col("n").alias("n_a")).join(
        totals.select(F.col("lesson_id").alias("lesson_b"), F.col("n").alias("n_b")),
        F.col("lesson_a") < F.col("lesson_b"))
    both = F.coalesce("both", F.lit(0))
    return every.join(shared, ["lesson_a", "lesson_b"], "left").select(
        "lesson_a", "lesson_b", both.cast("double").alias("learners_both"),
        (F.col("n_a") + F.col("n_b") - both).cast("double").alias("learners_either"))


def ranks_within(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``rows`` with ``rank``, ``learners`` and ``percentile`` of their value in their group.

    The highest value has rank 1, equal values share a rank, and the next one skips as many.
    ``percentile`` is 100 times the share of the group's rows with the same value or a lower
    one. Ranks are sums over the counts of each distinct value, so no task sorts a whole group.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy(group).orderBy(F.desc(value))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        F.col(group).alias("_group"), F.col(value).alias("_value"),
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"),
        F.sum("_n").over(Window.partitionBy(group)).alias("learners"))
    return rows.join(ranks, F.col(group).eqNullSafe(F.col("_group"))
                     & F.col(value).eqNullSafe(F.col("_value"))).select(
        *rows.columns, (F.col("_higher") + 1).alias("rank"), "learners",
        (F.lit(100.0) * (F.col("learners") - F.col("_higher")) / F.col("learners"))
        .alias("percentile"))
