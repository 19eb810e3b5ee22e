"""Idle spells: long times in which a learner leaves a started lesson alone.

Time is cut into slices as long as the idle limit. Two events of one slice are always nearer than
the limit, so a spell can only lie between the last event of one slice and the first of a later
one. A learner's events in a lesson thus shrink to one row per slice. Such rows can be merged in
any order, and again, so they may come from repeated and late batches of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import ntz_micros

IDLE_DAYS = 14
DAY_MICROS = 86_400_000_000
STRETCH_SCHEMA = ("username STRING, lesson_id STRING, slice BIGINT, first_ts TIMESTAMP_NTZ, "
                  "last_ts TIMESTAMP_NTZ, completed_ts TIMESTAMP_NTZ")
KEYS = ["username", "lesson_id"]


def activity_stretches(activity: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """First and last event and first completion per learner, lesson and slice of time."""
    slice_of = F.floor(ntz_micros("ts") / F.lit(idle_days * DAY_MICROS))
    return activity.groupBy(*KEYS, slice_of.alias("slice")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.when(F.col("action") == "lesson_completed", F.col("ts"))).alias("completed_ts"))


def idle_spells(stretches: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Every time of ``idle_days`` or more without an event, up to the latest event of all.

    Spells from the first completion of the lesson on are left out. Returns ``username,
    lesson_id, idle_since, alert_at``.
    """
    merged = stretches.groupBy(*KEYS, "slice").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.min("completed_ts").alias("completed_ts"))
    latest = stretches.agg(F.max("last_ts").alias("latest"))  # a single row
    pair = Window.partitionBy(*KEYS)
    onward = merged.join(F.broadcast(latest)).select(
        *KEYS, F.col("last_ts").alias("idle_since"),
        F.coalesce(F.lead("first_ts").over(pair.orderBy("slice")), "latest").alias("until"),
        F.min("completed_ts").over(pair).alias("completed"))
    long = ntz_micros("until") - ntz_micros("idle_since") >= idle_days * DAY_MICROS
    open_then = F.col("completed").isNull() | (F.col("idle_since") < F.col("completed"))
    return onward.where(long & open_then).select(
        *KEYS, "idle_since",
        (F.col("idle_since") + F.make_dt_interval(days=F.lit(idle_days))).alias("alert_at"))
