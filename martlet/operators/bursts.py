"""Bursts of learner activity separated by idle gaps (time-on-lesson sessions).

A new burst starts when the gap to the learner's previous event exceeds the idle limit.
Time is cut into slices as wide as that limit, so events of one slice always belong to one
burst. Each learner's slices are aggregated first, with map-side combining and without
sorting events; one small window per learner then chains the slices whose gap is within
the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import ntz_micros, ntz_seconds_between


# Longest idle gap inside one burst, in seconds.
IDLE_GAP_SECONDS = 30 * 60


def _gap_seconds(later: str, earlier: str):
    return ntz_seconds_between(F.col(earlier), F.col(later))


def activity_bursts(activity: DataFrame, idle_gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """One row per burst: ``username, burst_start, burst_end, events, lessons``."""
    # Slices count from a fixed wall-clock origin on the zone-free timestamps, so they are
    # monotonic in ts whatever the session time zone. Copies of an event are equal rows.
    slice_of = F.floor(ntz_micros("ts") / F.lit(max(idle_gap_seconds, 1) * 1_000_000))
    events = activity.select("username", "ts", "seq", "lesson_id").distinct()
    pieces = (events.groupBy("username", slice_of.alias("slice"), "lesson_id")
              .agg(F.min("ts").alias("from"), F.max("ts").alias("to"),
                   F.count(F.lit(1)).alias("events"))
              .groupBy("username", "slice")
              .agg(F.struct(F.min("from").alias("ts")).alias("first"),
                   F.struct(F.max("to").alias("ts")).alias("last"),
                   F.sum("events").alias("events"),
                   F.collect_set("lesson_id").alias("lessons")))
    across = Window.partitionBy("username").orderBy("first")
    chained = pieces.withColumn("_prev_last", F.lag("last").over(across)).withColumn(
        "_new", F.when(F.col("_prev_last").isNull()
                       | (_gap_seconds("first.ts", "_prev_last.ts") > idle_gap_seconds), 1)
        .otherwise(0))
    chained = chained.withColumn("_burst", F.sum("_new").over(
        across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (chained.groupBy("username", "_burst")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("events").alias("events"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("lessons")))).alias("lessons"))
            .select("username", F.col("first.ts").alias("burst_start"),
                    F.col("last.ts").alias("burst_end"),
                    F.col("events").cast("bigint").alias("events"),
                    F.col("lessons").cast("bigint").alias("lessons")))


def time_on_lessons(activity: DataFrame, idle_gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """Active minutes and bursts per learner and lesson.

    The time from one event of a burst to the next belongs to the earlier event's lesson.
    Events are ordered within a learner's slice only; the time between two slices goes to the
    lesson of the last event before it. Returns ``username, lesson_id, active_minutes, bursts``.
    """
    limit = max(idle_gap_seconds, 1) * 1_000_000
    events = activity.select("username", "seq", "lesson_id", ntz_micros("ts").alias("at")).distinct()
    sliced = events.withColumn("slice", F.floor(F.col("at") / F.lit(limit)))
    in_slice = Window.partitionBy("username", "slice").orderBy("at", "seq")
    onward = sliced.withColumn("spent", F.lead("at").over(in_slice) - F.col("at"))
    slices = (onward.groupBy("username", "slice", "lesson_id")
              .agg(F.coalesce(F.sum("spent"), F.lit(0)).alias("spent"), F.min("at").alias("from"),
                   F.max(F.struct("at", "seq")).alias("last"))
              .groupBy("username", "slice")
              .agg(F.min("from").alias("from"), F.max(F.struct("last", "lesson_id")).alias("end"),
                   F.collect_list(F.struct("lesson_id", "spent")).alias("lessons")))
    by_time = Window.partitionBy("username").orderBy("slice")
    gap = F.col("from") - F.lag("end.last.at").over(by_time)
    until_next = F.lead("from").over(by_time) - F.col("end.last.at")
    chained = slices.select(
        "username", "slice", "lessons", "end",
        F.when(gap.isNull() | (gap > idle_gap_seconds * 1_000_000), 1).otherwise(0).alias("new"),
        F.when(until_next <= idle_gap_seconds * 1_000_000, until_next).otherwise(0).alias("bridge")
    ).withColumn("burst", F.sum("new").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = chained.select("username", "burst", "end", "bridge", F.explode("lessons").alias("part"))
    ends_here = F.col("part.lesson_id").eqNullSafe(F.col("end.lesson_id"))
    return (parts.select("username", "burst", F.col("part.lesson_id").alias("lesson_id"),
                         (F.col("part.spent") + F.when(ends_here, F.col("bridge")).otherwise(0))
                         .alias("spent"))
            .groupBy("username", "lesson_id", "burst").agg(F.sum("spent").alias("spent"))
            .groupBy("username", "lesson_id")
            .agg((F.sum("spent") / F.lit(60_000_000.0)).alias("active_minutes"),
                 F.count(F.lit(1)).alias("bursts")))
