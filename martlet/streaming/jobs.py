"""Streaming jobs run to completion over the activity table of a data folder.

Each job streams the folder's activity table through its checkpoint until all of it
has been read (``availableNow``), then returns the sink's contents. Sinks and
checkpoints live under the session's shared scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.session import scratch_path
from martlet.sources import read_table
from martlet.sources.tables import TABLE_SCHEMAS
from martlet.streaming import activity as S


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def activity_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into a deduplicated event table and return that table."""
    root = scratch_path(spark, "activity_ingest")
    events = S.activity_stream(spark, data_dir, name="activity.parquet")
    _run(S.ingest_stream(events, f"{root}/events", f"{root}/checkpoint"))
    return spark.read.schema(TABLE_SCHEMAS["activity"]).parquet(f"{root}/events")


def learner_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into learner progress and return the progress table."""
    root = scratch_path(spark, "progress_stream")
    events = S.activity_stream(spark, data_dir, name="activity.parquet")
    _run(S.progress_stream(events, read_table(spark, data_dir, "learner_progress"),
                           f"{root}/sink", f"{root}/checkpoint"))
    return S.read_progress(spark, f"{root}/sink")


def daily_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into per-day event counts and return them."""
    root = scratch_path(spark, "daily_counts")
    events = S.activity_stream(spark, data_dir, name="activity.parquet")
    _run(S.daily_counts_stream(events, f"{root}/counts", f"{root}/checkpoint"))
    return S.read_daily_counts(spark, f"{root}/counts")


def active_learners_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into the number of learners active in each hour, every ten minutes."""
    root = scratch_path(spark, "active_learners")
    events = S.activity_stream(spark, data_dir, name="activity.parquet")
    _run(S.active_learners_stream(events, f"{root}/sink", f"{root}/checkpoint"))
    return S.read_active_learners(spark, f"{root}/sink")


def idle_lesson_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity and return an alert for each two weeks that a started lesson was idle."""
    root = scratch_path(spark, "idle_lessons")
    events = S.activity_stream(spark, data_dir, name="activity.parquet")
    _run(S.idle_lessons_stream(events, f"{root}/sink", f"{root}/checkpoint"))
    return S.read_idle_alerts(spark, f"{root}/sink")
