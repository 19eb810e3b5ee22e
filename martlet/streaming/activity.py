"""Streaming jobs over the activity log.

* ``ingest_stream``: a deduplicated event table (one row per ``seq``).
* ``progress_stream``: learner progress kept current as events arrive.
* ``daily_counts_stream``: events per day, lesson and action, late events included.
* ``active_learners_stream``: learners active in the past hour, every ten minutes.
* ``idle_lessons_stream``: started lessons that a learner leaves idle.

The first three must count every event once, and a copy may come at any time. Spark remembers
every ``seq`` for them in the state store, which ``martlet.session.DEFAULT_CONF`` keeps in
RocksDB on disk instead of in executor memory. The last two keep what repeated events cannot
change, and need no state.

Results go to plain Parquet tables; see ``martlet.streaming.tables``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions import ntz_micros
from martlet.operators import progress as P
from martlet.operators.idling import IDLE_DAYS, STRETCH_SCHEMA, activity_stretches, idle_spells
from martlet.sources.tables import TABLE_SCHEMAS
from martlet.streaming import tables

ITEM_KEYS = ["username", "lesson_id", "kind", "item"]
ITEM_SCHEMA = ("username STRING, lesson_id STRING, kind STRING, item STRING, "
               "first_seq BIGINT, first_pos INT, events BIGINT, points BIGINT, "
               "last_ts TIMESTAMP_NTZ")
PROGRESS_SCHEMA = ("username STRING, lesson_id STRING, lesson_progress INT, "
                   "completed_steps ARRAY<STRING>, models_executed ARRAY<STRING>, "
                   "queries_run INT, last_updated TIMESTAMP_NTZ, quiz_score INT, "
                   "quiz_answers STRING")
COUNT_KEYS = ["day", "lesson_id", "action"]
COUNT_SCHEMA = "day DATE, lesson_id STRING, action STRING, events BIGINT"
SEEN_SCHEMA = "slot TIMESTAMP_NTZ, username STRING, day DATE"
WINDOW_SCHEMA = "window_start TIMESTAMP_NTZ, learners BIGINT"
# Length of a window of active learners, and the time from one window's start to the next.
WINDOW_MINUTES, SLIDE_MINUTES = 60, 10


def activity_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                    name: str = "activity*.parquet") -> DataFrame:
    """Activity files arriving in ``folder`` as a stream, in file order.

    ``name`` is a pattern for Parquet files or for folders that hold the table's parts.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["activity"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}")  # braces make it a pattern


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(events: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append each new event once to a Parquet event table.

    The file sink commits every batch in its own log, so a restarted query neither
    loses nor duplicates rows; late events are kept.
    """
    deduped = events.dropDuplicates(["seq"])
    writer = deduped.writeStream.format("parquet").option("path", table_path) \
                    .outputMode("append")
    return _start(writer, checkpoint, available_now)


def progress_items_stream(events: DataFrame) -> DataFrame:
    """Streaming per-item progress aggregates (update mode)."""
    return P.aggregate_items(P.event_items(events.dropDuplicates(["seq"])))


def progress_stream(events: DataFrame, stored: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the progress table in ``sink`` current; see ``read_progress``.

    The sink starts from the ``stored`` progress rows. Each batch rebuilds the rows of the
    learners and lessons it touched, from their items and their stored row, and adds them. It
    reads no partition without such a learner.
    """
    spark = events.sparkSession
    base, parts, table = (f"{sink.rstrip('/')}/{name}" for name in ("stored", "items", "progress"))
    if not tables.written(spark, table):
        tables.append(stored.withColumn("bucket", tables.learner_bucket()), base, -1, "bucket")
        tables.append(_fold(spark.createDataFrame([], ITEM_SCHEMA), stored), table, -1)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tables.append(batch.select(*P.ITEM_COLUMNS, tables.learner_bucket()), parts, batch_id,
                      "bucket")
        items = tables.read(session, parts, f"{ITEM_SCHEMA}, bucket INT")
        changed = items.where(F.col("batch_id") == batch_id).select("bucket", *P.KEYS).distinct()
        touched = [r.bucket for r in changed.select("bucket").distinct().collect()]

        def of_touched(rows: DataFrame, keys: list[str]) -> DataFrame:
            found = rows.where(F.col("bucket").isin(touched)).join(
                changed.select(*P.KEYS), P.KEYS, "left_semi")
            return tables.latest(found.drop("bucket"), keys)

        before = tables.read(session, base, f"{TABLE_SCHEMAS['learner_progress']}, bucket INT")
        tables.append(_fold(of_touched(items, ITEM_KEYS), of_touched(before, P.KEYS)), table,
                      batch_id)

    writer = progress_items_stream(events).writeStream.outputMode("update") \
        .foreachBatch(upsert_batch)
    return _start(writer, checkpoint, available_now)


def read_progress(spark: SparkSession, sink: str) -> DataFrame:
    """The progress rows that the sink holds."""
    return tables.latest(tables.read(spark, f"{sink.rstrip('/')}/progress", PROGRESS_SCHEMA),
                         P.KEYS)


def _fold(items: DataFrame, stored: DataFrame) -> DataFrame:
    folded = P.fold_progress(P.decode_progress(stored), P.rollup_items(items))
    return folded.select(*P.PROGRESS_COLUMNS)


def daily_counts_stream(events: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Distinct events per calendar day of ``ts``, lesson and action.

    The day is taken from ``ts`` as written, with no time-zone shift. An event counts once
    however late it or its copy arrives. The counts themselves are small (days x lessons x
    actions) and kept without expiry.
    """
    counts = (events.dropDuplicates(["seq"])
              .groupBy(F.to_date("ts").alias("day"), "lesson_id", "action")
              .agg(F.count(F.lit(1)).alias("events")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: tables.append(batch, sink, batch_id))
    return _start(writer, checkpoint, available_now)


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-day counts held by a ``daily_counts_stream`` sink."""
    return tables.latest(tables.read(spark, sink, COUNT_SCHEMA), COUNT_KEYS)


def active_learners_stream(events: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Distinct learners active in each hour, for an hour that starts every ten minutes.

    Each batch adds the learners that it saw in each ten minutes, and then renews the figures of
    the windows that these belong to. Late events so correct earlier windows, however late they
    are, and repeated ones change nothing. A batch reads only the days that it touches.
    """
    seen, figures = f"{sink.rstrip('/')}/seen", f"{sink.rstrip('/')}/figures"
    slide = SLIDE_MINUTES * 60
    slot = F.floor(ntz_micros("ts") / F.lit(slide * 1_000_000)) * slide
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    starts = F.explode(F.array(*[
        F.col("slot") - F.make_dt_interval(mins=F.lit(minutes))
        for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)])).alias("window_start")

    def renew(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = batch.select((origin + F.make_dt_interval(secs=slot)).alias("slot"), "username"
                             ).distinct()
        tables.append(found.withColumn("day", F.to_date("slot")), seen, batch_id, "day")
        rows = tables.read(session, seen, SEEN_SCHEMA)
        new = rows.where(F.col("batch_id") == batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]
        near = {day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)}
        windows = (rows.where(F.col("day").isin(sorted(near))).select(starts, "username")
                   .join(new.select(starts).distinct(), "window_start", "left_semi")
                   .groupBy("window_start").agg(F.count_distinct("username").alias("learners")))
        tables.append(windows, figures, batch_id)

    return _start(events.writeStream.foreachBatch(renew), checkpoint, available_now)


def read_active_learners(spark: SparkSession, sink: str) -> DataFrame:
    """Current figures of an ``active_learners_stream`` sink, per window."""
    figures = tables.latest(tables.read(spark, f"{sink.rstrip('/')}/figures", WINDOW_SCHEMA),
                            ["window_start"])
    return figures.select(
        "window_start", (F.col("window_start") + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES)))
        .alias("window_end"), "learners")


def idle_lessons_stream(events: DataFrame, sink: str, checkpoint: str,
                        idle_days: int = IDLE_DAYS, available_now: bool = True
                        ) -> StreamingQuery:
    """Keep what ``read_idle_alerts`` needs: when each learner was active in each lesson.

    A batch adds at most one row per learner, lesson and idle limit's length of time. Rows of
    different batches merge in any order and any number of times.
    """
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: tables.append(
        activity_stretches(batch, idle_days), sink, batch_id))
    return _start(writer, checkpoint, available_now)


def read_idle_alerts(spark: SparkSession, sink: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """One alert per idle spell by what has arrived so far.

    A late event withdraws the alert that it disproves.
    """
    return idle_spells(tables.read(spark, sink, STRETCH_SCHEMA), idle_days)
