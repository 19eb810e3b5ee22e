"""Streaming jobs equal their batch counterparts over many batches and a restart.

The activity table is cut into several files of consecutive events that arrive one
per micro-batch. A replayed event is placed in a later file than its first copy. The first run stops part way through; the
second run restarts from the checkpoint with the remaining files.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from martlet.operators import progress as P
from martlet.sources import read_table
from martlet.streaming import activity as S
from martlet.streaming import jobs, tables
from tests.compare import _norm, _sort_key, assert_same_rows
from martlet.plans.reference_sql import reference_sql

PARTS = 6


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_sort_key)


@pytest.fixture(scope="module")
def stream_input(spark, odd_dir):
    """Activity split into numbered files, plus a folder the stream starts empty."""
    base = tempfile.mkdtemp(prefix="stream-input-")
    activity = read_table(spark, odd_dir, "activity")
    # Files hold consecutive seq ranges, so they arrive in the order events were
    # recorded; late events (earlier ts) stay where the log put them.
    low, high = activity.agg(F.min("seq"), F.max("seq")).first()
    width = (high - low) // PARTS + 1
    parts = activity.withColumn("_part", F.floor((F.col("seq") - low) / width))
    for i in range(PARTS):
        part = parts.where(F.col("_part") == i).drop("_part")
        if i == PARTS - 1:
            # Replay, in the last file, events that first arrived in the first one.
            first = parts.where(F.col("_part") == 0).drop("_part").limit(50)
            part = part.unionByName(first)
        part.coalesce(1).write.parquet(f"{base}/staged/{i}")
    os.makedirs(f"{base}/incoming")
    yield base, activity


def _deliver(base: str, upto: int, start: int = 0) -> None:
    for i in range(start, upto):
        src = f"{base}/staged/{i}"
        name = next(f for f in os.listdir(src) if f.endswith(".parquet"))
        shutil.copy(f"{src}/{name}", f"{base}/incoming/activity-{i:03d}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_progress_stream_equals_batch_refresh_after_restart(spark, odd_dir, stream_input):
    base, activity = stream_input
    root = tempfile.mkdtemp(prefix="progress-stream-")
    stored = read_table(spark, odd_dir, "learner_progress")
    _deliver(base, 3)
    events = S.activity_stream(spark, f"{base}/incoming", files_per_batch=1)
    _run(S.progress_stream(events, stored, f"{root}/sink", f"{root}/ck"))
    _deliver(base, PARTS, start=3)
    events = S.activity_stream(spark, f"{base}/incoming", files_per_batch=1)
    _run(S.progress_stream(events, stored, f"{root}/sink", f"{root}/ck"))
    batches = spark.read.parquet(f"{root}/sink/progress").select("batch_id").distinct()
    assert batches.count() > PARTS
    got = S.read_progress(spark, f"{root}/sink")
    want = P.refresh_progress(stored, activity)
    assert _rows(got) == _rows(want)


def test_streams_read_a_table_stored_as_a_folder(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "activity").repartition(4).write.parquet(
        str(tmp_path / "activity.parquet"))
    read_table(spark, odd_dir, "learner_progress").write.parquet(
        str(tmp_path / "learner_progress.parquet"))
    for job in (jobs.activity_ingest_stream, jobs.daily_activity_counts,
                jobs.learner_progress_stream):
        whole = job(spark, str(tmp_path))
        assert whole.count() > 0 and _rows(whole) == _rows(job(spark, odd_dir))


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    schema, path = "k string, n int", str(tmp_path / "table")
    add = lambda rows, n: tables.append(spark.createDataFrame(rows, schema), path, n)
    current = lambda: sorted(tuple(r) for r in tables.latest(
        tables.read(spark, path, schema), ["k"]).collect())
    assert current() == []
    add([("a", 1), ("b", 1)], 0)
    add([("a", 2)], 1)
    add([("a", 2)], 1)
    assert current() == [("a", 2), ("b", 1)]
    add([("b", 5)], 2)
    assert current() == [("a", 2), ("b", 5)]


@pytest.mark.parametrize("start, read, name", [
    (S.active_learners_stream, S.read_active_learners, "active_learners_stream"),
    (S.idle_lessons_stream, S.read_idle_alerts, "idle_lesson_alerts")])
def test_late_events_correct_earlier_results_also_after_a_restart(
        spark, odd_dir, tmp_path, start, read, name):
    activity = read_table(spark, odd_dir, "activity")
    parts = activity.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(4)))
    run = lambda: _run(start(S.activity_stream(spark, f"{tmp_path}/in", files_per_batch=1),
                             f"{tmp_path}/sink", f"{tmp_path}/ck"))
    for i in range(4):  # each part holds events of all days, and all but the first come late
        part = parts.where(F.col("_part") == i).drop("_part").unionByName(activity.limit(20))
        part.coalesce(1).write.parquet(f"{tmp_path}/part{i}")
    os.makedirs(f"{tmp_path}/in")
    for i in range(4):
        source = next(f for f in os.listdir(f"{tmp_path}/part{i}") if f.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/part{i}/{source}", f"{tmp_path}/in/activity-{i}.parquet")
        if i % 2:
            run()
    assert_same_rows(read(spark, f"{tmp_path}/sink"), odd_dir, reference_sql()[name])


def test_ingest_stream_keeps_one_row_per_event(spark, stream_input):
    base, activity = stream_input
    root = tempfile.mkdtemp(prefix="ingest-stream-")
    events = S.activity_stream(spark, f"{base}/incoming", files_per_batch=2)
    _run(S.ingest_stream(events, f"{root}/events", f"{root}/ck"))
    again = S.activity_stream(spark, f"{base}/incoming", files_per_batch=2)
    _run(S.ingest_stream(again, f"{root}/events", f"{root}/ck"))
    got = spark.read.parquet(f"{root}/events")
    assert got.count() == activity.select("seq").distinct().count()
    assert _rows(got) == _rows(activity.dropDuplicates(["seq"]))


def test_daily_counts_stream_counts_each_event_once(spark, stream_input):
    base, activity = stream_input
    root = tempfile.mkdtemp(prefix="daily-stream-")
    events = S.activity_stream(spark, f"{base}/incoming", files_per_batch=1)
    _run(S.daily_counts_stream(events, f"{root}/counts", f"{root}/ck"))
    got = S.read_daily_counts(spark, f"{root}/counts")
    want = (activity.groupBy(F.to_date("ts").alias("day"), "lesson_id", "action")
            .agg(F.count_distinct("seq").alias("events")))
    assert _rows(got) == _rows(want)


def test_daily_counts_exact_when_files_arrive_out_of_order(spark, odd_dir):
    activity = read_table(spark, odd_dir, "activity")
    base = tempfile.mkdtemp(prefix="scrambled-")
    scrambled = activity.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(4)))
    for i in (3, 1, 0, 2):
        scrambled.where(F.col("_part") == i).drop("_part").unionByName(
            activity.limit(20)).coalesce(1).write.parquet(f"{base}/part{i}")
    os.makedirs(f"{base}/incoming")
    for n, i in enumerate((3, 1, 0, 2)):
        name = next(f for f in os.listdir(f"{base}/part{i}") if f.endswith(".parquet"))
        shutil.copy(f"{base}/part{i}/{name}", f"{base}/incoming/activity-{n}.parquet")
    root = tempfile.mkdtemp(prefix="daily-scrambled-")
    events = S.activity_stream(spark, f"{base}/incoming", files_per_batch=1)
    _run(S.daily_counts_stream(events, f"{root}/counts", f"{root}/ck"))
    got = S.read_daily_counts(spark, f"{root}/counts")
    want = (activity.groupBy(F.to_date("ts").alias("day"), "lesson_id", "action")
            .agg(F.count_distinct("seq").alias("events")))
    assert _rows(got) == _rows(want)
