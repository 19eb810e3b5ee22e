"""Hand-written cases of the learner export, worksheets, sandbox checks and reports.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from martlet.operators.accounts import unexpired_sessions
from martlet.operators.export import learner_documents
from martlet.operators.forecast import completion_forecast, lesson_counts
from martlet.operators.progress import progress_history
from martlet.operators.retention import weekly_retention
from martlet.operators.runs import run_failure_causes
from martlet.operators.sandbox import build_check
from martlet.plans import account_jobs, mart_jobs, marts, progress_jobs
from martlet.sources import read_table
from tests.conftest import data_root


def test_build_check_names_the_problem(spark):
    texts = {
        "base": "select 1", "child": "select * from {{ ref( 'base' ) }}",
        "grand": '-- ref("child")\nselect 1', "not_a_ref": "href('nowhere') my_ref('gone')",
        "blank": " \t\r\n", "on_blank": "ref('blank')", "lost": "ref('gone') ref('base')",
        "on_lost": "ref('lost')", "one": "ref('two')", "two": "ref('one')", "on_cycle": "ref('one')",
        "own": "ref('own')", "other_case": "ref('Base')", "none": None,
    }
    rows = [("ada", "l1", name, text) for name, text in texts.items()]
    rows.append(("bo", "l1", "grand", "select 1"))
    found = build_check(spark.createDataFrame(
        rows, "username string, lesson_id string, model_name string, model_sql string")).collect()
    problems = {r.model_name: r.problem for r in found if r.username == "ada"}
    assert problems == {
        "base": None, "child": None, "grand": None, "not_a_ref": None, "blank": "empty",
        "none": "empty", "on_blank": "blocked", "lost": "missing_parent", "on_lost": "blocked",
        "one": "blocked", "two": "blocked", "on_cycle": "blocked", "own": "blocked",
        "other_case": "missing_parent"}
    assert all(r.buildable == (r.problem is None) for r in found)


def test_worksheet_carries_on_after_a_failing_text(spark, small_dir):
    texts = {"broken": "SELECT nothing FROM nowhere", "at_run": "SELECT raise_error('no') AS x",
             "sizes": "SELECT * FROM VALUES ('é', 1L), (NULL, NULL) AS t(a, b)"}
    found = {r.name: tuple(r)[1:] for r in
             mart_jobs.learner_worksheet(spark, small_dir, texts=texts).collect()}
    assert found == {"broken": (False, None, None, None), "at_run": (False, None, None, None),
                     "sizes": (True, 2, 2, 10 / 1024)}


def test_sample_worksheet(spark, small_dir):
    found = {r.name: r for r in mart_jobs.learner_worksheet(spark, small_dir).collect()}
    assert not found["status"].succeeded and found["status"].rows is None
    assert (found["schema"].rows, found["schema"].kb) == (1, 16 / 1024)
    assert found["days"].rows == mart_jobs.refined_orders(spark, small_dir).count()


def test_export_holds_every_row_of_a_learner(spark):
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 120000)
    learners = spark.createDataFrame(
        [("ada", "hash-a", "a@x.y", "learner_1", at), ("bo", "hash-b", "b@x.y", "learner_2", None)],
        "username string, password_hash string, email string, schema_name string, "
        "created_at timestamp_ntz")
    progress = spark.createDataFrame(
        [("ada", "l2", 5, '["b", "a", "b"]', None, 1, at, None, None),
         ("ada", "l1", 9, None, "[]", 0, at.replace(microsecond=0), 3, '{"q": 1}'),
         ("gone", "l1", 9, None, None, 0, at, None, None)],
        "username string, lesson_id string, lesson_progress int, completed_steps string, "
        "models_executed string, queries_run int, last_updated timestamp_ntz, quiz_score int, "
        "quiz_answers string")
    edits = spark.createDataFrame(
        [("ada", "l1", "m", "a\r\n  b", at)], "username string, lesson_id string, "
        "model_name string, model_sql string, last_updated timestamp_ntz")
    sessions = spark.createDataFrame(
        [("token-1", '{"username": "\\u0061da"}', at), ("token-2", '{"username": "Ada"}', at)],
        "session_token string, session_data string, created_at timestamp_ntz")
    ada, bo = learner_documents(learners, progress, edits, sessions).orderBy("username").collect()
    assert ada.created_at == "2026-01-02 03:04:05.12" and ada.saved_logins == 1
    assert [tuple(p) for p in ada.progress] == [
        ("l1", 9, [], [], 0, "2026-01-02 03:04:05", 3, '{"q": 1}'),
        ("l2", 5, ["b", "a", "b"], [], 1, "2026-01-02 03:04:05.12", None, None)]
    assert [tuple(e) for e in ada.edits] == [("l1", "m", "a\r\n  b", "2026-01-02 03:04:05.12")]
    assert tuple(bo) == ("bo", "b@x.y", "learner_2", None, [], [], 0)


def test_export_writes_one_document_per_learner(spark, small_dir, tmp_path):
    target = str(tmp_path / "export")
    returned = {r.username: r for r in
                account_jobs.learner_data_export(spark, small_dir, target).collect()}
    texts = [line for part in (tmp_path / "export").glob("part-*")
             for line in part.read_text(encoding="utf-8").split("\n") if line]
    learners = read_table(spark, small_dir, "learners").collect()
    assert len(texts) == len(returned) == len(learners)
    for document in map(json.loads, texts):
        assert document == returned[document["username"]].asDict(recursive=True)
    everything = "\n".join(texts)
    tokens = read_table(spark, small_dir, "login_sessions").select("session_token").collect()
    assert not any(r.password_hash in everything for r in learners)
    assert not any(r.session_token in everything for r in tokens)
    edits = read_table(spark, small_dir, "model_edits").collect()
    saved = {(r.username, e.lesson_id, e.model_name): e.model_sql
             for r in returned.values() for e in r.edits}
    assert saved == {(e.username, e.lesson_id, e.model_name): e.model_sql for e in edits
                     if e.username in returned}


def test_monthly_sales_compare_calendar_months(spark):
    orders = spark.createDataFrame(
        [("completed", "2026-01-05", "a", 10.0), ("completed", "2026-02-01", "a", 5.0),
         ("completed", "2026-04-01", "a", None), ("completed", "2026-05-01", "a", 2.0),
         ("completed", None, "a", 1.0), ("Completed", "2026-01-05", "a", 99.0),
         ("completed", "2026-01-05", None, 0.0), ("completed", "2026-02-05", None, 3.0)],
        "status string, order_date string, store_location string, amount double") \
        .selectExpr("status", "cast(order_date as date) order_date", "store_location", "amount")
    found = {(str(r.month), r.store_location): tuple(r)[2:] for r in
             marts.monthly_sales(orders).collect()}
    assert found == {
        ("2026-01-01", "a"): (1, 10.0, None, None), ("2026-02-01", "a"): (1, 5.0, 10.0, 0.5),
        ("2026-04-01", "a"): (1, None, None, None), ("2026-05-01", "a"): (1, 2.0, None, None),
        ("None", "a"): (1, 1.0, None, None), ("2026-01-01", None): (1, 0.0, None, None),
        ("2026-02-01", None): (1, 3.0, 0.0, None)}


def _activity(spark, rows):
    return spark.createDataFrame(
        [(user, "l1", seq, dt.datetime.fromisoformat(ts), action) for user, seq, ts, action in rows],
        "username string, lesson_id string, seq bigint, ts timestamp_ntz, action string")


def test_retention_lists_idle_weeks(spark):
    log = _activity(spark, [
        ("ada", 1, "2026-03-01T23:59:59", "logout"), ("ada", 2, "2026-03-16T00:00:00", "logout"),
        ("bo", 3, "2026-02-23T00:00:00", "logout"), ("bo", 3, "2026-02-23T00:00:00", "logout"),
        ("cy", 4, "2026-03-16T10:00:00", "page_viewed")])
    found = sorted((str(r.cohort_week), *tuple(r)[1:]) for r in weekly_retention(log).collect())
    assert found == [("2026-02-23", 0, 2, 2, 1.0), ("2026-02-23", 1, 0, 2, 0.0),
                     ("2026-02-23", 2, 0, 2, 0.0), ("2026-02-23", 3, 1, 2, 0.5),
                     ("2026-03-16", 0, 1, 1, 1.0)]


def test_history_adds_up_by_the_day_of_each_event(spark):
    log = _activity(spark, [
        ("ada", 1, "2026-03-02T10:00:00", "query_executed"),
        ("ada", 1, "2026-03-02T10:00:00", "query_executed"),
        ("ada", 2, "2026-03-03T10:00:00", "lesson_completed"),
        ("ada", 3, "2026-03-01T10:00:00", "model_saved"),
        ("ada", 4, "2026-03-04T10:00:00", "logout")])
    stored = spark.createDataFrame([("ada", "l1", 60)],
                                   "username string, lesson_id string, lesson_progress int")
    found = [(r.day.day, r.points, r.progress) for r in
             progress_history(stored, log).orderBy("day").collect()]
    assert found == [(1, 5, 65), (2, 10, 75), (3, 35, 100)]


def test_history_ends_at_the_refreshed_progress(spark, small_dir):
    last = {}
    for r in progress_jobs.progress_history(spark, small_dir).orderBy("day").collect():
        last[r.username, r.lesson_id] = r.progress
    refreshed = {(r.username, r.lesson_id): r.lesson_progress for r in
                 progress_jobs.learner_progress_refresh(spark, small_dir).collect()}
    assert last and all(refreshed[pair] == value for pair, value in last.items())


def test_failure_causes_take_the_first_named_kind(spark):
    at = dt.datetime(2026, 1, 1)
    runs = spark.createDataFrame(
        [("l", "m", "ada", at, "1 error in model a\nDATABASE Error in Model b\nRuntime error in model c", 1),
         ("l", "m", "ada", at, "database error in model x", None), ("l", "m", "bo", at, None, None),
         ("l", "m", "bo", at, "Database  error in model x", 2), ("l", "m", "bo", at, "SUCCESS", None),
         ("l", "m", "bo", at, "Database error in model x", 0)],
        "lesson_id string, model string, username string, started_at timestamp_ntz, log string, "
        "exit_code int")
    found = {r.cause: (r.runs, r.learners) for r in run_failure_causes(runs).collect()}
    assert found == {"database": (2, 1), "unknown": (2, 1)}


def test_any_result_can_be_profiled(spark, small_dir):
    texts = {"dotted": "SELECT total_revenue * 1.2 FROM fact_sales WHERE total_revenue = 1e300",
             "same_names": "SELECT 1L AS a, 'xy' AS a, 2 AS `b.c`"}
    found = {r.name: tuple(r)[1:] for r in
             mart_jobs.learner_worksheet(spark, small_dir, texts=texts).collect()}
    assert found == {"dotted": (True, 0, 1, 0.0), "same_names": (True, 1, 3, 14 / 1024)}


def test_changed_inputs_rebuild_the_marts(spark, small_dir, tmp_path):
    for name in mart_jobs.MART_INPUTS:
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    count = lambda: mart_jobs.learner_sql_query(
        spark, str(tmp_path), "someone", "SELECT count(*) AS n FROM shop_orders").first().n
    first = count()
    read_table(spark, small_dir, "shop_orders").limit(3).write.mode("append").parquet(
        str(tmp_path / "shop_orders.parquet"))
    assert count() == first + 3


def test_accounts_without_a_given_time_use_the_current_one(spark):
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    sessions = spark.createDataFrame(
        [("old", "{}", now - dt.timedelta(hours=25)), ("new", "{}", now - dt.timedelta(hours=23))],
        "session_token string, session_data string, created_at timestamp_ntz")
    assert [r.session_token for r in unexpired_sessions(sessions).collect()] == ["new"]


def test_forecast_beats_counting_events_and_ignores_the_future(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    activity = read_table(spark, data_dir, "activity")
    start, end = progress_jobs.FORECAST_FROM, progress_jobs.FORECAST_UNTIL
    chances = {(r.username, r.lesson_id): r.probability
               for r in progress_jobs.completion_forecast(spark, data_dir).collect()}
    rows = activity.select("username", "lesson_id", "ts", "action", "seq").distinct().collect()
    pair = lambda r: (r.username, r.lesson_id)
    before = Counter(pair(r) for r in rows if r.ts < start)
    done = {pair(r) for r in rows if r.ts < start and r.action == "lesson_completed"}
    later = {pair(r) for r in rows if start <= r.ts < end and r.action == "lesson_completed"}
    assert set(chances) == set(before) - done

    def wins(score):
        """Share of couples of a completed and an open lesson that the score orders rightly."""
        good = [score[p] for p in chances if p in later]
        poor = [score[p] for p in chances if p not in later]
        return sum((g > p) + (g == p) / 2 for g in good for p in poor) / len(good) / len(poor)

    assert wins(chances) >= wins(before)
    share = len(later & set(chances)) / len(chances)
    assert share / 2 < sum(chances.values()) / len(chances) < 2 * share
    past = completion_forecast(activity.where(F.col("ts") < start), start, end)
    assert {pair(r): r.probability for r in past.collect()} == pytest.approx(chances)


def test_forecast_without_completions_to_learn_from(spark):
    rows = [("ada", "l1", 1, dt.datetime(2026, 4, 2), "query_executed")]
    activity = spark.createDataFrame(
        rows, "username string, lesson_id string, seq long, ts timestamp_ntz, action string")
    found = completion_forecast(activity, dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1))
    assert [tuple(r) for r in found.collect()] == [("ada", "l1", 0.5)]


def _two_months_of_lessons(spark):
    """Made-up log: busy learners complete their lesson in April, others leave it open."""
    rows = []
    for learner in range(40):
        busy = learner % 2
        days = range(1, 29, 2 if busy else 9)
        rows += [(f"u{learner}", "l1", dt.datetime(2026, 3, day, 8), "query_executed") for day in days]
        if busy and learner % 10 != 1:
            rows.append((f"u{learner}", "l1", dt.datetime(2026, 4, 9), "lesson_completed"))
        rows.append((f"u{learner}", "l2", dt.datetime(2026, 4, 10 + busy), "query_executed"))
    return spark.createDataFrame(
        [(*row, seq) for seq, row in enumerate(rows)],
        "username string, lesson_id string, ts timestamp_ntz, action string, seq long")


def test_forecast_in_a_session_that_observed_a_table(spark):
    activity = _two_months_of_lessons(spark)
    activity.observe(Observation("seen"), F.count(F.lit(1)).alias("n")).collect()
    found = completion_forecast(activity, dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1))
    assert found.count() == len(found.collect()) == 40
    found = completion_forecast(activity, dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 31))
    chances = {(r.username, r.lesson_id): r.probability for r in found.collect()}
    assert len(chances) == 64 and chances["u1", "l1"] > chances["u0", "l1"]


def test_forecast_shuffles_the_log_once_and_ignores_copies(spark):
    activity = _two_months_of_lessons(spark)
    moments = {"then": dt.datetime(2026, 4, 1), "now": dt.datetime(2026, 5, 1)}
    counts = lesson_counts(activity.union(activity), moments)
    rows = {(r.username, r.lesson_id): r for r in counts.collect()}
    assert rows["u3", "l1"].asDict() == {
        "username": "u3", "lesson_id": "l1", "first": dt.datetime(2026, 3, 1, 8), "n_then": 14,
        "n_now": 15, "days_then": 14, "days_now": 15, "done_then": False, "done_now": True,
        "of_learner_then": 14, "of_learner_now": 16}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "seq" in line for line in plan.splitlines()) <= 1
