"""Jobs whose result is not fixed row for row, checked against their rules."""

from __future__ import annotations

from collections import Counter

import datetime as dt
import hashlib

import pytest

from martlet.functions import tenant_schema_name
from martlet.operators.keyed import rows_of_owners
from martlet.operators.quality import check_row_count
from martlet.plans import account_jobs, mart_jobs, progress_jobs
from martlet.operators.results import profile_result


def test_relation_preview_is_a_sub_multiset_of_the_dimension(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        dim = Counter(tuple(r) for r in mart_jobs.dim_customers(spark, data_dir).collect())
        preview = Counter(tuple(r) for r in mart_jobs.relation_preview(spark, data_dir).collect())
        assert sum(preview.values()) == min(5, sum(dim.values()))
        assert all(dim[row] >= n for row, n in preview.items())


def test_learner_sql_result_comes_with_a_profile(spark, small_dir):
    result = mart_jobs.learner_sql_query(spark, small_dir)
    rows = result.collect()
    profile = profile_result(result.drop("result_rows", "result_columns", "result_kb")).first()
    assert {(r.result_rows, r.result_columns, r.result_kb) for r in rows} == {tuple(profile)}
    assert profile.rows == len(rows) and profile.columns == 3 and profile.kb > 0


def test_learner_sql_uses_the_marts_that_are_there(spark, small_dir, monkeypatch):
    mart_jobs.learner_sql_query(spark, small_dir, username="ada")
    monkeypatch.setattr(mart_jobs, "refresh_all", None)  # a rebuild would fail
    row = mart_jobs.learner_sql_query(
        spark, small_dir, username="ada",
        text="SELECT current_schema() AS s, CAST(TIMESTAMP_NTZ '2026-01-02 03:04:05' AS STRING) AS t"
    ).first()
    assert (row.s, row.t) == (tenant_schema_name("ada"), "2026-01-02 03:04:05")


def test_schema_checks_leave_no_schema_behind(spark, small_dir, tmp_path):
    before = spark.sql("SHOW SCHEMAS").count()
    assert mart_jobs.schema_relations(spark, small_dir).count() == 12
    assert mart_jobs.lesson_completion_check(spark, small_dir).count() > 0
    (tmp_path / "lessons.parquet").mkdir()
    with pytest.raises(Exception, match="shop_orders|cafe_"):
        mart_jobs.lesson_completion_check(spark, str(tmp_path))
    assert spark.sql("SHOW SCHEMAS").count() == before


def test_purge_writes_cleaned_tables_with_the_kept_rows(spark, odd_dir, tmp_path):
    from martlet.plans import account_jobs
    from martlet.sources import read_table

    counts = {r.table_name: r for r in
              account_jobs.account_state_purge(spark, odd_dir, str(tmp_path)).collect()}
    learners = read_table(spark, odd_dir, "learners").select("username")
    for name in ("learner_progress", "model_edits"):
        cleaned = spark.read.parquet(str(tmp_path / name))
        assert cleaned.count() == counts[name].rows_kept
        assert cleaned.join(learners, "username", "left_anti").count() == 0
        assert counts[name].rows_kept + counts[name].rows_removed == \
            read_table(spark, odd_dir, name).count()
    sessions = spark.read.parquet(str(tmp_path / "login_sessions"))
    assert sessions.columns == ["session_token", "session_data", "created_at"]
    assert sessions.count() == counts["login_sessions"].rows_kept


def test_registration_quarantines_rejects_and_writes_no_password(spark, tmp_path):
    # Sign-ups made up for this test.
    data = str(tmp_path / "in")
    signups = [(1, "ada", "a@x.org", "secret-1", "secret-1"), (2, "ada", "b@x.org", "secret-2", "secret-2"),
               (3, "bo", "b@x.org", "short", "short"), (4, "", "c@x.org", "secret-4", "secret-4"),
               (5, "cy", "c@x.org", "secret-5", "secret-6"), (6, "di", "di", "secret-7", "secret-7"),
               (7, "old", "o@x.org", "secret-8", "secret-8"), (8, None, "e@x.org", "secret-9", "secret-9")]
    spark.createDataFrame(signups, "seq long, username string, email string, password string, "
                          "confirm_password string").write.parquet(f"{data}/signups.parquet")
    spark.createDataFrame([("old", "h", "o@x.org", "s", None)], "username string, password_hash string, "
                          "email string, schema_name string, created_at timestamp_ntz"
                          ).write.parquet(f"{data}/learners.parquet")
    out = str(tmp_path / "out")
    learners = {r.username: r for r in account_jobs.account_registration(spark, data, output=out).collect()}
    assert set(learners) == {"old", "ada"}
    assert learners["ada"].password_hash == hashlib.sha256(b"secret-1").hexdigest()
    assert learners["ada"].created_at == dt.datetime(2026, 6, 1)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("seq", "reason").collect()} == {
        (2, "username_taken"), (3, "short_password"), (4, "missing_field"), (5, "password_mismatch"),
        (6, "invalid_email"), (7, "username_taken"), (8, "missing_field")}
    for table in ("judged", "quarantine", "learners"):
        rows = str(spark.read.parquet(f"{out}/{table}").collect())
        assert "secret-" not in rows and "short'" not in rows


def test_sandbox_takes_saved_text_over_shipped_text(spark, tmp_path):
    spark.createDataFrame([("l1", "m1", "shipped 1"), ("l1", "m2", "shipped 2"), ("l2", "m1", "other")],
                          "lesson_id string, model_name string, model_sql string"
                          ).write.parquet(str(tmp_path / "lesson_models.parquet"))
    spark.createDataFrame([("ada", "l1", "m2", ""), ("ada", "l1", "gone", "x"), ("bo", "l2", "m1", "mine")],
                          "username string, lesson_id string, model_name string, model_sql string"
                          ).write.parquet(str(tmp_path / "model_edits.parquet"))
    found = {(r.username, r.lesson_id, r.model_name, r.model_sql, r.restored)
             for r in account_jobs.sandbox_restore(spark, str(tmp_path)).collect()}
    assert found == {("ada", "l1", "m1", "shipped 1", False), ("ada", "l1", "m2", "", True),
                     ("bo", "l2", "m1", "mine", True)}
    counts = {tuple(r) for r in account_jobs.restored_edit_counts(spark, str(tmp_path)).collect()}
    assert counts == {("ada", "l1", 1, 1), ("bo", "l2", 1, 0)}


def test_broken_progress_text_stops_the_job(spark):
    from martlet.functions import decode_string_list

    texts = spark.createDataFrame([(None,), ("",), ("[]",), ('[ "a" ,"b"]',)], "t string")
    assert [r[0] for r in texts.select(decode_string_list("t")).collect()] == [[], [], [], ["a", "b"]]
    broken = spark.createDataFrame([('["a","b"',)], "t string")
    with pytest.raises(Exception, match="MALFORMED"):
        broken.select(decode_string_list("t")).collect()


def test_cyclic_models_are_reported(spark):
    from martlet.operators.lineage import build_levels

    rows = [("l", "a", ["b"]), ("l", "b", ["a"]), ("l", "c", None)]
    with pytest.raises(ValueError, match="cycle"):
        build_levels(spark.createDataFrame(rows, "lesson_id string, model_name string, refs array<string>"))


def test_bursts_end_after_more_than_the_idle_gap(spark):
    from martlet.operators.bursts import activity_bursts

    start = dt.datetime(2026, 3, 1, 9, 59, 59)
    at = [0, 1800, 3600, 5401, 5401, 9000]  # gaps of exactly 30 minutes, then one second more
    rows = [("ada", start + dt.timedelta(seconds=s), i, f"l{i % 2}") for i, s in enumerate(at)]
    found = activity_bursts(spark.createDataFrame(
        rows + rows[:2], "username string, ts timestamp_ntz, seq long, lesson_id string")).collect()
    assert sorted((((r.burst_start - start).seconds, (r.burst_end - start).seconds), r.events, r.lessons)
                  for r in found) == [((0, 3600), 3, 2), ((5401, 5401), 2, 2), ((9000, 9000), 1, 1)]


def test_progress_refresh_replaces_its_table(spark, small_dir, odd_dir):
    schema = mart_jobs.fresh_schema_name("test_progress")
    tables = []
    for data in (odd_dir, small_dir, small_dir):
        returned = progress_jobs.learner_progress_refresh(spark, data, schema)
        tables.append(sorted(map(str, spark.table(f"{schema}.learner_progress").collect())))
        assert tables[-1] == sorted(map(str, returned.collect()))
    assert tables[0] != tables[1] == tables[2] != []


def test_rows_of_owners_and_row_counts(spark):
    table = spark.createDataFrame([("ada", 1), ("ada", 2), ("bo", 3), (None, 4)], "username string, n int")
    owners = spark.createDataFrame([("ada",), ("ada",), ("Bo",), (None,)], "username string")
    own = rows_of_owners(table, owners)
    assert sorted(r.n for r in own.collect()) == [1, 2]
    assert [tuple(check_row_count(own, n).first()) for n in (2, 3)] == [(2, True), (2, False)]
    assert tuple(check_row_count(own.where("false"), 0).first()) == (0, True)
