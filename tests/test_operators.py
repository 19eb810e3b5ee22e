"""Operators on small hand-built inputs, including the odd cases of each rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from martlet.functions import (
    account_date_text, decode_string_list, display_label, lesson_display_name,
    lesson_icon, lesson_short_label, run_succeeded, tenant_schema, tenant_schema_name,
)
from martlet.operators import accounts as A
from martlet.operators import keyed as K
from martlet.operators import lineage as L
from martlet.operators import progress as P
from martlet.operators import quality as Q
from martlet.operators.bursts import activity_bursts
from martlet.operators.results import chart_series, profile_result
from martlet.plans import marts
from martlet.sources import load_seed
from martlet.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sales_summary_groups_by_id_and_name(spark):
    orders = spark.createDataFrame([
        (1, "Ada", 1, "2025-01-01", 10, "completed"),
        (2, "Ada", 1, "2025-01-02", 20, "COMPLETED"),
        (3, "Lee", 1, "2025-01-03", 5, "completed"),
        (4, "Bo", 2, "2025-01-04", None, "completed"),
        (5, "Bo", 2, "2025-01-05", 7, "completed "),
        (None, "Cy", 3, "2025-01-06", 9, "completed"),
    ], TABLE_SCHEMAS["shop_orders"])
    summary = marts.sales_summary(marts.refined_orders(marts.staging_orders(orders)))
    assert rows(summary, "customer_id", "customer_name", "total_orders", "total_spent") == [
        (1, "Ada", 2, 30), (1, "Lee", 1, 5), (3, "Cy", 0, 9)]


def test_fact_and_dimension_keep_case_nulls_and_duplicates(spark):
    orders = spark.createDataFrame([
        (1, 1, "2025-01-01", "York", 4.0, "completed"),
        (2, 1, "2025-01-01", "YORK", None, "completed"),
        (3, 1, "2025-01-01", "Bath", 2.0, "completed"),
        (4, 3, "2025-01-01", "Bath", 3.0, "completed"),
        (5, 9, "2025-01-01", "York", 1.0, "completed"),
        (6, 2, "2025-01-01", "York", 8.0, "Completed"),
    ], TABLE_SCHEMAS["cafe_orders"])
    fact = marts.fact_sales(marts.stg_cafe_orders(orders))
    assert rows(fact, "customer_id", "store_location", "total_orders", "total_revenue",
                "avg_order_value") == [
        (1, "bath", 1, 2.0, 2.0), (1, "york", 2, 4.0, 4.0), (3, "bath", 1, 3.0, 3.0),
        (9, "york", 1, 1.0, 1.0)]
    customers = spark.createDataFrame([
        (1, "A", "N", "2024-01-01", 1), (2, "B", "N", "2024-01-01", 2),
        (3, "C", "S", "2024-01-01", 3), (3, "C", "S", "2024-01-01", 3),
    ], TABLE_SCHEMAS["cafe_customers"])
    dim = marts.dim_customers(marts.stg_cafe_customers(customers), fact)
    assert rows(dim, "customer_id", "total_spent") == [(1, 6.0), (2, None), (3, 6.0)]
    orphans = marts.orphan_cafe_orders(orders, customers)
    assert rows(orphans, "customer_id", "orders", "completed_revenue") == [(9, 1, 1.0)]


def test_seed_with_a_bad_value_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "orders.csv")
    with open(path, "w") as f:
        f.write("order_id,customer_id,order_date,store_location,amount,status\n"
                "1,1,2025-01-01,York,abc,completed\n")
    with pytest.raises(Exception):
        load_seed(spark, path, TABLE_SCHEMAS["cafe_orders"]).collect()
    with open(path, "w") as f:
        f.write("order_id,customer_id,order_date,store_location,amount,status\n"
                "1,1,not-a-date,York,2.5,completed\n")
    staged = marts.stg_cafe_orders(load_seed(spark, path, TABLE_SCHEMAS["cafe_orders"]))
    with pytest.raises(Exception):
        staged.collect()


def test_not_null_and_unique_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k BIGINT")
    assert Q.not_null_failures(df, "k").count() == 2
    assert rows(Q.unique_failures(df, "k"), "k", "row_count") == [(1, 2)]
    report = Q.check_report(spark, {"t": df}, [("t", "k", "not_null"), ("t", "k", "unique"),
                                               ("t", "missing", "not_null")])
    assert rows(report, "column_name", "check_name", "failures", "status") == [
        ("k", "not_null", 2, "fail"), ("k", "unique", 1, "fail"),
        ("missing", "not_null", None, "error")]


def _activity(spark, events):
    data = [(u, l, seq, T0 + dt.timedelta(minutes=seq), a, f, m)
            for seq, (u, l, a, f, m) in enumerate(events, start=1)]
    return spark.createDataFrame(data, TABLE_SCHEMAS["activity"])


def test_progress_fold_scores_every_repeat_and_lists_first_seen(spark):
    events = [
        ("u", "l", "sandbox_initialized", None, None),
        ("u", "l", "model_saved", "a.sql", None),
        ("u", "l", "model_saved", "a.sql", None),
        ("u", "l", "models_executed", None, ["b", "c"]),
        ("u", "l", "query_executed", None, None),
        ("u", "l", "models_executed", None, ["a", "b"]),
        ("u", "l", "query_executed", None, None),
        ("u", "l", "page_viewed", None, None),
    ]
    activity = _activity(spark, events)
    replayed = activity.unionByName(activity.where("seq = 5"))
    result = P.progress_from_activity(replayed).collect()
    assert len(result) == 1
    row = result[0]
    assert row.lesson_progress == 100  # 20 + 5 + 5 + 30 + 10 + 30 + 10 = 110, capped
    assert row.completed_steps == ["sandbox_initialized", "model_saved_a.sql",
                                   "models_executed", "query_executed"]
    assert row.models_executed == ["b", "c", "a"]
    assert row.queries_run == 2
    assert row.last_updated == T0 + dt.timedelta(minutes=7)


def test_refresh_appends_to_stored_lists_and_keeps_repeats(spark):
    stored = spark.createDataFrame([
        ("u", "l", 90, '["models_executed", "x", "x"]', None, 3, T0, 7, None),
        ("v", "l", 10, None, None, 0, T0, None, None),
    ], TABLE_SCHEMAS["learner_progress"])
    activity = _activity(spark, [
        ("u", "l", "models_executed", None, ["m"]),
        ("u", "l", "lesson_completed", None, None),
    ])
    got = {r.username: r for r in P.refresh_progress(stored, activity).collect()}
    assert got["u"].lesson_progress == 100
    assert got["u"].completed_steps == ["models_executed", "x", "x", "lesson_completed"]
    assert got["u"].models_executed == ["m"]
    assert got["u"].queries_run == 3 and got["u"].quiz_score == 7
    assert got["v"].lesson_progress == 10 and got["v"].completed_steps == []
    changes = rows(P.progress_changes(stored, activity), "username", "change", "old_progress",
                   "new_progress")
    assert changes == [("u", "updated", 90, 100)]


def test_upsert_equals_changes_applied_one_by_one(spark):
    schema = TABLE_SCHEMAS["learners"]
    target = spark.createDataFrame([("old", "h0", "o@x.y", "s0", T0)], schema)
    changes = spark.createDataFrame([
        ("new", "h1", "a@x.y", "s1", T0, 1),
        ("new", "h2", "b@x.y", "s2", T0 + dt.timedelta(days=1), 2),
        ("old", "h3", None, "s3", T0 + dt.timedelta(days=2), 3),
    ], schema + ", n INT")
    out = K.upsert(target, changes, ["username"], ["password_hash", "email"], "n")
    got = {r.username: r for r in out.collect()}
    assert (got["new"].password_hash, got["new"].email, got["new"].schema_name,
            got["new"].created_at) == ("h2", "b@x.y", "s1", T0)
    # An explicit NULL overwrites; kept columns stay as stored.
    assert (got["old"].password_hash, got["old"].email, got["old"].schema_name) == \
        ("h3", None, "s0")


def test_insert_delete_and_lookup(spark):
    target = spark.createDataFrame([("a", 1)], "k STRING, v INT")
    rows_in = spark.createDataFrame([("a", 9, 1), ("b", 2, 2), ("b", 3, 1)],
                                    "k STRING, v INT, n INT")
    assert rows(K.insert_new(target, rows_in, ["k"], "n"), "k", "v") == [("a", 1), ("b", 3)]
    doomed = spark.createDataFrame([("a",), ("zz",)], "k STRING")
    assert K.delete_keys(target, doomed, ["k"]).count() == 0
    req = spark.createDataFrame([("a",), ("q",), ("q",)], "k STRING")
    looked = K.lookup(req, target, ["k"], {"v": F.lit(0)})
    assert rows(looked, "k", "found", "v") == [("a", True, 1), ("q", False, 0)]
    assert rows(K.lookup(req, target, ["k"]), "k", "v") == [("a", 1)]


def test_sessions_expire_at_exactly_one_day(spark):
    as_of = dt.datetime(2026, 6, 1)
    sessions = spark.createDataFrame([
        ("t1", '{"username": "ann"}', as_of - dt.timedelta(seconds=86399, microseconds=500000)),
        ("t2", '{"username": "ann"}', as_of - dt.timedelta(seconds=86400)),
        ("t3", '{"created_at": "x", "username": "ann"}', as_of + dt.timedelta(seconds=5)),
        ("t4", '{"username": "gone"}', as_of),
        ("t5", '{"username": "\\u00e9va"}', as_of),
    ], TABLE_SCHEMAS["login_sessions"])
    learners = spark.createDataFrame([("ann", "h", "e", "s_ann", None),
                                      ("éva", "h", "e", "s_eva", None)],
                                     TABLE_SCHEMAS["learners"])
    assert rows(A.active_sessions(sessions, learners, as_of), "session_token",
                "schema_name") == [("t1", "s_ann"), ("t3", "s_ann"), ("t5", "s_eva")]
    assert rows(A.unexpired_sessions(sessions, as_of), "session_token") == [
        ("t1",), ("t3",), ("t4",), ("t5",)]


def test_signup_rules_in_order_and_first_claim_wins(spark):
    # Made-up submissions for the test; no real accounts or passwords.
    signups = spark.createDataFrame([
        (1, "ann", "a@x.y", "secret1", "secret1"),
        (2, "bob", "", "secret1", "secret1"),
        (3, "cy", "c@x.y", "short", "short"),
        (4, "dee", "d@x.y", "secret1", "secret2"),
        (5, "eve", "evexy", "secret1", "secret1"),
        (6, "new", "n@x.y", "secret1", "secret1"),
        (7, "new", "n2@x.y", "secret2", "secret2"),
        (8, " new", "n@x.y", "   ", "   "),
        (9, "pär", "p@x.y", "pässwö", "pässwö"),
    ], TABLE_SCHEMAS["signups"])
    learners = spark.createDataFrame([("ann", "h", "e", "s", None)], TABLE_SCHEMAS["learners"])
    got = rows(A.validate_signups(signups, learners), "seq", "reason")
    assert got == [(1, "username_taken"), (2, "missing_field"), (3, "short_password"),
                   (4, "password_mismatch"), (5, "invalid_email"), (6, None),
                   (7, "username_taken"), (8, "short_password"), (9, None)]
    accepted = A.accepted_signups(signups, learners)
    assert "password" not in accepted.columns
    assert rows(accepted, "username", "schema_name") == [
        ("new", tenant_schema_name("new")), ("pär", tenant_schema_name("pär"))]


def test_scalar_functions(spark):
    df = spark.createDataFrame([Row(
        step="model_saved_stg_orders.sql", title="🎫  Ticket  Triage", one="Sandbox",
        user=" Ana ", ts=None, code=None, log="x UNSUCCESSFUL y", text='[ "a",  "b","a"]')],
        "step STRING, title STRING, one STRING, user STRING, ts TIMESTAMP_NTZ, code INT, "
        "log STRING, text STRING")
    r = df.select(
        display_label("step").alias("label"), display_label(F.lit("a1b x.y")).alias("l2"),
        lesson_icon("title").alias("icon"), lesson_short_label("title").alias("short"),
        lesson_display_name("title").alias("name"), lesson_short_label("one").alias("s1"),
        lesson_display_name("one").alias("n1"), tenant_schema("user").alias("tenant"),
        account_date_text("ts").alias("date"), run_succeeded("code", "log").alias("ok"),
        decode_string_list("text").alias("list"),
        decode_string_list(F.lit(None).cast("string")).alias("empty")).first()
    assert r.label == "Model Saved Stg Orders.Sql"
    assert r.l2 == "A1B X.Y"
    assert (r.icon, r.short, r.name) == ("🎫", "Ticket", " Ticket  Triage")
    assert (r.s1, r.n1) == (None, "Sandbox")
    assert r.tenant == tenant_schema_name(" Ana ") != tenant_schema_name("Ana")
    assert r.date == "N/A" and r.ok is True
    assert r.list == ["a", "b", "a"] and r.empty == []


def test_lineage_diamond_each_model_once_with_shortest_depth(spark):
    models = spark.createDataFrame([
        ("l", "stg_a", "table", [], ""), ("l", "b", "table", ["stg_a"], ""),
        ("l", "c", "table", ["stg_a", "stg_a"], ""), ("l", "d", "table", ["b", "c", "zz"], ""),
        ("l", "e", "view", ["d"], ""), ("m", "stg_a", "table", [], ""),
    ], TABLE_SCHEMAS["lesson_models"])
    assert rows(L.model_lineage(models), "lesson_id", "root", "model", "depth") == [
        ("l", "stg_a", "b", 1), ("l", "stg_a", "c", 1), ("l", "stg_a", "d", 2),
        ("l", "stg_a", "e", 3), ("l", "stg_a", "stg_a", 0), ("m", "stg_a", "stg_a", 0)]
    assert rows(L.build_levels(models), "model_name", "level") == [
        ("b", 1), ("c", 1), ("d", 2), ("e", 3), ("stg_a", 0), ("stg_a", 0)]
    assert L.lineage_edges(models).where("child = 'c'").count() == 1


def test_bursts_split_on_gaps_across_slice_edges(spark):
    base = dt.datetime(2026, 3, 1, 9, 50)
    data = [("u", "l1", 1, base, "page_viewed", None, None),
            ("u", "l2", 2, base + dt.timedelta(minutes=20), "logout", None, None),  # next hour
            ("u", "l2", 3, base + dt.timedelta(minutes=20), "logout", None, None),
            ("u", "l1", 4, base + dt.timedelta(minutes=51), "page_viewed", None, None),
            ("u", "l1", 4, base + dt.timedelta(minutes=51), "page_viewed", None, None)]
    activity = spark.createDataFrame(data, TABLE_SCHEMAS["activity"])
    got = rows(activity_bursts(activity), "burst_start", "burst_end", "events", "lessons")
    assert got == [(base, base + dt.timedelta(minutes=20), 3, 2),
                   (base + dt.timedelta(minutes=51), base + dt.timedelta(minutes=51), 1, 1)]


def test_profile_and_chart(spark):
    df = spark.createDataFrame([("ab", 1.5, [1, None]), (None, None, None)],
                               "s STRING, d DOUBLE, a ARRAY<INT>")
    p = profile_result(df).first()
    assert (p.rows, p.columns) == (2, 3) and p.kb == pytest.approx((2 + 8 + 4) / 1024)
    empty = profile_result(df.limit(0)).first()
    assert (empty.rows, empty.kb) == (0, 0.0)
    chart = chart_series(df, "s", "d", "line")
    assert chart.columns == ["x", "y", "x_role", "y_role", "a"]
    assert chart.first().x_role == "nominal" and chart.first().y_role == "quantitative"
