"""Refresh jobs store the right relations, reruns replace them, and plans stay lean."""

from __future__ import annotations

import contextlib
import io

import pytest

from martlet.plans import mart_jobs, progress_jobs
from martlet.sources.catalog import ensure_schema, list_relations, run_sql

EXPECTED_RELATIONS = [
    ("cafe_customers", "table"), ("cafe_orders", "table"), ("dim_customers", "table"),
    ("fact_sales", "table"), ("raw_cafe_customers", "table"), ("raw_cafe_orders", "table"),
    ("refined_orders", "table"), ("sales_summary", "table"), ("shop_orders", "table"),
    ("staging_orders", "view"), ("stg_cafe_customers", "table"), ("stg_cafe_orders", "table"),
]


def test_both_refreshes_fill_one_schema_and_rerun_replaces(spark, small_dir):
    schema = mart_jobs.fresh_schema_name("test_refresh")
    assert list_relations(spark, ensure_schema(spark, schema)).count() == 0
    mart_jobs.refresh_all(spark, small_dir, schema)
    first = sorted(mart_jobs.orders_mart_refresh(spark, small_dir, schema).collect())
    spark.range(1).createOrReplaceTempView("scratch_view")
    got = [tuple(r) for r in list_relations(spark, schema).collect()]
    assert got == EXPECTED_RELATIONS
    again = sorted(mart_jobs.orders_mart_refresh(spark, small_dir, schema).collect())
    assert first == again
    assert spark.table(f"{schema}.dim_customers").count() == \
        mart_jobs.dim_customers(spark, small_dir).count()


def test_learner_sql_runs_in_its_own_schema(spark, small_dir):
    schema = mart_jobs.fresh_schema_name("test_sql")
    mart_jobs.refresh_all(spark, small_dir, schema)
    before = spark.catalog.currentDatabase()
    result = run_sql(spark, schema, "SELECT count(*) AS n FROM fact_sales WHERE total_orders > :k",
                     {"k": 0})
    assert result.first().n == mart_jobs.fact_sales(spark, small_dir).count()
    assert spark.catalog.currentDatabase() == before


def test_completion_check_counts_twelve_relations(spark, small_dir):
    got = mart_jobs.lesson_completion_check(spark, small_dir).collect()
    assert len(got) == 14
    assert all(r.models_built == 12 and r.passed for r in got)


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["progress_from_activity", "lessons_overview",
                                  "learner_activity_sessions", "step_labels"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(progress_jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(mart_jobs.refined_orders(spark, small_dir))
    assert "IsNotNull(amount)" in plan and "PushedFilters" in plan
    fact = _plan(mart_jobs.fact_sales(spark, small_dir))
    assert "EqualTo(status,completed)" in fact
    assert "ReadSchema: struct<customer_id:bigint,store_location:string,amount:double," \
           "status:string>" in fact


def test_min_relations_check_counts_stored_relations_only(spark, small_dir):
    from martlet.sources import write_table
    from martlet.sources.catalog import check_min_relations
    schema = mart_jobs.fresh_schema_name("test_min")
    ensure_schema(spark, schema)
    orders = mart_jobs.raw_cafe_orders(spark, small_dir)
    write_table(orders, schema, "cafe_orders")
    write_table(orders.limit(3), schema, "cafe_customers")
    spark.range(2).createOrReplaceTempView("not_stored")
    row = check_min_relations(spark, schema).first()
    assert (row.models_built, row.passed) == (2, True)
    missing = check_min_relations(spark, "no_such_schema_here").first()
    assert (missing.models_built, missing.passed) == (None, False)


def test_refresh_from_csv_seeds(spark, tmp_path):
    seeds = {
        "shop_orders": "order_id,customer_name,customer_id,order_date,amount,status\n"
                       "1,Ada,101,2025-01-01,120,completed\n2,ada,101,2025-01-02,150,Completed\n"
                       "3,Bo,102,2025-01-03,90,refunded\n",
        "cafe_orders": "order_id,customer_id,order_date,store_location,amount,status\n"
                       "1,101,2025-01-01,Harbourside,4.5,completed\n"
                       "2,101,2025-01-02,Harbourside,5.0,completed\n"
                       "3,103,2025-01-03,Station Road,2.0,refunded\n",
        "cafe_customers": "customer_id,customer_name,region,join_date,loyalty_points\n"
                          "101,Ada Lane,North,2024-01-01,10\n103,Cy Moor,South,2024-02-01,5\n",
    }
    for name, text in seeds.items():
        (tmp_path / f"{name}.csv").write_text(text)
    schema = mart_jobs.fresh_schema_name("test_csv")
    dim = mart_jobs.refresh_from_csv(spark, str(tmp_path), schema)
    assert sorted((r.customer_id, r.total_spent) for r in dim.collect()) == [(101, 9.5), (103, None)]
    summary = spark.table(f"{schema}.sales_summary")
    assert sorted(tuple(r) for r in summary.collect()) == [(101, "Ada", 1, 120), (101, "ada", 1, 150)]
    assert len(list_relations(spark, schema).collect()) == 12


# Jobs that write or stream run their work when called; their plans are checked
# through the operators they share with the jobs below.
WRITING_JOBS = {"orders_mart_refresh", "cafe_mart_refresh", "lesson_completion_check",
                "schema_relations", "learner_sql_query", "learner_progress_refresh",
                "learner_progress_stream", "activity_ingest_stream", "daily_activity_counts",
                "account_registration", "expired_session_purge", "account_state_purge",
                "model_lineage", "model_build_order"}


def test_batch_plans_stay_in_the_jvm_and_partition_windows(spark, small_dir):
    from martlet.plans.reference_sql import reference_sql
    from tests.test_reference_sql import job

    checked = windows = 0
    for name in sorted(set(reference_sql()) - WRITING_JOBS):
        lines = _plan(job(name)(spark, small_dir)).splitlines()
        assert not any("EvalPython" in line for line in lines), name
        for i, line in enumerate(lines):
            if line.endswith(") Window"):
                arguments = next(x for x in lines[i:] if x.startswith("Arguments:"))
                assert "], [], [" not in arguments, (name, arguments)
                windows += 1
        checked += 1
    assert checked > 40 and windows >= 2
