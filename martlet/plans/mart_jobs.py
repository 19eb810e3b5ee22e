"""Jobs over the order pipelines: models, refreshes, audits and previews."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.quality import check_report, group_duplicates, unique_failures
from martlet.operators.results import chart_series as chart_of
from martlet.operators.results import profile_result
from martlet.plans import marts
from martlet.plans.build import run_together
from martlet.sources import load_seed, read_table
from martlet.sources.tables import TABLE_SCHEMAS, input_files_hash
from martlet.sources.catalog import (
    check_min_relations, ensure_schema, list_relations, quote, run_sql,
)
from martlet.functions import tenant_schema_name

# Schemas the refresh jobs write to when the caller names none.
ORDERS_SCHEMA = "shop_marts"
CAFE_SCHEMA = "cafe_marts"
# What both refresh jobs build.
MART_RELATIONS = frozenset({
    "shop_orders", "staging_orders", "refined_orders", "sales_summary", "cafe_orders",
    "cafe_customers", "raw_cafe_orders", "raw_cafe_customers", "stg_cafe_orders",
    "stg_cafe_customers", "fact_sales", "dim_customers"})


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_dim_customers(read_table(spark, data_dir, "cafe_orders"),
                                     read_table(spark, data_dir, "cafe_customers"))


def staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged shop orders."""
    return marts.staging_orders(_orders(spark, data_dir))


def refined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed shop orders with an amount, without status."""
    return marts.refined_orders(marts.staging_orders(_orders(spark, data_dir)))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and spend per shop customer id and name."""
    return marts.sales_summary(marts.refined_orders(marts.staging_orders(
        _orders(spark, data_dir))))


def raw_cafe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The café orders input, unchanged."""
    return read_table(spark, data_dir, "cafe_orders")


def raw_cafe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The café members input, unchanged."""
    return read_table(spark, data_dir, "cafe_customers")


def stg_cafe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed café orders."""
    return marts.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders"))


def stg_cafe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed café members."""
    return marts.stg_cafe_customers(read_table(spark, data_dir, "cafe_customers"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed café orders per customer and store."""
    return marts.fact_sales(marts.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders")))


def cafe_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed orders and revenue per café store, with the month before."""
    return marts.monthly_sales(marts.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders")))


def cafe_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed café orders by month, store and member region, with every subtotal."""
    return marts.sales_cube(marts.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders")),
                            read_table(spark, data_dir, "cafe_customers"))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Café members with their total completed spend."""
    return _dim(spark, data_dir)


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Café spend by member region."""
    return marts.region_revenue(_dim(spark, data_dir))


def relation_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of the customer dimension, in no particular order."""
    return _dim(spark, data_dir).limit(rows)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data of café revenue by store from the sales fact."""
    fact = marts.fact_sales(marts.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders")))
    return chart_of(fact, "store_location", "total_revenue", "bar")


def orphan_cafe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Café customers with orders but no member row."""
    return marts.orphan_cafe_orders(read_table(spark, data_dir, "cafe_orders"),
                                    read_table(spark, data_dir, "cafe_customers"))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status texts and how each pipeline counts them."""
    return marts.status_value_audit(_orders(spark, data_dir),
                                    read_table(spark, data_dir, "cafe_orders"))


def dim_customers_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension row count against distinct member tuples."""
    return marts.dim_row_check(_dim(spark, data_dir),
                               read_table(spark, data_dir, "cafe_customers"))


def cafe_customer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids held by several rows, and whether those rows disagree."""
    return group_duplicates(read_table(spark, data_dir, "cafe_customers"), "customer_id")


def staging_order_id_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders failing the not-null check on order_id."""
    return staging_orders(spark, data_dir).where("order_id IS NULL")


def staging_order_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order ids that occur more than once."""
    return unique_failures(staging_orders(spark, data_dir), "order_id")


# The column checks declared on the orders marts: (table, column, check).
DECLARED_CHECKS = [
    ("staging_orders", "order_id", "not_null"),
    ("staging_orders", "order_id", "unique"),
    ("refined_orders", "status", "not_null"),
    ("sales_summary", "total_spent", "not_null"),
]


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the orders marts: pass, fail or error per check."""
    staging = marts.staging_orders(_orders(spark, data_dir))
    refined = marts.refined_orders(staging)
    tables = {"staging_orders": staging, "refined_orders": refined,
              "sales_summary": marts.sales_summary(refined)}
    return check_report(spark, tables, DECLARED_CHECKS)


def orders_mart_refresh(spark: SparkSession, data_dir: str,
                        schema: str = ORDERS_SCHEMA) -> DataFrame:
    """Rebuild the orders marts in ``schema``; returns the stored sales summary."""
    return marts.refresh_orders(spark, _orders(spark, data_dir), schema)


def cafe_mart_refresh(spark: SparkSession, data_dir: str,
                      schema: str = CAFE_SCHEMA) -> DataFrame:
    """Rebuild the café marts in ``schema``; returns the stored customer dimension."""
    return marts.refresh_cafe(spark, read_table(spark, data_dir, "cafe_orders"),
                              read_table(spark, data_dir, "cafe_customers"), schema)


def refresh_from_csv(spark: SparkSession, seeds_dir: str, schema: str) -> DataFrame:
    """Rebuild both mart pipelines in ``schema`` from headed CSV seed files.

    ``seeds_dir`` holds ``shop_orders.csv``, ``cafe_orders.csv`` and
    ``cafe_customers.csv``. Each is read with its declared schema in fail-fast mode,
    so a value that does not fit its column stops the job instead of becoming NULL.
    Returns the customer dimension.
    """
    def seed(name: str) -> DataFrame:
        return load_seed(spark, f"{seeds_dir.rstrip('/')}/{name}.csv", TABLE_SCHEMAS[name])

    ensure_schema(spark, schema)
    run_together([lambda: marts.refresh_orders(spark, seed("shop_orders"), schema),
                  lambda: marts.refresh_cafe(spark, seed("cafe_orders"),
                                             seed("cafe_customers"), schema)])
    return spark.table(f"`{schema}`.`dim_customers`")


def refresh_all(spark: SparkSession, data_dir: str, schema: str) -> str:
    """Run both refresh jobs into ``schema``, side by side (they share no relation)."""
    ensure_schema(spark, schema)
    run_together([lambda: orders_mart_refresh(spark, data_dir, schema),
                  lambda: cafe_mart_refresh(spark, data_dir, schema)])
    return schema


# Tables that both mart pipelines read.
MART_INPUTS = ("shop_orders", "cafe_orders", "cafe_customers")


def ensure_marts(spark: SparkSession, data_dir: str, schema: str) -> str:
    """Build the marts in ``schema`` unless it holds all of them for the present input files.

    A schema remembers which files its marts were built from, with their sizes and times.
    """
    source = input_files_hash(spark, data_dir, MART_INPUTS)
    ensure_schema(spark, schema)
    known = {r[0]: r[1] for r in spark.sql(f"DESCRIBE SCHEMA EXTENDED {quote(schema)}").collect()}
    built = {r.relation_name for r in list_relations(spark, schema).collect()}
    if f"(martlet.source,{source})" not in (known.get("Properties") or "") \
            or not MART_RELATIONS <= built:
        refresh_all(spark, data_dir, schema)
        spark.sql(f"ALTER SCHEMA {quote(schema)} SET DBPROPERTIES ('martlet.source' = '{source}')")
    return schema


def fresh_schema_name(prefix: str = "learner_run") -> str:
    """A schema name no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_marts(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Both refresh jobs in a new schema, which is dropped afterwards."""
    schema = fresh_schema_name()
    try:
        yield refresh_all(spark, data_dir, schema)
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {quote(schema)} CASCADE")


def schema_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations both refresh jobs leave in a new schema, with their kinds."""
    with temporary_marts(spark, data_dir) as schema:
        found = list_relations(spark, schema).collect()  # one row per relation of the marts
    return spark.createDataFrame(found, "relation_name STRING, kind STRING")


def lesson_completion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lesson's completion: relations built in a fresh schema against its minimum.

    The count comes from the catalog (metadata), not from data. A count that cannot be
    taken reports NULL and counts as not passed; a refresh that fails raises its own error.
    """
    lessons = read_table(spark, data_dir, "lessons")
    with temporary_marts(spark, data_dir) as schema:
        built = check_min_relations(spark, schema, 0).first().models_built
    models_built = F.lit(built).cast("bigint")
    return lessons.select(
        "lesson_id", models_built.alias("models_built"),
        F.coalesce(models_built >= F.col("expected_min"), F.lit(False)).alias("passed"))


# A learner query over the café marts, as typed into the query box.
SAMPLE_LEARNER_SQL = (
    "SELECT region, count(*) AS customers, sum(total_spent) AS total_spent "
    "FROM dim_customers GROUP BY region")


def learner_sql_query(spark: SparkSession, data_dir: str, username: str = "kelo.vantri",
                      text: str = SAMPLE_LEARNER_SQL) -> DataFrame:
    """Run a learner's SQL text in their tenant schema; return the result with its profile.

    Marts that the schema already holds for ``data_dir`` are used as they are. The profile
    stands beside every row: ``result_rows``, ``result_columns`` and ``result_kb``.
    """
    result = run_sql(spark, ensure_marts(spark, data_dir, tenant_schema_name(username)), text)
    profile = profile_result(result).first()
    return result.select("*", F.lit(profile.rows).cast("bigint").alias("result_rows"),
                         F.lit(profile.columns).alias("result_columns"),
                         F.lit(profile.kb).cast("double").alias("result_kb"))


# A learner's worksheet: named SQL texts over both marts.
SAMPLE_WORKSHEET = {
    "schema": "SELECT current_schema() AS name",
    "days": "SELECT order_id, CAST(order_date AS STRING) AS day FROM refined_orders",
    "stores": ("SELECT store_location, SUM(total_orders) AS orders "
               "FROM fact_sales GROUP BY store_location"),
    "status": "SELECT status FROM refined_orders",
}


def learner_worksheet(spark: SparkSession, data_dir: str, username: str = "kelo.vantri",
                      texts: Mapping[str, str] = SAMPLE_WORKSHEET) -> DataFrame:
    """Run each SQL text of a worksheet in the learner's schema and report its result's size.

    One row per text: ``name, succeeded, rows, columns, kb``. A text that cannot run is logged
    and reported with NULL figures, and the texts after it still run. Results are measured
    where they are computed; only their figures reach the caller.
    """
    schema = ensure_marts(spark, data_dir, tenant_schema_name(username))
    report = []
    for name, text in texts.items():
        try:
            size = profile_result(run_sql(spark, schema, text)).first()
            report.append((name, True, size.rows, size.columns, size.kb))
        except PySparkException as error:
            logging.getLogger(__name__).warning("worksheet text %r failed: %s", name, error)
            report.append((name, False, None, None, None))
    return spark.createDataFrame(
        report, "name STRING, succeeded BOOLEAN, rows BIGINT, columns INT, kb DOUBLE")
