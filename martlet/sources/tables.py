"""Explicit schemas of the platform's input tables, and typed readers for them.

Reading with a declared schema keeps types stable whatever the files hold, and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "order_id BIGINT, customer_name STRING, customer_id BIGINT, order_date STRING, "
        "amount BIGINT, status STRING"),
    "cafe_orders": (
        "order_id BIGINT, customer_id BIGINT, order_date STRING, store_location STRING, "
        "amount DOUBLE, status STRING"),
    "cafe_customers": (
        "customer_id BIGINT, customer_name STRING, region STRING, join_date STRING, "
        "loyalty_points BIGINT"),
    "learners": (
        "username STRING, password_hash STRING, email STRING, schema_name STRING, "
        "created_at TIMESTAMP_NTZ"),
    "learner_progress": (
        "username STRING, lesson_id STRING, lesson_progress INT, completed_steps STRING, "
        "models_executed STRING, queries_run INT, last_updated TIMESTAMP_NTZ, "
        "quiz_score INT, quiz_answers STRING"),
    "activity": (
        "username STRING, lesson_id STRING, seq BIGINT, ts TIMESTAMP_NTZ, action STRING, "
        "model_file STRING, models ARRAY<STRING>"),
    "login_sessions": "session_token STRING, session_data STRING, created_at TIMESTAMP_NTZ",
    "model_edits": (
        "username STRING, lesson_id STRING, model_name STRING, model_sql STRING, "
        "last_updated TIMESTAMP_NTZ"),
    "signups": (
        "seq BIGINT, username STRING, email STRING, password STRING, "
        "confirm_password STRING"),
    "run_logs": (
        "run_id BIGINT, username STRING, lesson_id STRING, model STRING, "
        "started_at TIMESTAMP_NTZ, log STRING, exit_code INT"),
    "lessons": (
        "lesson_id STRING, title STRING, description STRING, model_dir STRING, "
        "expected_min INT, quiz ARRAY<STRUCT<question_id: STRING, points: INT>>"),
    "lesson_models": (
        "lesson_id STRING, model_name STRING, materialized STRING, refs ARRAY<STRING>, "
        "model_sql STRING"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def input_files_hash(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """One hash of the paths, sizes and times of the files that hold some input tables.

    The files are listed, not read.
    """
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(data_dir, name)).select("path", "length", "modificationTime")
             for name in names]
    found = F.sort_array(F.collect_list(F.struct("*")))
    return reduce(DataFrame.union, files).agg(F.sha2(F.to_json(found), 256)).first()[0]


def load_seed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Load a headed CSV file as a table.

    With a schema the read is strict: a value that does not fit its column fails the
    job instead of turning into NULL. Without one the types are inferred, as a seed
    without declared types would be.
    """
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
