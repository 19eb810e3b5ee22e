"""Jobs over the lesson catalogue, model lineage, and input profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import lesson_display_name, lesson_icon, lesson_short_label
from martlet.operators import lineage as L
from martlet.operators.results import profile_result
from martlet.sources import read_table


def lesson_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Icon, short label and display name of every lesson title."""
    return read_table(spark, data_dir, "lessons").select(
        "lesson_id", lesson_icon("title").alias("icon"),
        lesson_short_label("title").alias("short_label"),
        lesson_display_name("title").alias("name"))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-to-child edges of every lesson's model graph."""
    return L.lineage_edges(read_table(spark, data_dir, "lesson_models"))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staging model with everything downstream of it and the shortest depth."""
    return L.model_lineage(read_table(spark, data_dir, "lesson_models"))


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build level of every shipped model; parents always come first."""
    return L.build_levels(read_table(spark, data_dir, "lesson_models"))


# The inputs profiled by ``table_profiles``, in the order they are listed.
PROFILED_TABLES = [
    "shop_orders", "cafe_orders", "cafe_customers", "learners", "learner_progress",
    "activity", "login_sessions", "model_edits", "signups", "run_logs", "lessons",
    "lesson_models",
]


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and payload KB of each input table; one aggregation per table."""
    result = None
    for name in PROFILED_TABLES:
        part = profile_result(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "rows", "columns", "kb")
        result = part if result is None else result.unionByName(part)
    return result
