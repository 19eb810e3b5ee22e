"""Stored relations in a schema: create, replace, list, and query them.

A schema holds one learner's (or one job's) relations. Tables are Parquet; views are
stored SQL text evaluated on read. The helpers work through the session catalog so the
same code runs against the in-memory catalog in tests and a metastore on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import scratch_path


def quote(name: str) -> str:
    """Back-quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(schema: str, name: str) -> str:
    return f"{quote(schema)}.{quote(name)}"


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> str:
    """Create ``schema`` if it does not exist and return its name.

    A new schema gets its own folder: ``location`` when given, else a fresh folder
    under the session's shared scratch root, so tables never land in the working
    directory of whichever machine runs the driver.
    """
    if not spark.catalog.databaseExists(schema):
        where = location or scratch_path(spark, f"schema-{schema}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(schema)} LOCATION '{where}'")
    return schema


def write_table(df: DataFrame, schema: str, name: str) -> None:
    """Replace table ``schema.name`` with the rows of ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified(schema, name))


def repoint_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder, make it the content of ``schema.name``, and return it.

    Readers see the old rows or the new ones, never a mix; ``df`` may read the table itself.
    Folders of earlier contents stay for the operator to archive.
    """
    spark, table = df.sparkSession, qualified(schema, name)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    ensure_schema(spark, schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    return spark.read.schema(df.schema).parquet(path)


def write_view(spark: SparkSession, schema: str, name: str, select_sql: str) -> None:
    """Store ``select_sql`` as view ``schema.name``, replacing an earlier one."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(schema, name)} AS {select_sql}")


def list_relations(spark: SparkSession, schema: str) -> DataFrame:
    """Stored tables and views of ``schema``, ascending by name.

    Columns ``relation_name`` and ``kind`` ('table' or 'view'). Temporary views are
    not stored relations and are left out, as are relations of other schemas. An
    empty schema gives no rows.
    """
    tables = (spark.sql(f"SHOW TABLES IN {quote(schema)}")
              .where(~F.col("isTemporary"))
              .select(F.col("tableName").alias("relation_name")))
    views = (spark.sql(f"SHOW VIEWS IN {quote(schema)}")
             .where(~F.col("isTemporary"))
             .select(F.col("viewName").alias("relation_name"), F.lit(True).alias("is_view")))
    return (tables.join(views, "relation_name", "left")
            .select("relation_name",
                    F.when(F.col("is_view"), F.lit("view")).otherwise(F.lit("table"))
                    .alias("kind"))
            .orderBy("relation_name"))


def count_relations(spark: SparkSession, schema: str) -> int:
    """Number of stored tables and views in ``schema`` (catalog metadata only)."""
    return (spark.sql(f"SHOW TABLES IN {quote(schema)}")
            .where(~F.col("isTemporary")).count())


def run_sql(spark: SparkSession, schema: str, text: str,
            args: dict | None = None) -> DataFrame:
    """Run free SQL text with ``schema`` as the default schema.

    The text runs in a new session of the same application, so the caller's current
    schema and temporary views are untouched and unqualified names resolve in
    ``schema``. The result is a lazy DataFrame; only the caller collects it. Named
    parameters (``:name``) are bound from ``args``.
    """
    session = spark.newSession()
    session.catalog.setCurrentDatabase(schema)
    return session.sql(text, args) if args else session.sql(text)


def check_min_relations(spark: SparkSession, schema: str, minimum: int = 2) -> DataFrame:
    """One row: ``models_built`` (stored relations in ``schema``) and ``passed``.

    The check passes when the schema holds at least ``minimum`` relations; a check
    that cannot run (for example, a missing schema) reports NULL and fails.
    """
    try:
        built = count_relations(spark, schema)
    except Exception:  # a failed check is reported, not raised
        built = None
    return spark.createDataFrame([(built, built is not None and built >= minimum)],
                                 "models_built BIGINT, passed BOOLEAN")
