"""Data-quality checks that return DataFrames.

Checks never raise on bad data: they report failures as rows, and a check that
cannot run (a missing column) reports ``error`` while the others still run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = ("table_name STRING, column_name STRING, check_name STRING, "
                 "failures BIGINT, status STRING")


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; the check passes when there are none."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, columns: Sequence[str] | str) -> DataFrame:
    """Fully non-null key values held by more than one row, with ``row_count``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return (df.dropna(subset=cols).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def check_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                 checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Run declared column checks and report one row per check.

    ``checks`` holds ``(table, column, check)`` with check ``not_null`` or
    ``unique``. Failures of ``not_null`` count NULL rows; failures of ``unique``
    count distinct non-null values that occur more than once. All ``not_null``
    checks of one table share one scan.
    """
    parts: list[DataFrame] = []
    errors: list[tuple] = []
    null_checks: dict[str, list[str]] = {}
    for table, column, check in checks:
        df = tables.get(table)
        if df is None or column not in df.columns or check not in ("not_null", "unique"):
            errors.append((table, column, check, None, "error"))
        elif check == "not_null":
            null_checks.setdefault(table, []).append(column)
        else:
            failures = unique_failures(df, column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(table).alias("table_name"),
                                         F.lit(column).alias("column_name"),
                                         F.lit("unique").alias("check_name"),
                                         "failures", _status(F.col("failures")).alias("status")))
    for table, columns in null_checks.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                                     for i, c in enumerate(columns)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
            for i, c in enumerate(columns)]))
        parts.append(counts.select(stacked.alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name",
            F.lit("not_null").alias("check_name"), "r.failures",
            _status(F.col("r.failures")).alias("status")))
    if errors:
        parts.append(spark.createDataFrame(errors, REPORT_SCHEMA))
    result = spark.createDataFrame([], REPORT_SCHEMA)
    for part in parts:
        result = result.unionByName(part)
    return result


def key_audit(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for a declared primary key: NULL keys, repeated keys, and pass/fail."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = df.agg(F.count_if(any_null).alias("null_keys"))
    dups = unique_failures(df, keys).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    tagged = (nulls.select("null_keys", F.lit(0).cast("bigint").alias("duplicate_keys"))
              .unionByName(dups.select(F.lit(0).cast("bigint").alias("null_keys"),
                                       "duplicate_keys")))
    return tagged.agg(F.sum("null_keys").alias("null_keys"),
                      F.sum("duplicate_keys").alias("duplicate_keys")).select(
        F.lit(table_name).alias("table_name"), "null_keys", "duplicate_keys",
        ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("passed"))


def check_row_count(df: DataFrame, expected: int | Column) -> DataFrame:
    """One row: ``rowcount`` and whether it equals ``expected``."""
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    return df.agg(F.count(F.lit(1)).alias("rowcount")).select(
        "rowcount", (F.col("rowcount") == exp).alias("passed"))


def group_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows: ``row_count`` rows and ``distinct_rows`` distinct
    full rows among them (NULLs compare equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))
