"""Result analysis: the profile shown under a query result, and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import payload_bytes

CHART_KINDS = ("bar", "line", "area", "point")
NOMINAL_TYPES = (T.StringType, T.VarcharType, T.CharType, T.BooleanType)


def profile_result(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns`` (top level) and ``kb`` of payload.

    Payload counts every non-null value: strings by UTF-8 bytes, fixed-width values
    by width, nested values by their non-null parts. It is one aggregation pass. Columns may
    have any names, also equal ones.
    """
    size = F.lit(0).cast("bigint")
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    for field in numbered.schema.fields:
        size = size + payload_bytes(F.col(field.name), field.dataType)
    return numbered.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(size), F.lit(0)).alias("_bytes")).select(
        "rows", F.lit(len(df.columns)).alias("columns"),
        (F.col("_bytes") / F.lit(1024.0)).alias("kb"))


def axis_role(df: DataFrame, column: str) -> str:
    """``nominal`` for text columns, ``quantitative`` for any other."""
    return ("nominal" if isinstance(df.schema[column].dataType, NOMINAL_TYPES[:3])
            else "quantitative")


def chart_series(df: DataFrame, x: str, y: str, kind: str = "bar") -> DataFrame:
    """Chart data: ``x``, ``y``, their roles, and every other column as a tooltip.

    Nothing is aggregated and NULL values are kept. Line and area charts are sorted
    by ``x``; bar and point charts keep the input order.
    """
    if kind not in CHART_KINDS:
        raise ValueError(f"unknown chart kind {kind!r}")
    if x not in df.columns or y not in df.columns or x == y:
        raise ValueError("a chart needs two distinct columns of the result")
    tooltips = [c for c in df.columns if c not in (x, y)]
    out = df.select(F.col(x).alias("x"), F.col(y).alias("y"),
                    F.lit(axis_role(df, x)).alias("x_role"),
                    F.lit(axis_role(df, y)).alias("y_role"), *tooltips)
    if kind in ("line", "area"):
        out = out.orderBy(F.col("x").asc_nulls_last())
    return out
