"""Match rows with what happened up to their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import ntz_micros

DAY_SECONDS = 86_400


def greatest_until(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, value: str,
                   slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """``rows`` with the greatest ``value`` of the events of their keys at or before their time.

    Both tables have the ``keys`` and the time ``at``; ``events`` also has ``value``. With the
    event's own time as (the first part of) the value, this finds the latest earlier event. With
    the end of a period that starts at ``at``, it tells whether any period covers the row.
    Rows without an earlier event keep a NULL value.

    Time is cut into slices. Rows and events are sorted within a slice only, and each slice
    takes over the greatest value of those before it, so a key with a large share of all rows
    is spread over as many tasks as it has slices.
    """
    keys = list(keys)
    row = F.struct(*rows.columns)
    row_type = rows.select(row).schema[0].dataType
    both = (events.select(*keys, at, value, F.lit(None).cast(row_type).alias("_row"))
            .unionByName(rows.select(
                *keys, at, F.lit(None).cast(events.schema[value].dataType).alias(value),
                row.alias("_row")))
            .withColumn("_slice", F.floor(ntz_micros(at) / F.lit(slice_seconds * 1_000_000))))
    # Events come before the rows of the same moment.
    so_far = (Window.partitionBy(*keys, "_slice").orderBy(at, F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.withColumn("_within", F.max(value).over(so_far)).where("_row IS NOT NULL")
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (both.groupBy(*keys, "_slice").agg(F.max(value).alias("_top"))
              .select(*keys, "_slice", F.max("_top").over(earlier).alias("_before")))
    return within.join(before, [*keys, "_slice"], "left").select(
        "_row.*", F.greatest("_within", "_before").alias(value))
