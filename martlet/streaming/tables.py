"""Plain Parquet tables that micro-batches append to.

Every row carries its absolute values and the number of its batch. The current row of a key is
that of the latest batch, so a batch that is repeated after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Partitions of the tables that are kept per learner. A batch reads those of its own learners.
BUCKETS = 16


def learner_bucket() -> Column:
    return F.pmod(F.hash("username"), F.lit(BUCKETS)).alias("bucket")


def append(rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Add the rows of one batch, in one file for each partition."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if partition_by is None:
        numbered.write.mode("append").parquet(path)
    else:
        numbered.repartition(partition_by).write.mode("append").partitionBy(partition_by) \
            .parquet(path)


def written(spark: SparkSession, path: str) -> bool:
    """Whether any batch was added to the table."""
    try:
        spark.read.parquet(path)
    except AnalysisException:  # there is no such folder, or it has no files
        return False
    return True


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of all batches; none if there was no batch yet."""
    schema = f"{schema}, batch_id BIGINT"
    if not written(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current row of each key."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")
