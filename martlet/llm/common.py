"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import scratch_path
from martlet.sources.tables import table_path

# A word is a run of characters other than space, tab, line breaks, vertical tab and
# form feed. ``bytes.split()`` without arguments cuts at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with the columns that its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its columns named ``_0, _1, ...``, and the new names of those ``used``.

    An operator that returns its input's columns can then name its own as it likes, whatever
    the input's are called; ``put_back`` gives them their names again.
    """
    names = [name.lower() for name in df.columns]
    return (df.toDF(*[f"_{i}" for i in range(len(names))]),
            [f"_{names.index(name.lower())}" for name in used])


def put_back(rows: DataFrame, names: list[str], *added: str) -> DataFrame:
    """Columns that were set aside under their own ``names``, then those ``added``.

    Added columns replace any of the same name.
    """
    new = {name.lower() for name in added}
    return rows.select(*[F.col(f"_{i}").alias(name) for i, name in enumerate(names)
                         if name.lower() not in new], *added)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared scratch folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark see the table's true
    size when it chooses join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``stored``, with the rows in as many buckets by ``key`` as shuffles have partitions.

    Joins and groups by the key then read the rows where they are, without a shuffle. The
    catalog names the table only while this function runs; the files stay.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = f"{path.rsplit('/', 1)[-1]}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def crc_remainder(column: Column, divisor: int) -> Column:
    """CRC-32 of a value's text form, modulo ``divisor``; NULL counts as empty text."""
    text = F.coalesce(column.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(divisor)
