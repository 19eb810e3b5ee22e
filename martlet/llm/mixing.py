"""Mix sources to target weights.

Every document gets a hash-random key. The sizes of each source are summed per range of
keys, prefix sums over these ranges find the one range in which the source's budget
ends, and only that range is sorted to find the exact document. What a source
contributes is then three numbers (whole repeats, last key, words of the last document),
so the documents themselves are never shuffled and no source is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside, stored, word_count

# Key ranges per source: the leading bits of the 64-bit key.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Share the total size among sources by weight, no source above its limit.

    ``sizes`` has one row per source: ``source, source_size``. Sources in code-point order
    (NULL last) take ``weights`` in turn. A target stops at ``max_repeats`` times the
    source's size; the excess goes to the others by weight until none is above. Adds
    ``target``. All windows here run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    ranked = (sizes
              .withColumn("_w", F.get(cycle, (F.row_number().over(named) - 1) % len(weights)))
              .withColumn("_limit", (F.col("source_size") * max_repeats).cast("double")))
    # In order of limit per weight, the sources that reach their limit come first.
    before = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.select(
        "*",
        F.sum("source_size").over(everything).cast("double").alias("_total"),
        F.sum("_w").over(everything).alias("_weights"),
        F.coalesce(F.sum("_limit").over(before), F.lit(0.0)).alias("_limits_before"),
        F.coalesce(F.sum("_w").over(before), F.lit(0.0)).alias("_w_before"))
    full = (F.col("_limits_before")
            + F.col("_limit") / F.col("_w") * (F.col("_weights") - F.col("_w_before"))
            <= F.col("_total"))
    settled = placed.withColumn("_full", full).select(
        "*",
        F.sum(F.when(~F.col("_full"), F.col("_w"))).over(everything).alias("_open_w"),
        F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything),
                   F.lit(0.0)).alias("_used"))
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(
        F.least((F.col("_total") - F.col("_used")) * F.col("_w") / F.col("_open_w"),
                F.col("_limit")))
    return settled.select("source", "source_size", target.alias("target"))


def _cuts(keyed: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: repeats of the whole source, and where the last pass ends."""
    ranges = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")),
                    "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_repeats)
    budget = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0,
                     F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    plans = (targets.withColumn("repeats", repeats.cast("long"))
             .withColumn("rest", budget - F.col("repeats") * F.col("source_size")))
    earlier = Window.partitionBy("source").orderBy("range") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last_range = (summed.join(plans.select(F.col("source").alias("_s"), "rest"),
                              F.col("source").eqNullSafe(F.col("_s")))
                  .where((F.col("before") <= F.col("rest"))
                         & (F.col("rest") < F.col("before") + F.col("words")))
                  .select(F.col("source").alias("_s"), F.col("range").alias("_r"),
                          "before", "rest"))
    # Repeated rows share a key and are summed first, so the sorted rows are distinct.
    inside = (keyed.join(last_range, F.col("source").eqNullSafe(F.col("_s"))
                         & (F.col("range") == F.col("_r")))
              .groupBy("source", "range", "key", "before", "rest")
              .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies")))
    by_key = Window.partitionBy("source", "range").orderBy("key") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("words").over(by_key), F.lit(0))
    last_key = (inside.withColumn("start", start)
                .where((F.col("start") <= F.col("rest"))
                       & (F.col("rest") < F.col("start") + F.col("words")))
                .select(F.col("source").alias("_s"), F.col("range").alias("last_range"),
                        F.col("key").alias("last_key"),
                        F.floor((F.col("rest") - F.col("start")) / F.col("copies"))
                        .cast("long").alias("last_words")))
    return stored(plans.join(last_key, F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "repeats",
                          "last_range", "last_key", "last_words"), "mix-cuts")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = (1, 2, 3),
                max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Say how many words of each document the mix takes.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (both of its source) and
    ``taken``; columns of these names are replaced. Each source's ``taken`` adds up to its
    target, to the word: documents before the cut are taken whole, the one at the cut in
    part, and a target above the source's size repeats the source. Repeated rows share what
    falls on them. NULL texts and texts without words have size 0 and take 0; a NULL source
    is a source of its own. The same input and seed give the same mix. An empty table gives
    an empty result.
    """
    rows, (own_id, text, source) = set_aside(docs, id_column, text_column, source_column)
    size, key = word_count(F.col(text)), F.xxhash64(F.lit(seed), own_id, text)
    keyed = stored(rows.select(F.col(source).alias("source"), size.alias("size"),
                               key.alias("key")), "mix-keys") \
        .withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    cuts = _cuts(keyed, weights, max_repeats)
    joined = (rows.withColumns({"size": size, "_key": key})
              .join(cuts, F.col(source).eqNullSafe(F.col("_source"))))
    spot = F.struct(F.shiftrightunsigned("_key", 64 - RANGE_BITS), F.col("_key"))
    cut = F.struct("last_range", "last_key")
    last_pass = (F.when(F.col("last_key").isNull(), 0)
                 .when(spot < cut, F.col("size"))
                 .when(spot == cut, F.col("last_words")).otherwise(0))
    taken = (F.col("repeats") * F.col("size") + last_pass).cast("long")
    return put_back(joined.withColumn("taken", taken), docs.columns, "size", "source_size",
                    "target", "taken")


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", **options) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it.

    Takes the options of ``mix_sources``. The document at a source's cut is kept whole when
    at least half of it falls within the budget. Columns stay as they are.
    """
    rows, used = set_aside(docs, id_column, text_column, source_column)
    mixed = mix_sources(rows, *used, **options)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1)))
                    ).otherwise(0).cast("int")
    repeated = mixed.withColumn("copies", copies).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return put_back(repeated, docs.columns)
