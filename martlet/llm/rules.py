"""Quality rules with thresholds that adapt to each language and source.

Signals of every text are summarised in mergeable quantile sketches per language and source.
A document fails when a signal lies far outside the middle half of its group, so each group
sets its own cutoffs, however few documents it has.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside, stored

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each signal's least spread: the distance between quartiles counts as this at least, so that
# a group whose documents are all alike does not reject small differences.
SIGNALS = {"symbols_per_word": 0.05, "repeated_share": 0.1, "duplicate_line_share": 0.1,
           "chars_per_word": 0.5}
# Distance from the quartiles, in spreads, beyond which a document fails.
FENCE = 4.0
# Relative width of a sketch's buckets, and the value below which all count as zero.
ACCURACY = 0.01
LEAST = 1e-6


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The counts named in COUNTS for one whole UTF-8 text."""
    text = text or b""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if seen[window] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(text.decode("utf-8", "replace")) - sum(text.count(w) for w in WHITE)
    return (len(words), chars, sum(text.count(s) for s in SYMBOLS),
            len(lines) - len(set(lines)), repeated)


def counts(text: Column) -> Column:
    """Counts of each whole text, and its lines, as a struct; NULL counts as an empty text."""
    names = [*COUNTS, "n_lines"]

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def counts_of(texts: pa.Array) -> pa.Array:
        rows = [(*text_counts(t), (t or b"").count(b"\n") + 1) for t in texts.to_pylist()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names)

    return counts_of.asNondeterministic()(text.cast("binary"))  # so that a filter reuses it


def _signals(found: str) -> dict[str, Column]:
    part = lambda top, under: (F.col(f"{found}.{top}")
                               / F.greatest(F.col(f"{found}.{under}"), F.lit(1))).cast("double")
    return {"symbols_per_word": part("n_symbols", "n_words"),
            "repeated_share": part("n_repeat_words", "n_words"),
            "duplicate_line_share": part("n_dup_lines", "n_lines"),
            "chars_per_word": part("word_chars", "n_words")}


def group_thresholds(signals: DataFrame, fence: float = FENCE) -> DataFrame:
    """Lowest and highest accepted value of every signal per language and source.

    ``signals`` has ``lang, source`` and the columns named in SIGNALS. The sketch of a group
    counts its values in buckets that are ``ACCURACY`` wide relative to the value, so sketches
    merge by adding counts, and quartiles are the same on every run.
    """
    step = math.log1p(ACCURACY)
    bucket = lambda v: F.greatest(F.ceil(F.log(F.greatest(v, F.lit(LEAST))) / step),
                                  F.lit(int(math.log(LEAST) / step)))
    counts = (signals.select("lang", "source", F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), bucket(F.col(name)).alias("bucket"))
        for name in SIGNALS])).alias("s")).groupBy("lang", "source", "s.signal", "s.bucket")
        .agg(F.count(F.lit(1)).alias("n")))
    own = Window.partitionBy("lang", "source", "signal")
    ranked = counts.withColumns({"upto": F.sum("n").over(own.orderBy("bucket")),
                                 "all": F.sum("n").over(own)})

    def quartile(name: str, share: float) -> Column:
        found = F.min(F.when((F.col("signal") == name) & (F.col("upto") >= F.col("all") * share),
                             F.col("bucket")))
        value = F.exp(found * step)
        return F.when(value <= LEAST * (1 + ACCURACY), 0.0).otherwise(value)

    limits = []
    for name, least in SIGNALS.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        spread = F.greatest(high - low, F.lit(least)) * fence
        limits += [(low - spread).alias(f"{name}_low"), (high + spread).alias(f"{name}_high")]
    return stored(ranked.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source"))
                  .agg(*limits), "rule-thresholds")


def apply_rules(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source", min_words: int = 50,
                max_repeated_percent: int = 50, **options) -> DataFrame:
    """Judge every document by fixed base rules and its group's thresholds.

    Adds the counts of COUNTS, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated three-word windows) and ``kept``; columns of
    these names are replaced. Thresholds come from the documents that pass the base rules,
    all of them. NULL and empty texts have no words and fail; a NULL language or source is a
    group of its own. An empty table gives an empty result.
    """
    rows, (text, lang, source) = set_aside(docs, text_column, lang_column, source_column)
    found = stored(rows.select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                               counts(F.col(text)).alias("_c")), "rule-counts")

    def failed(c: str) -> Column:
        return ((F.col(f"{c}.n_words") < min_words)
                | (F.col(f"{c}.n_repeat_words") * 100
                   > F.col(f"{c}.n_words") * max_repeated_percent))

    limits = group_thresholds(found.where(~failed("_c")).select(
        "lang", "source", *[s.alias(n) for n, s in _signals("_c").items()]), **options)
    joined = rows.withColumn("_c", counts(F.col(text))).join(
        limits, F.col(lang).eqNullSafe(F.col("_lang"))
        & F.col(source).eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for name, value in _signals("_c").items():
        within = within & value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    judged = joined.withColumns({
        **{name: F.col(f"_c.{name}") for name in COUNTS}, "base_failed": failed("_c"),
        "kept": ~failed("_c") & F.coalesce(within, F.lit(True))})
    return put_back(judged, docs.columns, *COUNTS, "base_failed", "kept")


def drop_rejected(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source", **options) -> DataFrame:
    """The documents that ``apply_rules`` keeps; columns stay as they are."""
    rows, used = set_aside(docs, text_column, lang_column, source_column)
    return put_back(apply_rules(rows, *used, **options).where("kept"), docs.columns)
