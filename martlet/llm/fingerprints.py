"""Order MinHash fingerprints, which see both the words of a text and their order.

A text's k-mers are runs of words; a k-mer that occurs again gets an occurrence number, so
repeats count. Hashes deal the numbered k-mers into bins and the smallest of each bin is kept.
A sketch takes two of them, from its own bins or, where these are empty, from the next filled
ones; they are put back in text order and hashed together. Two texts share a sketch only if the same k-mers stand in the same order, which makes the share of
equal sketches fall with the edit distance. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import stored

KMER_WORDS = 5
# Two bins for each of 64 sketches: the leading bits of a k-mer's hash.
SKETCH_BITS = 6
BIN_BITS = SKETCH_BITS + 1
# A kept k-mer is one number of 63 bits: its bin, more of its hash, and its place in the text.
# 30 bits for the place suffice for any string that Spark can hold.
PLACE_BITS = 30
HASH_BITS = 63 - PLACE_BITS - BIN_BITS


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _item(hashed: Column, occurrence: Column, place: Column) -> Column:
    """Numbered k-mer as one number that sorts by its hash."""
    leading = F.shiftrightunsigned(F.xxhash64(hashed, occurrence), 64 - BIN_BITS - HASH_BITS)
    return F.shiftleft(leading, PLACE_BITS).bitwiseOR(place.cast("long"))


def _numbered(kmers: Column) -> Column:
    """Items of k-mers with repeats: equal ones are numbered in text order."""
    ordered = F.sort_array(F.transform(kmers, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def number(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda r: (r == 0) | (
            F.get(s, r)["h"] != F.get(s, F.greatest(r - 1, F.lit(0)))["h"]))
        counts = _given(starts, lambda b: F.transform(
            b, lambda at, j: F.coalesce(F.get(b, j + 1), F.size(s)) - at))
        occurrences = F.flatten(F.transform(counts, lambda n: F.sequence(F.lit(0), n - 1)))
        return F.zip_with(s, occurrences, lambda e, n: _item(e["h"], n, e["i"]))

    return _given(ordered, number)


def order_minhash(text: Column, kmer_words: int = KMER_WORDS) -> Column:
    """Sketches of a whole text as an array of numbers, each of two k-mers in text order.

    A text with fewer words than a k-mer is one k-mer, which then stands alone. NULL and texts without words have no
    sketches. Equal texts have equal sketches.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def hashes(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (kmer_words - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, F.lit(kmer_words)))))

    def items(k: Column) -> Column:
        return F.when(F.size(F.array_distinct(k)) == F.size(k),
                      F.transform(k, lambda h, i: _item(h, F.lit(0), i))).otherwise(_numbered(k))

    in_bin = 63 - BIN_BITS

    def smallest(t: Column) -> Column:
        firsts = F.filter(t, lambda item, i: (i == 0) | (
            F.shiftright(item, in_bin) != F.shiftright(F.get(t, F.greatest(i - 1, F.lit(0))),
                                                       in_bin)))
        # Two k-mers that share the only filled bin are both kept.
        return _given(firsts, lambda f: F.when(F.size(f) > 1, f).otherwise(F.slice(t, 1, 2)))

    def in_text_order(a: Column, b: Column) -> Column:
        place = lambda item: item.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        kmer = lambda item: F.shiftright(item, PLACE_BITS)
        return (F.when(place(a) < place(b), F.xxhash64(kmer(a), kmer(b)))
                .when(place(a) > place(b), F.xxhash64(kmer(b), kmer(a)))
                .otherwise(F.xxhash64(kmer(a))))

    def paired(k: Column) -> Column:
        """A kept k-mer and the next serve all sketches after the k-mer before, up to its own.

        Past the last one, the first two serve the sketches that remain.
        """
        def served(i: Column) -> Column:
            sketch = lambda at: F.shiftright(F.get(k, at), 63 - SKETCH_BITS).cast("int")
            last = F.coalesce(sketch(i), F.lit((1 << SKETCH_BITS) - 1))
            pair = in_text_order(F.get(k, i % F.size(k)), F.get(k, (i + 1) % F.size(k)))
            return F.array_repeat(pair, last - F.coalesce(sketch(i - 1), F.lit(-1)))

        pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.size(k)), served))
        return F.when(F.size(k) == 0, F.array().cast("array<int>")).otherwise(F.transform(
            pairs, lambda pair, s: F.shiftleft(s, 24 - SKETCH_BITS).bitwiseOR(
                F.shiftrightunsigned(pair, 64 - 24 + SKETCH_BITS).cast("int"))))

    return _given(_given(F.sort_array(_given(_given(words, hashes), items)), smallest), paired)


def as_text(sketches: Column) -> Column:
    """Fingerprint as text: six hex digits for each sketch."""
    return F.array_join(F.transform(sketches, lambda s: F.lower(F.lpad(F.hex(s), 6, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal sketches among those that either text has; 1 if neither has any."""
    numbers = lambda s: F.transform(s, lambda v: F.shiftright(v, 24 - SKETCH_BITS))
    either = F.size(F.array_union(numbers(a), numbers(b)))
    return F.when(either == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(either, F.lit(1))).cast("double")


def next_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Each distinct id with the next greater one; the last is followed by the first.

    Ids are sorted in ranges. Only the first id of each range is compared across ranges.
    NULL counts as the smallest id. Returns ``id, next_id``.
    """
    own = F.struct(F.col("id"))
    ranged = stored(rows.select(F.col(id_column).alias("id")).distinct()
                    .repartitionByRange(F.col("id").asc_nulls_first())
                    .select("id", F.spark_partition_id().alias("part")), "ids")
    firsts = ranged.groupBy("part").agg(F.min(own).alias("first"))
    order = Window.orderBy("part")
    onward = firsts.select("part", F.coalesce(
        F.lead("first").over(order),
        F.min("first").over(Window.partitionBy())).alias("onward"))
    inside = Window.partitionBy("part").orderBy(F.col("id").asc_nulls_first())
    following = F.coalesce(F.lead(own).over(inside), F.col("onward"))
    return ranged.join(onward, "part").select("id", following["id"].alias("next_id"))


def halves_swapped(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                   ) -> DataFrame:
    """Every text, and the text with its last half replaced by the start of the next one.

    The next document is that of the next greater id; where several share it, the smallest of
    their starts is used. Returns ``id, next_id, text, edited``.
    """
    # A struct equals another with the same id, NULL too. As a plain key, which null-safe equality is
    # not, it lets the starts stay where they were grouped for the last join.
    key = lambda column: F.struct(F.col(column).alias("id"))
    rows = docs.select(key(id_column).alias("key"), F.coalesce(text_column, F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    wanted = (rows.groupBy("key").agg(F.max(half).alias("most"))
              .join(next_ids(docs, id_column).select(key("id").alias("of"),
                                                     key("next_id").alias("next")),
                    F.col("key") == F.col("of")).select("of", "next", "most"))
    wanted = stored(wanted, "next-documents")
    starts = (rows.join(wanted, F.col("key") == F.col("next"))
              .select("of", "next", F.substring("text", F.lit(1), F.col("most")).alias("start"))
              .groupBy("of").agg(F.min("next").alias("next"), F.min("start").alias("start")))
    return rows.join(starts, F.col("key") == F.col("of")).select(
        F.col("key")["id"].alias("id"), F.col("next")["id"].alias("next_id"), "text",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("start", F.lit(1), half)).alias("edited"))
