"""Each operator applied to the whole ``documents`` or ``pages`` table of a data folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (centroids, codes, extraction, fingerprints, hosts, mixing, ngrams,
                         packing, quality, rules, sharding, simhash, subwords)
from martlet.llm.common import crc_remainder, read, stored

SHARDS = 40
HELD_OUT_FIFTH = 5
HELD_OUT_TENTH = 10
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of weighted sources takes from each document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc_remainder(F.col("doc_id"), HELD_OUT_FIFTH) == 0
    model = quality.train(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness."""
    swapped = fingerprints.halves_swapped(read(spark, data_dir, "documents"))
    rows = stored(swapped.select(
        "id", "next_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.order_minhash(F.col("text")).alias("own"),
        fingerprints.order_minhash(F.col("edited")).alias("changed")), "edit-fingerprints")
    following = rows.groupBy(F.col("id").alias("_id")).agg(F.min("own").alias("next"))
    return (rows.join(following, F.col("next_id").eqNullSafe(F.col("_id")))
            .select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                    fingerprints.as_text(F.col("own")).alias("fingerprint"),
                    fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
                    fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by its id alone."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         "slot", "grown_shard")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc_remainder(F.col("doc_id"), HELD_OUT_TENTH) == 0
    model = ngrams.train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         ngrams.text_scores(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known",
                         F.lit(model.totals["tokens"]).cast("long").alias("train_tokens"),
                         "found.base_score", "found.score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return rules.apply_rules(read(spark, data_dir, "documents")).select(
        "doc_id", *rules.COUNTS, "base_failed", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return hosts.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
                            ).select("page_id", "host", "path", "rule", "verdict", "host_bound")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


def _list_hash(numbers: list[int]) -> str:
    return sha256(",".join(map(str, numbers)).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its distance and the inertia of its cluster and of all."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = centroids.cluster_vectors(read(spark, data_dir, "embeddings"), clusters=8, rounds=10,
                                      first=order)
    rows = stored(found.rows, "clusters")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    hashes = [_list_hash(centroid) for centroid in found.centroids]
    of_cluster = {r.cluster: r.inertia for r in inertia}  # as many as there are centroids
    pick = lambda values, kind: F.element_at(F.array(
        *map(F.lit, values), F.lit(None).cast(kind)), F.col("cluster") + 1).cast(kind)
    return rows.select(
        "vec_id", "cluster", "distance",
        pick([of_cluster.get(c) for c in range(len(hashes))], "long").alias("cluster_inertia"),
        F.lit(sum(of_cluster.values())).cast("long").alias("inertia"),
        pick(hashes, "string").alias("centroid_sha256"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes of every document's token ids and of the bytes that they decode to."""
    ids = subwords.encode_texts(read(spark, data_dir, "documents"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(subwords.decoded_bytes(F.col("ids")), 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding, its error and the error of all embeddings with its label."""
    found = codes.encode_vectors(read(spark, data_dir, "embeddings"))
    rows = stored(found.rows, "codes")
    of_label = stored(rows.groupBy(F.col("label").alias("_label"))
                      .agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = [x for book in found.books for entry in book for x in entry]
    return rows.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(_list_hash(numbers)).alias("codebooks_sha256"))
