"""Model lineage: edges from ``refs``, downstream selection and build levels.

A model's ``refs`` name its parents in the same lesson. The graph of one lesson is
acyclic but may share parents (diamonds). Traversals are iterative frontier joins:
each round is a set-based join of the frontier with the edge table, and the loop
runs once per graph level, not once per row. A round refers to earlier state more
than once, so without a cut its plan would double every round; each round's result
is therefore checkpointed (written to the shared checkpoint folder, which also lets
a lost executor's work be read back instead of recomputed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import scratch_root


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, computing it once (the checkpoint write reads the cache)."""
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def lineage_edges(models: DataFrame) -> DataFrame:
    """One row per ``(lesson_id, parent, child)``; a parent named twice counts once."""
    return (models.select("lesson_id", F.explode("refs").alias("parent"),
                          F.col("model_name").alias("child"))
            .where(F.col("parent").isNotNull())
            .dropDuplicates(["lesson_id", "parent", "child"]))


def _model_edges(models: DataFrame) -> DataFrame:
    """Edges whose parent is itself a model of the lesson."""
    names = models.select("lesson_id", F.col("model_name").alias("parent")).distinct()
    return lineage_edges(models).join(names, ["lesson_id", "parent"], "left_semi")


def downstream_of(edges: DataFrame, roots: DataFrame, include_children: bool = True
                  ) -> DataFrame:
    """Models reachable from each root, with the shortest path length.

    ``edges`` has ``lesson_id, parent, child``; ``roots`` has ``lesson_id, model``.
    Returns ``lesson_id, root, model, depth`` with depth 0 for the root itself; a
    model reached by several paths appears once per root. Without
    ``include_children`` only the roots are returned. Nothing is run.
    """
    reached = roots.select("lesson_id", F.col("model").alias("root"), "model",
                           F.lit(0).alias("depth")).distinct()
    if not include_children:
        return reached
    scratch_root(edges.sparkSession)
    pieces = [_cut(reached)]
    children = _cut(edges.select("lesson_id", F.col("parent").alias("model"), "child"))
    depth = 0
    while True:
        depth += 1
        so_far = pieces[0]
        for piece in pieces[1:]:
            so_far = so_far.unionByName(piece)
        step = (pieces[-1].join(children, ["lesson_id", "model"])
                .select("lesson_id", "root", F.col("child").alias("model"))
                .distinct())
        new = _cut(step.join(so_far, ["lesson_id", "root", "model"], "left_anti")
                   .withColumn("depth", F.lit(depth)))
        if new.isEmpty():
            return so_far
        pieces.append(new)


def model_lineage(models: DataFrame, root_prefix: str = "stg_") -> DataFrame:
    """Every model whose name starts with ``root_prefix`` and all models below it."""
    roots = models.where(F.col("model_name").startswith(root_prefix)).select(
        "lesson_id", F.col("model_name").alias("model"))
    return downstream_of(_model_edges(models), roots)


def build_levels(models: DataFrame) -> DataFrame:
    """Build level of each model: 0 without parents, else 1 + the deepest parent.

    Refs that name no model of the lesson are ignored. Building level by level never
    runs a child before a parent. Computed by relaxation: each round raises a
    child's level to one more than its parent's, until nothing changes.
    """
    scratch_root(models.sparkSession)
    edges = _cut(_model_edges(models).select("lesson_id", "parent", "child"))
    levels = models.select("lesson_id", "model_name").distinct() \
                   .withColumn("level", F.lit(0))
    sizes = _cut(levels.groupBy("lesson_id").agg(F.count(F.lit(1)).alias("models")))
    while True:
        proposed = (levels.withColumnRenamed("model_name", "parent")
                    .join(edges, ["lesson_id", "parent"])
                    .groupBy("lesson_id", F.col("child").alias("model_name"))
                    .agg((F.max("level") + 1).alias("proposed")))
        updated = (levels.join(proposed, ["lesson_id", "model_name"], "left")
                   .select("lesson_id", "model_name",
                           F.greatest("level", F.coalesce("proposed", F.lit(0))).alias("level"),
                           (F.coalesce(F.col("proposed"), F.lit(0)) > F.col("level"))
                           .alias("_raised")))
        updated = _cut(updated)
        if updated.where("_raised").isEmpty():
            result = updated.drop("_raised")
            return models.select("lesson_id", "model_name").join(
                result, ["lesson_id", "model_name"], "left").select(
                "lesson_id", "model_name", F.col("level").cast("int").alias("level"))
        levels = updated.drop("_raised")
        # Without a cycle, the deepest of n models is at level n - 1.
        if not levels.join(sizes, "lesson_id").where("level >= models").isEmpty():
            raise ValueError("lineage graph has a cycle")
