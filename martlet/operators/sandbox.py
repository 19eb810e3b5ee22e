"""Which models of a learner's sandbox can be built, and which must be built again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import run_succeeded

# ref('name') or ref("name"), white space allowed inside the parentheses.
REFERENCE = r"""(?<![\p{L}\p{N}_])ref\(\s*(?:'([^']*)'|"([^"]*)")\s*\)"""


def referenced_models(text: Column) -> Column:
    """Distinct names that a model's text refers to, comments included."""
    single, double = (F.regexp_extract_all(text, F.lit(REFERENCE), F.lit(i)) for i in (1, 2))
    # Of each reference one form is filled and the other empty.
    return F.array_distinct(F.zip_with(single, double, lambda a, b: F.concat(a, b)))


def build_check(sandboxes: DataFrame) -> DataFrame:
    """Each model of each sandbox with ``buildable`` and, if not, the ``problem``.

    ``sandboxes`` has ``username, lesson_id, model_name, model_sql``. A model is buildable when
    its text is not blank and all models it refers to are buildable ones of the same sandbox,
    which no model on or below a cycle is. Problems are ``empty``, ``missing_parent`` and
    ``blocked``. Only names are gathered per sandbox, which holds one lesson's models.
    """
    text = F.coalesce("model_sql", F.lit(""))
    model = F.struct(F.col("model_name").alias("name"),
                     (F.btrim(text, F.lit(" \t\r\n")) == "").alias("blank"),
                     referenced_models(text).alias("parents"))
    grouped = (sandboxes.groupBy("username", "lesson_id")
               .agg(F.collect_list(model).alias("models")))

    def names(models: Column) -> Column:
        return F.transform(models, lambda m: m["name"])

    def next_level(built: Column, _: Column) -> Column:
        return names(F.filter("models", lambda m: ~m["blank"] & (
            F.size(F.array_except(m["parents"], built)) == 0)))

    # Every round adds the models whose parents are built; there are no more levels than models.
    built = F.aggregate("models", F.array().cast("array<string>"), next_level)
    rows = grouped.select("username", "lesson_id", names(F.col("models")).alias("known"),
                          built.alias("built"), F.explode("models").alias("m"))
    buildable = F.array_contains("built", F.col("m.name"))
    problem = (F.when(buildable, None).when(F.col("m.blank"), "empty")
               .when(F.size(F.array_except("m.parents", "known")) > 0, "missing_parent")
               .otherwise("blocked"))
    return rows.select("username", "lesson_id", F.col("m.name").alias("model_name"),
                       buildable.alias("buildable"), problem.alias("problem"))


def rebuild_plan(model_edits: DataFrame, run_logs: DataFrame, lesson_models: DataFrame
                 ) -> DataFrame:
    """Each model of each sandbox with its ``last_success`` and why it must be run again.

    A sandbox is a learner and lesson with saved edits or recorded runs. ``reason`` is
    ``never_built``, ``edited`` (since the last success), ``parent`` (one that is outdated or was
    built later) or NULL for a model that is up to date. Everything below an outdated model is
    outdated too. Only names and times are gathered per sandbox, which holds one lesson's models.
    """
    owner = ["username", "lesson_id"]
    sandboxes = model_edits.select(*owner).union(run_logs.select(*owner)).distinct()
    shipped = lesson_models.groupBy("lesson_id", "model_name").agg(
        F.array_distinct(F.flatten(F.collect_list("refs"))).alias("parents"))
    built = (run_logs.where(run_succeeded("exit_code", "log"))
             .groupBy(*owner, F.col("model").alias("model_name"))
             .agg(F.max("started_at").alias("last_success")))
    saved = model_edits.groupBy(*owner, "model_name").agg(
        F.max("last_updated").alias("edited_at"))
    keys = [*owner, "model_name"]
    own = F.when(F.col("last_success").isNull(), "never_built").when(
        F.col("edited_at") > F.col("last_success"), "edited")
    model = F.struct(F.col("model_name").alias("name"), "parents", "last_success",
                     own.alias("own"))
    grouped = (sandboxes.join(shipped, "lesson_id").join(built, keys, "left")
               .join(saved, keys, "left").groupBy(*owner)
               .agg(F.collect_list(model).alias("models")))

    def outdated(known: Column, _: Column) -> Column:
        """Names of models that are outdated themselves or have a parent among the known."""
        return F.transform(F.filter("models", lambda m: m["own"].isNotNull() | F.exists(
            "models", lambda p: F.array_contains(m["parents"], p["name"])
            & (F.array_contains(known, p["name"]) | (p["last_success"] > m["last_success"])))),
            lambda m: m["name"])

    # Every round goes one level down; there are no more levels than models.
    names = F.aggregate("models", F.array().cast("array<string>"), outdated)
    rows = grouped.select(*owner, names.alias("outdated"), F.explode("models").alias("m"))
    return rows.select(
        *owner, F.col("m.name").alias("model_name"), F.col("m.last_success").alias("last_success"),
        F.coalesce("m.own", F.when(F.array_contains("outdated", F.col("m.name")), "parent"))
        .alias("reason"))
