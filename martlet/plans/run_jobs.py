"""Jobs over recorded model runs and activity-log checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import run_succeeded
from martlet.operators import runs as R
from martlet.operators.progress import ACTION_POINTS
from martlet.sources import read_table


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded run as succeeded or failed."""
    return R.run_outcomes(read_table(spark, data_dir, "run_logs"))


def run_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, successes and failures per lesson and model."""
    return R.run_outcome_summary(read_table(spark, data_dir, "run_logs"))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs per lesson, model and the kind of error that the log names."""
    return R.run_failure_causes(read_table(spark, data_dir, "run_logs"))


def edit_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed run with the model save that came last before it."""
    return R.edits_before_failures(read_table(spark, data_dir, "run_logs"),
                                   read_table(spark, data_dir, "activity"))


# Log line naming the engine version a run used.
ENGINE_PATTERN = r"Running with engine (\S+)"


def run_engine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, successes, failures and failure rate per engine version named in the log.

    Runs whose log names no engine (or has no log) form the NULL group.
    """
    logs = read_table(spark, data_dir, "run_logs")
    engine = F.nullif(F.regexp_extract("log", ENGINE_PATTERN, 1), F.lit(""))
    ok = run_succeeded("exit_code", "log")
    return (logs.groupBy(engine.alias("engine"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("succeeded"),
                 F.count_if(~ok).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


# Rules of the activity-log check, in report order.
ACTIVITY_RULES = ["replayed", "unknown_user", "unknown_lesson", "other_action",
                  "save_without_file", "run_without_models"]


def activity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the activity log that break each expectation, always six rules.

    The log is first reduced to row counts per learner, lesson, action and the two
    per-row flags (map-side combined, so a very active learner costs nothing
    extra); only that small summary is joined to the learner and lesson lists.
    ``replayed`` is the row count minus the number of distinct ``seq`` values,
    from a grouped count per ``seq``.
    """
    activity = read_table(spark, data_dir, "activity")
    action = F.col("action")
    summary = activity.groupBy(
        "username", "lesson_id", "action",
        ((action == "model_saved") & F.col("model_file").isNull()).alias("save_without_file"),
        ((action == "models_executed") & F.coalesce(F.size("models") <= 0, F.lit(True)))
        .alias("run_without_models"),
    ).agg(F.count(F.lit(1)).alias("n"))
    learners = read_table(spark, data_dir, "learners").select(
        "username", F.lit(True).alias("_user"))
    lessons = read_table(spark, data_dir, "lessons").select(
        "lesson_id", F.lit(True).alias("_lesson"))
    flagged = summary.join(learners, "username", "left").join(lessons, "lesson_id", "left")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    counts = flagged.agg(
        rows_where(F.col("_user").isNull()).alias("unknown_user"),
        rows_where(F.col("_lesson").isNull()).alias("unknown_lesson"),
        rows_where(~action.isin(list(ACTION_POINTS))).alias("other_action"),
        rows_where(F.col("save_without_file")).alias("save_without_file"),
        rows_where(F.col("run_without_models")).alias("run_without_models"))
    replayed = (activity.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                     .alias("replayed")))
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows"))
                                  for r in ACTIVITY_RULES[1:]]))
    return (replayed.select(F.lit("replayed").alias("rule"), F.col("replayed").alias("rows"))
            .unionByName(counts.select(stacked.alias("r")).select("r.rule", "r.rows")))
