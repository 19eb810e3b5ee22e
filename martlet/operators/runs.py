"""Model run outcomes from recorded run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import run_succeeded
from martlet.operators.timeline import greatest_until


def run_outcomes(run_logs: DataFrame) -> DataFrame:
    """Each recorded run with ``succeeded`` (exit code first, else the log text)."""
    return run_logs.select("run_id", run_succeeded("exit_code", "log").alias("succeeded"))


def run_outcome_summary(run_logs: DataFrame) -> DataFrame:
    """Runs, successes and failures per lesson and model."""
    ok = run_succeeded("exit_code", "log")
    return (run_logs.groupBy("lesson_id", "model")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(ok).alias("succeeded"),
                 F.count_if(~ok).alias("failed")))


# The kind of error that a log names, such as "Database Error in model stg_orders".
ERROR_KIND = r"(?i)(?<!\p{L})(\p{L}+) error in model"


def run_failure_causes(run_logs: DataFrame) -> DataFrame:
    """Failed runs per lesson, model and kind of error, with the learners they hit.

    The kind is the word before the log's first "error in model", in lower case, and
    ``unknown`` where the log names none.
    """
    named = F.lower(F.regexp_extract("log", ERROR_KIND, 1))
    cause = F.coalesce(F.nullif(named, F.lit("")), F.lit("unknown"))
    return (run_logs.where(~run_succeeded("exit_code", "log"))
            .groupBy("lesson_id", "model", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct("username").alias("learners"),
                 F.max("started_at").alias("last_started")))


def edits_before_failures(run_logs: DataFrame, activity: DataFrame) -> DataFrame:
    """Failed runs with their learner's latest model save in the lesson up to the run's start.

    Any model of the lesson counts. Of saves at the same moment the one recorded last wins, and
    a run without an earlier save keeps NULLs.
    """
    keys = ["username", "lesson_id"]
    failed = run_logs.where(~run_succeeded("exit_code", "log")).select(
        "run_id", *keys, "model", "started_at", F.col("started_at").alias("at"))
    saves = activity.where(F.col("action") == "model_saved").select(
        *keys, F.col("ts").alias("at"), F.struct("ts", "seq", "model_file").alias("save"))
    return greatest_until(failed, saves, keys, "at", "save").select(
        "run_id", *keys, "model", "started_at", F.col("save.seq").alias("saved_seq"),
        F.col("save.ts").alias("saved_at"), F.col("save.model_file").alias("saved_file"))
