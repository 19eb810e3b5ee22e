"""Jobs over learner activity and stored progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import (
    decode_string_list, ntz_seconds_between, display_label, lesson_display_name,
)
from martlet.operators import progress as P
from martlet.operators import engagement as E
from martlet.operators import forecast
from martlet.operators.bursts import activity_bursts, time_on_lessons
from martlet.operators.keyed import lookup, rows_of_owners
from martlet.operators.retention import weekly_retention
from martlet.operators.accounts import ntz_literal
from martlet.session import scratch_path
from martlet.sources import read_table
from martlet.sources.catalog import repoint_table

# Schema that holds the refreshed progress table.
PROGRESS_SCHEMA = "learner_state"


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learner_progress")


def progress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped points and last counted event time per learner and lesson."""
    return P.progress_score(_activity(spark, data_dir))


def completed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps per learner and lesson in first-recorded order."""
    return P.completed_steps(_activity(spark, data_dir))


def models_executed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct models run per learner and lesson in first-run order."""
    return P.models_executed(_activity(spark, data_dir))


def queries_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful queries per learner and lesson."""
    return P.queries_run(_activity(spark, data_dir))


def progress_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress rows from the activity log alone."""
    return P.progress_from_activity(_activity(spark, data_dir))


def decode_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored progress with typed list columns."""
    return P.decode_progress(_stored(spark, data_dir))


def progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per stored progress row."""
    return _stored(spark, data_dir).select(
        "username", "lesson_id", F.col("lesson_progress").alias("percent"),
        F.size(decode_string_list("completed_steps")).alias("steps"),
        F.size(decode_string_list("models_executed")).alias("models"),
        F.col("queries_run").alias("queries"))


def learner_progress_refresh(spark: SparkSession, data_dir: str,
                             schema: str = PROGRESS_SCHEMA) -> DataFrame:
    """Fold the whole activity log into stored progress and write the new table.

    It replaces the table ``learner_progress`` of ``schema``, if there is one, and is returned
    as read back from there. Rerunning over the same inputs gives the same table.
    """
    return repoint_table(P.refresh_progress(_stored(spark, data_dir), _activity(spark, data_dir)),
                         schema, "learner_progress")


def progress_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress rows the refresh inserts or changes, with values before and after."""
    return P.progress_changes(_stored(spark, data_dir), _activity(spark, data_dir))


def progress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of each learner and lesson at the end of every active day."""
    return P.progress_history(_stored(spark, data_dir), _activity(spark, data_dir))


def learner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new learners who are still active in later weeks."""
    return weekly_retention(_activity(spark, data_dir))


def progress_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored progress for every pair in activity, with defaults where none is stored."""
    stored = P.decode_progress(_stored(spark, data_dir)).select(
        "username", "lesson_id", "lesson_progress", "completed_steps", "models_executed",
        "queries_run", "last_updated")
    defaults = {"lesson_progress": F.lit(0), "completed_steps": P.empty_list(),
                "models_executed": P.empty_list(), "queries_run": F.lit(0)}
    return lookup(_activity(spark, data_dir), stored, P.KEYS, defaults)


def lessons_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed lesson for every learner with stored progress or 0.

    The output is learners x lessons by definition.
    """
    lessons = read_table(spark, data_dir, "lessons").select(
        "lesson_id", lesson_display_name("title").alias("name"))
    learners = read_table(spark, data_dir, "learners").select("username")
    stored = _stored(spark, data_dir).select("username", "lesson_id", "lesson_progress")
    grid = learners.join(lessons, how="cross")
    return (grid.join(stored, ["username", "lesson_id"], "left")
            .select("username", "lesson_id", "name",
                    F.coalesce("lesson_progress", F.lit(0)).alias("lesson_progress")))


def has_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each learner has any lesson with progress above zero."""
    started = (_stored(spark, data_dir).where(F.col("lesson_progress") > 0)
               .select("username").distinct().withColumn("_any", F.lit(True)))
    return (read_table(spark, data_dir, "learners").select("username")
            .join(started, "username", "left")
            .select("username", F.coalesce("_any", F.lit(False)).alias("has_progress")))


QUIZ_ANSWERS_SCHEMA = "MAP<STRING, STRUCT<correct: BOOLEAN>>"


def quiz_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points available, stored score and correct answers per stored progress row."""
    points = read_table(spark, data_dir, "lessons").select(
        "lesson_id",
        F.aggregate(F.coalesce(F.col("quiz.points"), F.array().cast("array<int>")),
                    F.lit(0).cast("bigint"),
                    lambda acc, p: acc + F.coalesce(p, F.lit(0)).cast("bigint"))
        .alias("points_available"))
    answers = F.from_json(F.col("quiz_answers"), QUIZ_ANSWERS_SCHEMA)
    correct = F.size(F.filter(F.map_values(answers),
                              lambda a: F.coalesce(a["correct"], F.lit(False))))
    return (_stored(spark, data_dir).join(points, "lesson_id", "left")
            .select("username", "lesson_id",
                    F.coalesce("points_available", F.lit(0).cast("bigint"))
                    .alias("points_available"),
                    F.coalesce("quiz_score", F.lit(0)).alias("quiz_score"),
                    F.when(answers.isNull(), F.lit(0)).otherwise(correct).cast("int")
                    .alias("questions_correct")))


def lesson_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed lesson: learners started, learners completed, mean stored progress.

    Progress keys are unique per learner and lesson, so counting rows counts
    learners.
    """
    done = F.array_contains(decode_string_list("completed_steps"), "lesson_completed")
    per_lesson = (_stored(spark, data_dir).groupBy("lesson_id")
                  .agg(F.count(F.lit(1)).alias("learners_started"),
                       F.count_if(done).alias("learners_completed"),
                       F.avg("lesson_progress").alias("avg_progress")))
    return (read_table(spark, data_dir, "lessons").select("lesson_id")
            .join(per_lesson, "lesson_id", "left")
            .select("lesson_id",
                    F.coalesce("learners_started", F.lit(0).cast("bigint"))
                    .alias("learners_started"),
                    F.coalesce("learners_completed", F.lit(0).cast("bigint"))
                    .alias("learners_completed"),
                    "avg_progress"))


def progress_by_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each existing learner's stored progress as one map keyed by lesson."""
    learners = read_table(spark, data_dir, "learners").select("username")
    rows = rows_of_owners(_stored(spark, data_dir), learners)
    return rows.groupBy("username").agg(F.map_from_entries(
        F.collect_list(F.struct("lesson_id", "lesson_progress"))).alias("progress"))


def step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored completed step with its display label."""
    steps = _stored(spark, data_dir).select(
        "username", "lesson_id",
        F.posexplode(decode_string_list("completed_steps")).alias("pos", "step"))
    return steps.select("username", "lesson_id", (F.col("pos") + 1).alias("position"),
                        "step", display_label("step").alias("label"))


def learner_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each learner's activity separated by idle gaps over 30 minutes."""
    return activity_bursts(_activity(spark, data_dir))


def learner_time_on_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active minutes of each learner in each lesson, without idle gaps over 30 minutes."""
    return time_on_lessons(_activity(spark, data_dir))


def lesson_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learners active per lesson and day, for the engagement dashboard.

    The dashboard accepts an estimate within 5%, but Spark's HyperLogLog++ sketch
    can miss that bound on small groups (two names sharing a register), so the
    count is exact. Spark plans it as a two-phase aggregation: distinct
    (lesson, day, learner) triples are reduced map-side, shuffled, then counted, so
    no group of events is ever gathered in one place.
    """
    return (_activity(spark, data_dir)
            .groupBy("lesson_id", F.to_date("ts").alias("day"))
            .agg(F.count_distinct("username").cast("double").alias("learners")))


def weekly_active_learners(spark: SparkSession, data_dir: str, store: str | None = None
                           ) -> DataFrame:
    """Distinct active learners per week and month, from daily summaries in ``store``.

    Adds the days of the activity log to ``store`` (by default a new folder). Later days can be
    added there with ``add_daily_learners`` without reading this log again.
    """
    target = store or scratch_path(spark, "daily_learners")
    E.add_daily_learners(_activity(spark, data_dir), target)
    return E.learners_by_period(spark, target)


def lesson_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners that each pair of lessons shares, and learners active in either."""
    return E.lesson_overlap(_activity(spark, data_dir))


def learner_lesson_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and percentile of each learner among all learners of a lesson."""
    return E.ranks_within(_stored(spark, data_dir).select(
        "username", "lesson_id", "lesson_progress"), "lesson_id", "lesson_progress")


# The month that the completion forecast is for.
FORECAST_FROM, FORECAST_UNTIL = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)


def completion_forecast(spark: SparkSession, data_dir: str, at: dt.datetime = FORECAST_FROM,
                        until: dt.datetime = FORECAST_UNTIL) -> DataFrame:
    """Chance of each started lesson to be completed in the coming month."""
    return forecast.completion_forecast(_activity(spark, data_dir), at, until)


def lesson_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lesson and counted action: distinct learners who reached that step.

    Lists every counted action for every lesson seen in activity, in lesson order
    (``step_order`` 1 to 5), with 0 learners where nobody got that far, and the
    share of the lesson's active learners, so a drop between steps shows where
    learners stop. Distinct learners are counted with a two-phase aggregation.
    """
    activity = _activity(spark, data_dir)
    reached = (activity.where(F.col("action").isin(list(P.ACTION_POINTS)))
               .groupBy("lesson_id", "action")
               .agg(F.count_distinct("username").alias("learners")))
    active = activity.groupBy("lesson_id").agg(
        F.count_distinct("username").alias("active_learners"))
    steps = spark.createDataFrame(
        [(a, i) for i, a in enumerate(P.ACTION_POINTS, start=1)],
        "action STRING, step_order INT")
    grid = active.join(F.broadcast(steps), how="cross")
    return (grid.join(reached, ["lesson_id", "action"], "left")
            .select("lesson_id", "step_order", "action",
                    F.coalesce("learners", F.lit(0)).cast("bigint").alias("learners"),
                    (F.coalesce("learners", F.lit(0)) / F.col("active_learners"))
                    .alias("share")))


# Reference time and idle limit of the stalled-lesson report.
STALLED_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0)
STALLED_AFTER_DAYS = 14


def stalled_lessons(spark: SparkSession, data_dir: str, as_of: dt.datetime = STALLED_AS_OF,
                    idle_days: int = STALLED_AFTER_DAYS) -> DataFrame:
    """Unfinished lessons a learner has not touched for ``idle_days`` before ``as_of``.

    Uses the refreshed progress (stored rows with the activity log applied): rows
    below 100% whose steps lack ``lesson_completed`` and whose last update is more
    than ``idle_days`` days before ``as_of``, with the idle time in days, for
    re-engagement messages.
    """
    progress = P.refresh_progress(_stored(spark, data_dir), _activity(spark, data_dir))
    idle = ntz_seconds_between("last_updated", "as_of_ts") / F.lit(86_400.0)
    return (progress.withColumn("as_of_ts", ntz_literal(as_of))
            .where((F.col("lesson_progress") < 100)
                   & ~F.array_contains("completed_steps", "lesson_completed")
                   & (F.col("last_updated")
                      < ntz_literal(as_of - dt.timedelta(days=idle_days))))
            .select("username", "lesson_id", "lesson_progress", "last_updated",
                    idle.alias("idle_days")))
