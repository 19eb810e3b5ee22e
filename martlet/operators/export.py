"""Everything the platform stores about each learner, as one document per learner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import decode_string_list
from martlet.operators.accounts import session_fields


def _time_text(name: str) -> Column:
    # Text of a zone-free time has a fraction only where it is not zero.
    return F.col(name).cast("string").alias(name)


def _per_learner(rows: DataFrame, name: str, *columns: str | Column) -> DataFrame:
    """The rows of each learner as one list, in the order of the first columns."""
    return rows.groupBy("username").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))


def learner_documents(learners: DataFrame, progress: DataFrame, edits: DataFrame,
                      sessions: DataFrame) -> DataFrame:
    """One row per learner with their account, progress, saved edits and number of logins.

    Password hashes and session tokens are never read. Rows of unknown learners are left out.
    """
    lessons = _per_learner(
        progress, "progress", "lesson_id", "lesson_progress",
        decode_string_list("completed_steps").alias("completed_steps"),
        decode_string_list("models_executed").alias("models_executed"),
        "queries_run", _time_text("last_updated"), "quiz_score", "quiz_answers")
    texts = _per_learner(edits, "edits", "lesson_id", "model_name", "model_sql",
                         _time_text("last_updated"))
    logins = session_fields(sessions).groupBy("username").agg(
        F.count(F.lit(1)).alias("saved_logins"))

    def or_empty(name: str, rows: DataFrame) -> Column:
        return F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name)

    return (learners.select("username", "email", "schema_name", _time_text("created_at"))
            .join(lessons, "username", "left").join(texts, "username", "left")
            .join(logins, "username", "left")
            .select("username", "email", "schema_name", "created_at",
                    or_empty("progress", lessons), or_empty("edits", texts),
                    F.coalesce("saved_logins", F.lit(0)).cast("bigint").alias("saved_logins")))
