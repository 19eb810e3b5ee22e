"""Jobs over learner accounts, sign-ups, saved logins and saved model edits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlet.functions import account_date_text
from martlet.operators import accounts as A
from martlet.operators.export import learner_documents
from martlet.operators.keyed import count_changes, resolve_overrides
from martlet.operators.quality import key_audit
from martlet.operators.progress import decode_progress, refresh_progress
from martlet.operators.sandbox import build_check, rebuild_plan
from martlet.session import scratch_path
from martlet.sources import read_table

# Reference time of the account and session jobs; None stands for the current time.
AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0)


def _learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learners")


def signup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up submission with its first failing rule, or NULL."""
    return A.validate_signups(read_table(spark, data_dir, "signups"),
                              _learners(spark, data_dir)).select("seq", "username", "reason")


def accepted_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """New accounts from valid submissions; the first valid claim on a name wins."""
    return A.accepted_signups(read_table(spark, data_dir, "signups"),
                              _learners(spark, data_dir))


def account_registration(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF,
                         output: str | None = None) -> DataFrame:
    """Register valid sign-ups: quarantine rejects, append new accounts to learners.

    Writes ``judged`` (every submission with its reason), ``quarantine`` (seq and reason
    of each rejected submission) and ``learners`` (every old row plus the new accounts)
    under ``output``, which must not hold them yet, and returns the new learners table read
    back. No plain password is written anywhere.
    """
    target = output or scratch_path(spark, "registration")
    signups = read_table(spark, data_dir, "signups")
    learners = _learners(spark, data_dir)
    A.validate_signups(signups, learners).write.parquet(f"{target}/judged")
    judged = spark.read.parquet(f"{target}/judged")
    judged.where(F.col("reason").isNotNull()).select("seq", "reason") \
        .write.parquet(f"{target}/quarantine")
    learners.unionByName(A.new_accounts(judged, as_of)) \
        .write.parquet(f"{target}/learners")
    return spark.read.parquet(f"{target}/learners")


def account_updates(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF,
                    output: str | None = None) -> DataFrame:
    """Apply a batch of account changes, one per sign-up row, to the stored accounts.

    Writes ``judged`` (every change, with its password's hash), ``quarantine`` (the seq of each
    rejected change) and the new ``learners`` table under ``output``, which must not hold them
    yet, and returns that table. Applying the batch again changes nothing.
    """
    target = output or scratch_path(spark, "account_updates")
    A.judge_changes(read_table(spark, data_dir, "signups")).write.parquet(f"{target}/judged")
    judged = spark.read.parquet(f"{target}/judged")
    judged.where("NOT accepted").select("seq").write.parquet(f"{target}/quarantine")
    A.apply_changes(_learners(spark, data_dir), judged, as_of).write.parquet(f"{target}/learners")
    return spark.read.parquet(f"{target}/learners")


def activity_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that no saved login of their learner covers."""
    return A.events_without_login(read_table(spark, data_dir, "activity"),
                                  read_table(spark, data_dir, "login_sessions"))


def active_sessions(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF
                    ) -> DataFrame:
    """Sessions valid at ``as_of`` whose learner still exists."""
    return A.active_sessions(read_table(spark, data_dir, "login_sessions"),
                             _learners(spark, data_dir), as_of)


def expired_session_purge(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = AS_OF,
                          output: str | None = None) -> DataFrame:
    """Write the session table without logins expired at ``as_of`` and return it.

    ``output`` must not exist yet; the default is a new folder.
    """
    target = output or scratch_path(spark, "login_sessions")
    A.unexpired_sessions(read_table(spark, data_dir, "login_sessions"), as_of) \
        .write.parquet(target)
    return spark.read.parquet(target)


def session_time_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose JSON creation time disagrees with the created_at column."""
    return A.session_time_mismatch(read_table(spark, data_dir, "login_sessions"))


# Username that each row of the tables below belongs to.
OWNERS = {
    "learner_progress": lambda: F.col("username"),
    "login_sessions": lambda: F.from_json("session_data", A.SESSION_JSON_SCHEMA)["username"],
    "model_edits": lambda: F.col("username"),
}


def account_state_purge(spark: SparkSession, data_dir: str, output: str | None = None
                        ) -> DataFrame:
    """Delete progress, session and model-edit rows of learners that no longer exist.

    Each cleaned table is written anew under ``output``; learners is left unchanged. Every
    table is read once: the write of its kept rows also observes how many rows were
    kept and removed (Spark counts observed metrics from successful task attempts
    only, so a retried task is not counted twice).
    """
    target = output or scratch_path(spark, "purge")
    learners = _learners(spark, data_dir)
    counts = []
    for name, owner in OWNERS.items():
        flagged = A.orphan_rows(read_table(spark, data_dir, name), learners, owner())
        seen = Observation(f"purge_{name}")
        (flagged.observe(seen, F.count_if(~F.col("_orphan")).alias("rows_kept"),
                         F.count_if(F.col("_orphan")).alias("rows_removed"))
         .where(~F.col("_orphan")).drop("_orphan")
         .write.parquet(f"{target}/{name}"))
        metrics = seen.get
        counts.append((name, metrics["rows_kept"], metrics["rows_removed"]))
    return spark.createDataFrame(
        counts, "table_name STRING, rows_kept BIGINT, rows_removed BIGINT")


def tenant_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed tenant schema of every learner."""
    return A.tenant_assignment(_learners(spark, data_dir))


def tenant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant names two or more learners would share."""
    return A.tenant_collisions(_learners(spark, data_dir))


def tenant_schema_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose stored tenant schema differs from the computed one."""
    return A.tenant_schema_mismatch(_learners(spark, data_dir))


def account_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's creation date as display text, or N/A."""
    return _learners(spark, data_dir).select(
        "username", account_date_text("created_at").alias("member_since"))


# Declared primary keys of the state tables.
STATE_KEYS = {
    "learners": ["username"],
    "learner_progress": ["username", "lesson_id"],
    "login_sessions": ["session_token"],
    "model_edits": ["username", "lesson_id", "model_name"],
}


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated primary keys of the four state tables."""
    result = None
    for name, keys in STATE_KEYS.items():
        part = key_audit(name, read_table(spark, data_dir, name), keys)
        result = part if result is None else result.unionByName(part)
    return result


def nightly_state_refresh(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime | None = AS_OF, output: str | None = None
                          ) -> DataFrame:
    """Bring the four state tables up to date in one run and count what changed in each.

    Registers new accounts first, so that these keep their progress, then drops expired logins,
    applies the activity log to the stored progress and deletes what belongs to no learner. The
    new tables, and the quarantine of rejected sign-ups, are written under ``output``, which must
    not hold them yet.
    """
    target = output or scratch_path(spark, "nightly")
    before = {name: read_table(spark, data_dir, name) for name in STATE_KEYS}
    after = dict(before)
    after["learners"] = account_registration(spark, data_dir, as_of, target)
    after["login_sessions"] = A.unexpired_sessions(before["login_sessions"], as_of)
    after["learner_progress"] = refresh_progress(before["learner_progress"],
                                                 read_table(spark, data_dir, "activity"))
    before["learner_progress"] = decode_progress(before["learner_progress"])
    for name, owner in OWNERS.items():
        known = A.orphan_rows(after[name], after["learners"], owner()).where("NOT _orphan")
        known.drop("_orphan").write.parquet(f"{target}/{name}")
        after[name] = spark.read.parquet(f"{target}/{name}")
    changes = [count_changes(before[name], after[name], keys).select(
        F.lit(name).alias("table_name"), "*") for name, keys in STATE_KEYS.items()]
    return reduce(DataFrame.unionByName, changes)


def sandbox_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which models of each sandbox are out of date after edits and must be run again."""
    return rebuild_plan(*(read_table(spark, data_dir, name) for name in (
        "model_edits", "run_logs", "lesson_models")))


def _shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing (lesson_id, model_name) are copies, so a row distinct keeps one.
    return read_table(spark, data_dir, "lesson_models").select(
        "lesson_id", "model_name", "model_sql").distinct()


def sandbox_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model texts each learner's lesson sandbox starts from.

    For each learner and lesson with saved edits: every shipped model of the lesson,
    with the saved text when there is one (even empty), else the shipped text.
    """
    edits = read_table(spark, data_dir, "model_edits").select(
        "username", "lesson_id", "model_name", "model_sql")
    return resolve_overrides(_shipped(spark, data_dir), edits, ["lesson_id", "model_name"],
                             "model_sql", ["username", "lesson_id"])


def sandbox_build_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which models of each restored sandbox can be built, and what stops the others."""
    return build_check(sandbox_restore(spark, data_dir))


def restored_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and lesson: saved edits that would be restored, and the others."""
    shipped = _shipped(spark, data_dir).select("lesson_id", "model_name") \
                                         .withColumn("_shipped", F.lit(True))
    edits = read_table(spark, data_dir, "model_edits")
    marked = edits.join(shipped, ["lesson_id", "model_name"], "left")
    hit = F.coalesce(F.col("_shipped"), F.lit(False))
    return marked.groupBy("username", "lesson_id").agg(
        F.count_if(hit).alias("restored"), F.count_if(~hit).alias("ignored"))


def learner_data_export(spark: SparkSession, data_dir: str, output: str | None = None
                        ) -> DataFrame:
    """Write one JSON document per learner with everything stored about them.

    For data requests and backups. The documents go to ``output``, which must not exist
    yet (default: a new folder under the shared scratch root), one per line, and are returned as read back from there.
    """
    target = output or scratch_path(spark, "learner_export")
    documents = learner_documents(*(read_table(spark, data_dir, name) for name in (
        "learners", "learner_progress", "model_edits", "login_sessions")))
    documents.write.option("ignoreNullFields", "false").json(target)
    return spark.read.schema(documents.schema).option("mode", "FAILFAST").json(target)
