"""Learner accounts, sign-ups, saved logins and tenant schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import ntz_seconds_between, tenant_schema
from martlet.operators.keyed import upsert
from martlet.operators.timeline import greatest_until

# Shortest password accepted at sign-up, in characters (code points).
MIN_PASSWORD_LENGTH = 6
# A saved login stays valid for this many seconds after it was created.
SESSION_TTL_SECONDS = 86_400
SESSION_JSON_SCHEMA = "username STRING, created_at STRING"


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time, with no time-zone shift.

    Built from ISO text so neither the driver's nor the session's zone applies.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_or_now(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal of ``value``, or else the current time in UTC."""
    return ntz_literal(value or dt.datetime.now(dt.UTC).replace(tzinfo=None))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def form_reason(signups: DataFrame) -> Column:
    """First failing form rule of a submission, NULL when the form is valid.

    Rules in order: a field is missing (NULL or empty; whitespace counts as
    filled), the password is too short, the confirmation differs, the email lacks
    an at sign or a dot.
    """
    missing = (_blank("username") | _blank("email") | _blank("password")
               | _blank("confirm_password"))
    return (F.when(missing, F.lit("missing_field"))
            .when(F.length("password") < MIN_PASSWORD_LENGTH, F.lit("short_password"))
            .when(F.col("password") != F.col("confirm_password"), F.lit("password_mismatch"))
            .when(~F.col("email").contains("@") | ~F.col("email").contains("."),
                  F.lit("invalid_email")))


def validate_signups(signups: DataFrame, learners: DataFrame) -> DataFrame:
    """Each submission with its first failing rule (``reason``), NULL when accepted.

    After the form rules, a username is taken when it equals, exactly, an existing
    learner's username or that of a submission accepted at a lower ``seq``. Among
    valid forms for one username the lowest ``seq`` is therefore the only one that
    can be accepted; it is found with a grouped minimum rather than a per-username
    window, so a username submitted very often does not land in one task.
    Returns ``seq``, ``username``, ``email``, ``reason`` and, for accepted ones,
    the password's hash (no password).
    """
    judged = signups.select("seq", "username", "email", form_reason(signups).alias("form"),
                            password_hash("password").alias("password_hash"))
    first_valid = (judged.where(F.col("form").isNull())
                   .groupBy("username").agg(F.min("seq").alias("first_seq")))
    existing = learners.select("username").withColumn("exists", F.lit(True))
    claims = first_valid.join(existing, "username", "left")
    valid = judged.where(F.col("form").isNull()).join(claims, "username", "left")
    taken = F.coalesce(F.col("exists"), F.lit(False)) | (F.col("seq") != F.col("first_seq"))
    # Rejected forms need no claim, so many that share a username never meet in one task.
    rejected = judged.where(F.col("form").isNotNull())
    return valid.select(
        "seq", "username", "email", F.when(taken, F.lit("username_taken")).alias("reason"),
        F.when(~taken, F.col("password_hash")).alias("password_hash")).unionByName(
        rejected.select("seq", "username", "email", F.col("form").alias("reason"),
                        F.lit(None).cast("string").alias("password_hash")))


def accepted_signups(signups: DataFrame, learners: DataFrame) -> DataFrame:
    """Accepted submissions as new accounts: seq, username, email, tenant schema."""
    return (validate_signups(signups, learners).where(F.col("reason").isNull())
            .select("seq", "username", "email",
                    tenant_schema("username").alias("schema_name")))


def password_hash(password: Column | str) -> Column:
    """One-way hash stored for a password: SHA-256 as lower-case hex."""
    col = F.col(password) if isinstance(password, str) else password
    return F.sha2(col, 256)


def new_accounts(judged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Learner rows for the submissions that ``validate_signups`` accepted.

    They are created at ``as_of``, by default the current time.
    """
    return (judged.where(F.col("reason").isNull())
            .select("username", "password_hash",
                    "email", tenant_schema("username").alias("schema_name"),
                    time_or_now(as_of).alias("created_at")))


def judge_changes(changes: DataFrame) -> DataFrame:
    """Account changes with ``accepted``: whether username, email and password are all filled.

    White space counts as filled. Passwords are replaced by their hashes.
    """
    missing = _blank("username") | _blank("email") | _blank("password")
    return changes.select("seq", "username", "email",
                          password_hash("password").alias("password_hash"),
                          (~missing).alias("accepted"))


def apply_changes(learners: DataFrame, judged: DataFrame, as_of: dt.datetime | None = None
                  ) -> DataFrame:
    """The learners table after all accepted changes, as if applied in ``seq`` order.

    Known learners get the email and password of their last change. Unknown ones are added with
    their tenant schema, created at ``as_of`` (by default the current time).
    """
    return upsert(learners, judged.where("accepted"), ["username"], ["email", "password_hash"],
                  "seq", {"schema_name": tenant_schema("username"),
                          "created_at": time_or_now(as_of)})


def events_without_login(activity: DataFrame, sessions: DataFrame,
                         ttl_seconds: int = SESSION_TTL_SECONDS) -> DataFrame:
    """Events that none of their learner's saved logins covers, each once.

    A login covers ``ttl_seconds`` from its ``created_at`` on. ``logins_kept`` is false where the
    covering login may have been purged since: before the oldest stored login has run out.
    """
    lifetime = F.make_dt_interval(secs=F.lit(ttl_seconds))
    logins = session_fields(sessions).where("username IS NOT NULL").select(
        "username", F.col("created_at").alias("ts"),
        (F.col("created_at") + lifetime).alias("covered_until"))
    oldest = sessions.agg(F.min("created_at").alias("at")).select(
        (F.col("at") + lifetime).alias("kept_from"))
    events = activity.select("seq", "username", "lesson_id", "ts", "action")
    found = greatest_until(events, logins, ["username"], "ts", "covered_until")
    return (found.where(F.col("covered_until").isNull() | (F.col("covered_until") <= F.col("ts")))
            .dropDuplicates(["seq"]).join(F.broadcast(oldest))  # a single row
            .select(*events.columns, F.coalesce(F.col("ts") >= F.col("kept_from"), F.lit(False))
                    .alias("logins_kept")))


def session_fields(sessions: DataFrame) -> DataFrame:
    """Sessions with the JSON ``username`` and ``created_at`` text pulled out."""
    data = F.from_json(F.col("session_data"), SESSION_JSON_SCHEMA)
    return sessions.withColumn("_data", data).withColumn(
        "username", F.col("_data.username")).withColumn(
        "json_created_text", F.col("_data.created_at")).drop("_data")


def _fresh(created_at: Column, as_of: dt.datetime | None, ttl_seconds: int) -> Column:
    # Valid while as_of - created_at < ttl, to the microsecond; sessions dated after
    # as_of are valid.
    return created_at > time_or_now(as_of) - F.make_dt_interval(secs=F.lit(ttl_seconds))


def active_sessions(sessions: DataFrame, learners: DataFrame,
                    as_of: dt.datetime | None = None, ttl_seconds: int = SESSION_TTL_SECONDS
                    ) -> DataFrame:
    """Valid sessions at ``as_of`` (by default the current time) whose learner still exists, with its schema.

    The ``created_at`` column decides expiry; the copy inside the JSON is ignored.
    """
    valid = session_fields(sessions).where(_fresh(F.col("created_at"), as_of, ttl_seconds))
    return (valid.join(learners.select("username", "schema_name"), "username", "inner")
            .select("session_token", "username", "schema_name", "created_at"))


def unexpired_sessions(sessions: DataFrame, as_of: dt.datetime | None = None,
                       ttl_seconds: int = SESSION_TTL_SECONDS) -> DataFrame:
    """The session table without the logins expired at ``as_of``, by default the current time."""
    return sessions.where(_fresh(F.col("created_at"), as_of, ttl_seconds))


def session_time_mismatch(sessions: DataFrame) -> DataFrame:
    """Sessions whose JSON creation time is missing, unreadable, or differs from
    the ``created_at`` column, with the gap in seconds."""
    fields = session_fields(sessions)
    json_ts = F.col("json_created_text").try_cast("timestamp_ntz")
    with_ts = fields.withColumn("json_created_at", json_ts)
    gap = ntz_seconds_between("json_created_at", "created_at")
    return (with_ts.where(F.col("json_created_at").isNull()
                          | (F.col("json_created_at") != F.col("created_at")))
            .select("session_token", "created_at", "json_created_at",
                    gap.cast("double").alias("gap_seconds")))


def tenant_assignment(learners: DataFrame) -> DataFrame:
    """Computed tenant schema name of every learner."""
    return learners.select("username", tenant_schema("username").alias("schema_name"))


def tenant_collisions(learners: DataFrame) -> DataFrame:
    """Computed tenant names shared by two or more distinct usernames."""
    return (tenant_assignment(learners)
            .groupBy("schema_name").agg(F.count_distinct("username").alias("learners"))
            .where(F.col("learners") >= 2))


def tenant_schema_mismatch(learners: DataFrame) -> DataFrame:
    """Learners whose stored schema differs from the computed one."""
    computed = tenant_schema("username")
    return (learners.where(~F.col("schema_name").eqNullSafe(computed))
            .select("username", F.col("schema_name").alias("stored_schema"),
                    computed.alias("computed_schema")))


def orphan_rows(table: DataFrame, learners: DataFrame, owner: Column) -> DataFrame:
    """``table`` with an ``_orphan`` flag: its owner matches no learner exactly."""
    known = learners.select(F.col("username").alias("_owner")).dropDuplicates(["_owner"]) \
                    .withColumn("_known", F.lit(True))
    return (table.withColumn("_owner", owner)
            .join(known, "_owner", "left")
            .withColumn("_orphan", ~F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_owner", "_known"))
