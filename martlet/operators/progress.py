"""Learner progress from the activity log.

Each counted event earns points and records a step; running models also records the
models it ran. Progress of one learner in one lesson is the stored row (if any) with
the events applied in ``seq`` order:

* ``lesson_progress = min(100, progress + points)`` per event. Points are never
  negative, so this equals ``min(100, progress + total points)``.
* A step (or model) is appended only when it is not yet in the list.
* ``queries_run`` grows by one per successful query; ``last_updated`` is the latest
  ``ts`` of the counted events.

All of this is order-independent once each step and model is reduced to the first
``seq`` (and list position) at which it appears, so the job never gathers a learner's
events into one place. It aggregates in two steps: per learner, lesson and item
(with map-side partial aggregation, which collapses even the busiest learner to a
handful of rows per partition), then per learner and lesson over those few items.
The streaming job keeps the per-item aggregates as state and reuses the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import decode_string_list

KEYS = ["username", "lesson_id"]

# Counted actions and the points each earns, in the order a lesson usually goes.
ACTION_POINTS = {
    "sandbox_initialized": 20,
    "model_saved": 5,
    "models_executed": 30,
    "query_executed": 10,
    "lesson_completed": 35,
}
# Most points a learner can hold in one lesson.
PROGRESS_CAP = 100
# Step recorded by a saved model is this prefix followed by the saved file name.
MODEL_SAVED_PREFIX = "model_saved_"

STRING_LIST = T.ArrayType(T.StringType())
ITEM_COLUMNS = ["username", "lesson_id", "kind", "item", "first_seq", "first_pos",
                "events", "points", "last_ts"]


def distinct_events(activity: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event: rows that share a ``seq`` are copies of one event.

    Copies are identical rows, so an exact row-level distinct over the needed
    columns removes them. All columns are grouping keys, which lets Spark use a hash
    aggregate (no sort) and push filters on any column below the shuffle into the
    Parquet scan. The shuffle hashes whole rows, so it spreads evenly however much of
    the log one learner owns.
    """
    return (activity.select(*columns) if columns else activity).distinct()


def points_of(action: Column) -> Column:
    """Points an action earns; NULL for actions that are not counted."""
    expr = None
    for name, points in ACTION_POINTS.items():
        expr = (F.when(action == name, F.lit(points)) if expr is None
                else expr.when(action == name, F.lit(points)))
    return expr


def step_of(action: Column, model_file: Column) -> Column:
    """Step a counted event records.

    A saved model records the prefix and the file name; a save without a file name
    records no step (it still earns its points).
    """
    return F.when(action == "model_saved", F.concat(F.lit(MODEL_SAVED_PREFIX), model_file)
                  ).otherwise(action)


def counted_events(events: DataFrame) -> DataFrame:
    """Events of the counted actions, with ``points`` and ``step`` added."""
    action = F.col("action")
    return (events.where(action.isin(list(ACTION_POINTS)))
            .withColumn("points", points_of(action))
            .withColumn("step", step_of(action, F.col("model_file"))))


def event_items(events: DataFrame, kinds: tuple[str, ...] = ("step", "model")) -> DataFrame:
    """Explode each counted event into the items it contributes.

    Every counted event gives one ``step`` item carrying its points and time; a
    models run also gives one ``model`` item per listed model with its list position.
    Copies of an event give copies of its items, which only event counts and points can
    tell apart; the function is stateless, so it serves batch and streaming inputs alike. ``kinds``
    limits the output to step items or model items when only one list is wanted.
    """
    scored = counted_events(events)
    step_item = F.struct(
        F.lit("step").alias("kind"), F.col("step").alias("item"),
        F.lit(0).alias("pos"), F.col("points").alias("points"), F.col("ts").alias("ts"))
    models = F.when(F.col("action") == "models_executed",
                    F.coalesce(F.col("models"), F.array().cast(STRING_LIST))
                    ).otherwise(F.array().cast(STRING_LIST))
    model_items = F.transform(
        F.filter(F.transform(models, lambda m, i: F.struct(m.alias("m"), i.alias("i"))),
                 lambda x: x["m"].isNotNull()),
        lambda x: F.struct(
            F.lit("model").alias("kind"), x["m"].alias("item"), x["i"].alias("pos"),
            F.lit(0).alias("points"), F.lit(None).cast("timestamp_ntz").alias("ts")))
    parts = ([F.array(step_item)] if "step" in kinds else []) + \
            ([model_items] if "model" in kinds else [])
    return (scored
            .select("username", "lesson_id", "seq", F.explode(F.concat(*parts)).alias("it"))
            .select("username", "lesson_id", "seq", "it.*"))


# First occurrence of an item is ordered by (seq, list position). Both are packed
# into one exact decimal, seq * 2^31 + position, so the minimum has a fixed-width
# buffer and the aggregation runs as a hash aggregate with map-side combining.
_POSITION_RANGE = 2 ** 31


def _first_key(seq: Column, pos: Column) -> Column:
    return (seq.cast("decimal(20,0)") * F.lit(_POSITION_RANGE).cast("decimal(10,0)")
            + pos.cast("decimal(10,0)"))


def aggregate_items(items: DataFrame) -> DataFrame:
    """Per learner, lesson and item: first occurrence, event count, points, last time.

    Works on a batch DataFrame or a streaming one (as a stateful aggregation).
    """
    return (items.groupBy("username", "lesson_id", "kind", "item")
            .agg(F.min(_first_key(F.col("seq"), F.col("pos"))).alias("first"),
                 F.count(F.lit(1)).alias("events"),
                 F.sum("points").alias("points"),
                 F.max("ts").alias("last_ts"))
            .select("username", "lesson_id", "kind", "item",
                    F.floor(F.col("first") / F.lit(_POSITION_RANGE)).cast("bigint")
                    .alias("first_seq"),
                    F.pmod(F.col("first"), F.lit(_POSITION_RANGE)).cast("int")
                    .alias("first_pos"),
                    "events", "points", "last_ts"))


def activity_items(activity: DataFrame) -> DataFrame:
    """Per-item aggregates of the whole activity log (batch).

    Copies of an event change neither when an item first appears nor the latest time, so
    items are aggregated straight from the log. Only points and event counts need each
    event once; they come from a distinct over four narrow columns, as rows of kind
    ``count``.
    """
    items = aggregate_items(event_items(activity)) \
        .withColumns({"events": F.lit(None).cast("bigint"), "points": F.lit(None).cast("bigint")})
    once = distinct_events(activity, ["seq", "username", "lesson_id", "action"]) \
        .where(F.col("action").isin(list(ACTION_POINTS)))
    counts = (once.groupBy(*KEYS, "action")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum(points_of(F.col("action"))).alias("points"))
              .select(*KEYS, F.lit("count").alias("kind"), F.col("action").alias("item"),
                      F.lit(None).cast("bigint").alias("first_seq"),
                      F.lit(None).cast("int").alias("first_pos"), "events", "points",
                      F.lit(None).cast("timestamp_ntz").alias("last_ts")))
    return items.unionByName(counts)


def _ordered_items(kind: str) -> Column:
    entry = F.when((F.col("kind") == kind) & F.col("item").isNotNull(),
                   F.struct("first_seq", "first_pos", "item"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["item"])


def rollup_items(items: DataFrame) -> DataFrame:
    """Per learner and lesson totals from per-item aggregates.

    Columns: ``points``, ``queries``, ``last_ts``, ``steps`` and ``models`` (distinct,
    in order of first appearance), and ``ran_models`` (whether any models run was
    recorded). A group holds at most one row per distinct step or model, so the
    ordered lists are built from a small, bounded set.
    """
    is_step = F.col("kind") == "step"
    return (items.groupBy(*KEYS)
            .agg(F.sum("points").alias("points"),
                 F.sum(F.when((F.col("kind") != "model") & (F.col("item") == "query_executed"),
                              F.col("events"))).alias("queries"),
                 F.max("last_ts").alias("last_ts"),
                 _ordered_items("step").alias("steps"),
                 _ordered_items("model").alias("models"),
                 F.max(is_step & (F.col("item") == "models_executed")).alias("ran_models")))


def activity_rollup(activity: DataFrame) -> DataFrame:
    """Per learner and lesson totals straight from the activity log."""
    return rollup_items(activity_items(activity))


def progress_score(activity: DataFrame) -> DataFrame:
    """Capped points per learner and lesson, with the time of the last counted event.

    Needs no lists, so it is one aggregation over the distinct counted events.
    """
    events = distinct_events(activity, ["seq", "username", "lesson_id", "ts", "action"]) \
        .where(F.col("action").isin(list(ACTION_POINTS)))
    return (events.groupBy(*KEYS)
            .agg(F.least(F.lit(PROGRESS_CAP), F.sum(points_of(F.col("action")))).cast("int").alias("score"),
                 F.max("ts").alias("last_ts")))


def completed_steps(activity: DataFrame) -> DataFrame:
    """Distinct steps per learner and lesson, in the order first recorded.

    Copies of an event cannot change when a step first appears, so they stay.
    """
    items = aggregate_items(event_items(
        activity.withColumn("models", F.lit(None).cast(STRING_LIST)), ("step",)))
    return rollup_items(items).select(*KEYS, "steps")


def models_executed(activity: DataFrame) -> DataFrame:
    """Distinct models run per learner and lesson, in the order first run.

    Only pairs with at least one models run appear, even when every list was empty.
    Copies of an event cannot change when a model first appears, so they stay.
    """
    runs = activity.where(F.col("action") == "models_executed")
    items = aggregate_items(event_items(runs))
    return rollup_items(items).select(*KEYS, "models")


def queries_run(activity: DataFrame) -> DataFrame:
    """Number of distinct successful-query events per learner and lesson."""
    events = distinct_events(activity, ["seq", "username", "lesson_id", "action"]) \
        .where(F.col("action") == "query_executed")
    return events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("queries"))


def decode_progress(progress: DataFrame) -> DataFrame:
    """Stored progress with its JSON list columns decoded into string arrays."""
    return progress.withColumn("completed_steps", decode_string_list("completed_steps")) \
                   .withColumn("models_executed", decode_string_list("models_executed"))


PROGRESS_COLUMNS = ["username", "lesson_id", "lesson_progress", "completed_steps",
                    "models_executed", "queries_run", "last_updated", "quiz_score",
                    "quiz_answers"]


def empty_list() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast(STRING_LIST)


def _append_new(base: Column, new: Column) -> Column:
    """``base`` followed by the items of ``new`` that ``base`` lacks, in order."""
    return F.concat(base, F.array_except(F.coalesce(new, empty_list()), base))


def fold_progress(stored: DataFrame, rollup: DataFrame) -> DataFrame:
    """Apply per-pair activity totals to stored progress rows.

    ``stored`` has the stored table's columns with the lists already decoded;
    ``rollup`` comes from ``rollup_items``. The result has one row per pair in
    either input, the stored columns, and ``found`` / ``touched`` flags with the
    stored values as ``old_*`` columns for change detection.
    """
    s = stored.select(*[F.col(c).alias(f"old_{c}") if c not in KEYS else F.col(c)
                        for c in PROGRESS_COLUMNS], F.lit(True).alias("found"))
    r = rollup.withColumn("touched", F.lit(True))
    joined = s.join(r, KEYS, "full_outer")
    found = F.coalesce(F.col("found"), F.lit(False))
    touched = F.coalesce(F.col("touched"), F.lit(False))
    base_progress = F.coalesce(F.col("old_lesson_progress"), F.lit(0))
    base_steps = F.coalesce(F.col("old_completed_steps"), empty_list())
    base_models = F.coalesce(F.col("old_models_executed"), empty_list())
    progress = F.when(touched, F.least(F.lit(PROGRESS_CAP),
                                       base_progress + F.coalesce(F.col("points"), F.lit(0)))
                      ).otherwise(F.col("old_lesson_progress"))
    return joined.select(
        *KEYS,
        progress.cast("int").alias("lesson_progress"),
        F.when(touched, _append_new(base_steps, F.col("steps")))
         .otherwise(F.col("old_completed_steps")).alias("completed_steps"),
        F.when(touched, _append_new(base_models, F.col("models")))
         .otherwise(F.col("old_models_executed")).alias("models_executed"),
        (F.coalesce(F.col("old_queries_run"), F.lit(0))
         + F.coalesce(F.col("queries"), F.lit(0))).cast("int").alias("queries_run"),
        F.coalesce(F.col("last_ts"), F.col("old_last_updated")).alias("last_updated"),
        F.col("old_quiz_score").alias("quiz_score"),
        F.col("old_quiz_answers").alias("quiz_answers"),
        found.alias("found"), touched.alias("touched"),
        *[F.col(f"old_{c}") for c in PROGRESS_COLUMNS if c not in KEYS])


def refresh_progress(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """New learner progress: stored progress with the whole activity log applied."""
    folded = fold_progress(decode_progress(stored), activity_rollup(activity))
    return folded.select(*PROGRESS_COLUMNS)


def progress_from_activity(activity: DataFrame) -> DataFrame:
    """Progress built from the activity log alone, as if every lesson started at zero."""
    r = activity_rollup(activity)
    return r.select(
        *KEYS,
        F.least(F.lit(PROGRESS_CAP), F.col("points")).cast("int").alias("lesson_progress"),
        F.col("steps").alias("completed_steps"),
        F.col("models").alias("models_executed"),
        F.coalesce(F.col("queries"), F.lit(0)).cast("int").alias("queries_run"),
        F.col("last_ts").alias("last_updated"))


def progress_changes(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """Pairs the activity refresh inserts or changes, with progress before and after."""
    folded = fold_progress(decode_progress(stored), activity_rollup(activity))
    changed = (~F.col("found")
               | ~F.col("lesson_progress").eqNullSafe(F.col("old_lesson_progress"))
               | ~F.col("completed_steps").eqNullSafe(F.col("old_completed_steps"))
               | ~F.col("models_executed").eqNullSafe(F.col("old_models_executed"))
               | ~F.col("queries_run").eqNullSafe(F.col("old_queries_run"))
               | ~F.col("last_updated").eqNullSafe(F.col("old_last_updated")))
    return (folded.where(F.col("touched") & changed)
            .select(*KEYS,
                    F.when(F.col("found"), F.lit("updated")).otherwise(F.lit("inserted"))
                    .alias("change"),
                    F.col("old_lesson_progress").alias("old_progress"),
                    F.col("lesson_progress").alias("new_progress")))


def progress_history(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """Progress per learner and lesson at the end of each day with a counted event.

    Returns the keys, ``day``, the day's uncapped ``points`` and ``progress``. An event belongs
    to the date of its own time, however late it was recorded. Events are summed per day
    first, so the running total sees one row per pair and day.
    """
    events = distinct_events(
        activity.select("seq", *KEYS, F.to_date("ts").alias("day"), "action")
    ).where(F.col("action").isin(list(ACTION_POINTS)))
    days = events.groupBy(*KEYS, "day").agg(
        F.sum(points_of(F.col("action"))).cast("bigint").alias("points"))
    so_far = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    base = F.coalesce("lesson_progress", F.lit(0))
    return (days.withColumn("_total", F.sum("points").over(so_far))
            .join(stored.select(*KEYS, "lesson_progress"), KEYS, "left")
            .select(*KEYS, "day", "points",
                    F.least(F.lit(PROGRESS_CAP), base + F.col("_total")).cast("int")
                    .alias("progress")))
