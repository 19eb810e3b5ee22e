"""Property tests: set-based operators equal applying changes one at a time."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlet.operators import keyed as K
from martlet.operators import progress as P
from martlet.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 1)
ACTIONS = list(P.ACTION_POINTS) + ["page_viewed", "logout"]
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

event = st.tuples(
    st.sampled_from(["ann", "Ann", "bo"]),
    st.sampled_from(["l1", "l2"]),
    st.sampled_from(ACTIONS),
    st.one_of(st.none(), st.sampled_from(["a.sql", "b.sql"])),
    st.one_of(st.none(), st.lists(st.sampled_from(["m1", "m2", "m3"]), max_size=4)),
    st.integers(min_value=0, max_value=500),  # minutes after T0; not in seq order
)
stored_row = st.tuples(
    st.sampled_from(["ann", "bo", "cy"]), st.sampled_from(["l1", "l2"]),
    st.integers(min_value=0, max_value=100),
    st.one_of(st.none(), st.lists(st.sampled_from(["query_executed", "x", "x"]), max_size=3)),
    st.integers(min_value=0, max_value=5))


def sequential_fold(stored, events):
    """Apply deduplicated events in seq order to stored rows, one at a time.

    Returns progress, steps, models and queries per pair; times are checked apart.
    """
    state = {}
    for u, l, prog, steps, queries in stored:
        state[(u, l)] = [prog, list(steps or []), [], queries]
    for seq, (u, l, action, file, models, minutes) in sorted(events.items()):
        if action not in P.ACTION_POINTS:
            continue
        row = state.setdefault((u, l), [0, [], [], 0])
        row[0] = min(100, row[0] + P.ACTION_POINTS[action])
        step = (None if file is None else "model_saved_" + file) \
            if action == "model_saved" else action
        if step is not None and step not in row[1]:
            row[1].append(step)
        if action == "models_executed":
            for m in models or []:
                if m not in row[2]:
                    row[2].append(m)
        if action == "query_executed":
            row[3] += 1
    return state


@SETTINGS
@given(events=st.lists(event, max_size=25), replays=st.lists(st.integers(0, 24), max_size=5),
       stored=st.lists(stored_row, max_size=4, unique_by=lambda r: (r[0], r[1])))
def test_refresh_equals_sequential_fold(spark, events, replays, stored):
    by_seq = {seq: e for seq, e in enumerate(events, start=1)}
    rows = [(u, l, seq, T0 + dt.timedelta(minutes=mins), a, f, m)
            for seq, (u, l, a, f, m, mins) in by_seq.items()]
    rows += [rows[i] for i in replays if i < len(rows)]
    activity = spark.createDataFrame(rows, TABLE_SCHEMAS["activity"]).repartition(3)
    stored_df = spark.createDataFrame(
        [(u, l, p, None if s is None else json.dumps(s), "[]", q, T0, None, None)
         for u, l, p, s, q in stored], TABLE_SCHEMAS["learner_progress"])
    got = {(r.username, r.lesson_id): r for r in P.refresh_progress(stored_df, activity).collect()}
    want = sequential_fold(stored, by_seq)
    assert set(got) == set(want)
    touched = {(e[0], e[1]) for e in by_seq.values() if e[2] in P.ACTION_POINTS}
    for key, (prog, steps, models, queries) in want.items():
        r = got[key]
        assert (r.lesson_progress, r.completed_steps, r.models_executed, r.queries_run) == \
            (prog, steps, models, queries)
        if key in touched:
            latest = max(T0 + dt.timedelta(minutes=e[5]) for e in by_seq.values()
                         if (e[0], e[1]) == key and e[2] in P.ACTION_POINTS)
            assert r.last_updated == latest
        else:
            assert r.last_updated == T0


change = st.tuples(st.sampled_from(["a", "b", "c"]),
                   st.one_of(st.none(), st.sampled_from(["p1", "p2"])),
                   st.sampled_from(["e1", "e2", "e3"]))


@SETTINGS
@given(existing=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["p0"]),
                                   st.sampled_from(["e0"])), max_size=2, unique_by=lambda r: r[0]),
       changes=st.lists(change, max_size=8))
def test_upsert_equals_changes_one_at_a_time(spark, existing, changes):
    schema = "k STRING, updated STRING, kept STRING"
    target = spark.createDataFrame(existing, schema)
    changes_df = spark.createDataFrame(
        [(k, u, e, i) for i, (k, u, e) in enumerate(changes)], schema + ", n INT")
    got = {r.k: (r.updated, r.kept) for r in
           K.upsert(target, changes_df, ["k"], ["updated"], "n").collect()}
    want = {k: (u, e) for k, u, e in existing}
    for k, u, e in changes:
        want[k] = (u, want[k][1]) if k in want else (u, e)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from martlet.plans import progress_jobs
    from tests.compare import _norm, _sort_key

    jobs = [progress_jobs.learner_progress_refresh, progress_jobs.learner_activity_sessions,
            progress_jobs.models_executed]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([sorted((_norm(tuple(r)) for r in job(spark, odd_dir).collect()),
                                   key=_sort_key) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_results_do_not_depend_on_session_time_zone(spark, odd_dir):
    from martlet.plans import account_jobs, progress_jobs
    from tests.compare import _norm, _sort_key

    jobs = [progress_jobs.learner_activity_sessions, progress_jobs.lesson_reach_approx,
            account_jobs.active_sessions, account_jobs.session_time_mismatch,
            account_jobs.account_dates, progress_jobs.stalled_lessons]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted((_norm(tuple(r)) for r in job(spark, odd_dir).collect()),
                                   key=_sort_key) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
