"""Jobs that follow others and failure cascades against plain loops, and a survival curve worked by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from runledger.operators import followers, remaining

UTC = dt.timezone.utc
START, END = dt.datetime(2024, 2, 15, tzinfo=UTC), dt.datetime(2024, 2, 20, tzinfo=UTC)
SOON = dt.timedelta(minutes=10)
SCHEMA = "job_run_id string, job_name string, job_state string, started_on timestamp, completed_on timestamp"


def made_up_runs() -> list[tuple]:
    """Runs made up for the test: load starts clean, clean starts publish, and failures pass on."""
    draw = random.Random(5)
    rows = []

    def run(job, at, state, seconds):
        rows.append((f"r{len(rows):04}", job, state, at, None if seconds is None else at + dt.timedelta(seconds=seconds)))
        return rows[-1][4] or at

    for day in range(5):
        for hour in (1, 9, 17):
            state = draw.choice(["FAILED", "FAILED", "SUCCEEDED"])
            at = START + dt.timedelta(days=day, hours=hour)
            for job in ("load", "clean", "publish", "mail"):
                at = run(job, at, state, draw.choice([0, 60, 600])) + draw.choice([dt.timedelta(0), dt.timedelta(minutes=3), SOON])
    for _ in range(600):  # one job that runs all the time
        run("busy", START + dt.timedelta(seconds=draw.randrange(5 * 86400)), draw.choice(["FAILED", "SUCCEEDED"]), draw.choice([None, 5, -5]))
    run("load", END, "FAILED", 5)  # outside
    rows.append(("none", "load", "FAILED", None, START))
    return rows


def plain_followers(rows):
    used = [r for r in rows if r[3] is not None and START <= r[3] < END]
    met, ends, starts = defaultdict(set), defaultdict(int), defaultdict(int)
    for b in used:
        starts[b[1]] += 1
        ends[b[1]] += b[4] is not None
        for a in used:
            if a[1] != b[1] and a[4] is not None and a[4] <= b[3] <= a[4] + SOON:
                met[a[1], b[1]].add(b[0])
    return used, {
        (a, b): len(m) for (a, b), m in met.items() if len(m) >= 5 and len(m) * 5 * 1440 >= 3 * 10 * ends[a] * starts[b]
    }


def test_followers_and_cascades_equal_plain_loops(spark):
    rows = made_up_runs()
    used, pairs = plain_followers(rows)
    runs = spark.createDataFrame(rows, SCHEMA)
    found = followers.job_followers(runs, START, END)
    assert {(r.job_name, r.follower): r.follows for r in found.collect()} == pairs
    assert ("load", "clean") in pairs and not any(a == "busy" for a, _ in pairs)

    failed = [r for r in used if r[2] == "FAILED"]
    cause = {}
    for r in failed:
        able = [p for p in failed if (p[1], r[1]) in pairs and p[3] < r[3] and p[4] is not None and p[4] <= r[3] <= p[4] + SOON]
        if able:
            cause[r[0]] = max(able, key=lambda p: (p[4], p[0]))[0]
    job = {r[0]: r[1] for r in rows}
    expected = set()
    for run in cause:
        root, depth = run, 0
        while root in cause:
            root, depth = cause[root], depth + 1
        expected.add((run, job[run], cause[run], root, job[root], depth))
    assert max(e[5] for e in expected) == 3
    assert {tuple(r) for r in followers.failure_cascades(runs, START, END).collect()} == expected


def test_small_blocks_give_the_same_and_drop_chance_meetings(spark, monkeypatch):
    rows = made_up_runs()
    runs = spark.createDataFrame(rows, SCHEMA)
    result = lambda: [{tuple(r) for r in f(runs, START, END).collect()} for f in (followers.job_followers, followers.failure_cascades)]
    whole, counted = result(), []
    count = followers._count_follows
    monkeypatch.setattr(followers, "_count_follows", lambda *a: counted.append(count(*a)) or counted[-1])
    for name, rows_each in (("_BLOCK", 50), ("_TOGETHER", 7)):
        monkeypatch.setattr(followers, name, rows_each)
    assert result() == whole
    assert all(r.follows >= 5 for r in counted[0].collect())
    monkeypatch.setattr(followers, "_WHOLE", 4)
    assert result() == whole


def test_time_left_of_a_curve_worked_by_hand(spark):
    at = START + dt.timedelta(hours=1)
    ago = lambda seconds: at - dt.timedelta(seconds=seconds)
    ended = [("j", "SUCCEEDED", ago(1000), ago(1000 - s)) for s in (10, 20, 20, 40)]
    running = [("j", "RUNNING", ago(15), None), ("j", "SUCCEEDED", ago(30), at + SOON), ("new", "RUNNING", ago(7), None)]
    left_out = [("j", "FAILED", ago(5), None), ("j", "RUNNING", at + SOON, None), ("j", "SUCCEEDED", ago(5), ago(6)), ("j", "RUNNING", None, None)]
    rows = [(str(i), *r) for i, r in enumerate(ended + running + left_out)]
    found = remaining.run_time_left(spark.createDataFrame(rows, SCHEMA), at)
    # Longer than 10 s: 5/6; than 20 s: half of that; than 40 s: none.
    assert {r.job_run_id: (r.elapsed_seconds, round(r.share_longer, 9), r.seconds_left) for r in found.collect()} == {
        "4": (15.0, round(5 / 6, 9), 5.0),
        "5": (30.0, round(5 / 12, 9), 10.0),
        "6": (7.0, 1.0, None),
    }
