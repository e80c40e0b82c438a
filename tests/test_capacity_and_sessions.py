"""Run trends, hourly usage, visits and auction bids against plain Python versions."""

import random
from collections import Counter, defaultdict
from statistics import median
from tidepool.operators.capacity import HOUR_MS, hourly_usage, run_trend
from tidepool.operators.sessions import GAP_MS, visitor_sessions
from tidepool.plans.streams import auction_topic_flatten_job



def test_run_trend(spark):
    draw = random.Random(1)
    runs = [(f"a{i:03}", draw.choice(["x", "X", "x "]), f"2026-03-0{draw.randint(1, 5)}", draw.choice([0, 5, 9, 40])) for i in range(80)]
    found = run_trend(spark.createDataFrame(runs, "app_id string, app_name string, app_start_time string, app_duration int")).collect()
    assert len(found) == len(runs)
    for row in found:
        earlier = [d for app, name, start, d in runs if name == row.app_name and (start, app) < (row.app_start_time, row.app_id)]
        typical = median(earlier) if earlier else None
        assert (row.earlier_runs, row.typical_duration) == (len(earlier), typical)
        assert row.ratio == (row.app_duration / typical if typical else None)


def test_hourly_usage(spark):
    draw = random.Random(2)
    attempts = [(f"a{i % 5}", f"q{i % 2}", start := draw.randrange(3 * HOUR_MS // 1000) * 1000, start + draw.choice([0, -5, 1000, 900_000, HOUR_MS, 2 * HOUR_MS]))
                for i in range(120)] + [("a1", "q1", None, 5), ("a1", "q1", 5, None), ("a9", "q1", HOUR_MS, 2 * HOUR_MS)]
    found = hourly_usage(spark.createDataFrame(attempts, "app_id string, queue_name string, launch_ms long, finish_ms long")).collect()
    expected = {}
    ran = [a for a in attempts if a[2] is not None and a[3] is not None and a[3] > a[2]]
    for hour in range(6):
        low, high = hour * HOUR_MS, (hour + 1) * HOUR_MS
        for queue in ("q0", "q1"):
            inside = [a for a in ran if a[1] == queue and a[2] < high and a[3] > low]
            if inside:
                moments = {max(low, a[2]) for a in inside}
                expected[low, queue] = (sum(min(high, a[3]) - max(low, a[2]) for a in inside),
                                        max(sum(a[2] <= at < a[3] for a in inside) for at in moments), len({a[0] for a in inside}))
    times = spark.createDataFrame(found).selectExpr("unix_millis(hour) ms", "queue_name", "busy_ms", "peak_tasks", "apps").collect()
    assert {(row.ms, row.queue_name): (row.busy_ms, row.peak_tasks, row.apps) for row in times} == expected


def test_visitor_sessions(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 1, 2, 3]), draw.choice([0, 1]) + draw.randrange(60) * (GAP_MS // 2), draw.randrange(150),
             draw.choice(["a", "A", None]), draw.choice([True, False, None])) for _ in range(90)]
    rows += rows[:20] + [(None, 5, 1, "a", True), (7, None, 1, "a", True), (8, 0, 1, None, None), (8, GAP_MS, 2, None, True), (8, 2 * GAP_MS + 1, 3, None, None)]
    draw.shuffle(rows)
    requests = spark.createDataFrame(rows, "visitor_id long, logged_at long, transaction_id long, domain string, is_bid boolean")
    found = visitor_sessions(requests).selectExpr("visitor_id", "unix_millis(session_start) s", "unix_millis(session_end) e", "requests", "domains", "bids")
    sessions, last = defaultdict(list), {}
    for row in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[:2]):
        before = last.get(row[0])
        start = before[1] if before and row[1] - before[0] <= GAP_MS else row[1]
        last[row[0]] = (row[1], start)
        sessions[row[0], start].append(row)
    assert Counter(map(tuple, found.collect())) == Counter(
        (visitor, start, max(r[1] for r in own), len({r[2] for r in own}), len({r[3] for r in own} - {None}), len({r[2] for r in own if r[4]}))
        for (visitor, start), own in sessions.items())
