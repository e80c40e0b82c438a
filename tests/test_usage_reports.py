"""Reports on made-up applications and auctions with results counted by hand or millisecond by millisecond."""

import json

from eventlog_fixture import APP, T0, lines_df

from tidepool.operators.appusage import core_usage, settings_changes, time_breakdown
from tidepool.operators.auctions import bidder_report


def test_time_breakdown_counts_every_millisecond_once(spark):
    tasks, jobs = [(1200, 2500), (1300, 3000), (3200, 4500), (5100, 5700)], [(1000, 4700), (5000, 5800)]
    inside = lambda spans, ms: any(start <= ms < end for start, end in spans)
    task = sum(inside(tasks, ms) for ms in range(6900))
    waiting = sum(inside(jobs, ms) and not inside(tasks, ms) for ms in range(6900))
    assert [tuple(r) for r in time_breakdown(lines_df(spark)).collect()] == [(APP, 6900, task, waiting, 6900 - task - waiting)]


def test_time_over_full_hours_of_an_application_without_end(spark):
    events = [{"Event": "SparkListenerApplicationStart", "App Name": "a", "Timestamp": 1000},
              {"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": 500, "Stage IDs": [0]},
              {"Event": "SparkListenerTaskEnd", "Task Info": {"Task ID": 1, "Launch Time": 3_000_000, "Finish Time": 9_000_000}}]
    idle = [{"Event": "SparkListenerApplicationStart", "App Name": "b", "Timestamp": 7}]
    rows = [(f"logs/{app}", i, json.dumps(e)) for app, found in (("a", events), ("b", idle)) for i, e in enumerate(found)]
    found = time_breakdown(spark.createDataFrame(rows, "log_path string, line_no long, value string")).orderBy("app_id").collect()
    assert [tuple(r) for r in found] == [("a", 8_999_000, 6_000_000, 2_999_000, 0), ("b", 0, 0, 0, 0)]


def test_core_usage_ends_with_the_application(spark):
    added = lambda name, ms, cores: {"Event": "SparkListenerExecutorAdded", "Timestamp": T0 + ms, "Executor ID": name, "Executor Info": {"Total Cores": cores}}
    removed = lambda name, ms: {"Event": "SparkListenerExecutorRemoved", "Timestamp": T0 + ms, "Executor ID": name}
    extra = [added("1", 900, 4), added("2", 1900, 2), removed("2", 2900), added("3", 8000, 8), removed("9", 10)]
    found = core_usage(lines_df(spark, [json.dumps(e) for e in extra])).collect()
    held, used = 6000 * 4 + 1000 * 2, 1300 + 1700 + 1300 + 600
    assert [tuple(r) for r in found] == [(APP, 3, held, used, 600, used / held)]


def test_settings_changes_replay_to_each_run(spark):
    runs = {"r1": (5, {"x": "1", "y": "1", "spark.app.id": "r1", "my.Token": "made-up"}), "r2": (9, {"x": "1", "z": ""}), "r0": (9, {"x": "2", "y": "1"})}
    rows = [(f"logs/{app}", i, json.dumps(e)) for app, (ms, props) in runs.items() for i, e in enumerate(
        [{"Event": "SparkListenerApplicationStart", "App Name": "a", "Timestamp": ms}, {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": props}])]
    found = settings_changes(spark.createDataFrame(rows, "log_path string, line_no long, value string"), ["token"]).collect()
    assert {tuple(r) for r in found} == {("r1", None, "x", None, "1"), ("r1", None, "y", None, "1"), ("r0", "r1", "x", "1", "2"),
                                         ("r2", "r0", "x", "2", "1"), ("r2", "r0", "y", "1", None), ("r2", "r0", "z", None, "")}


def test_bidder_report_counts_an_auction_once(spark):
    day = 86_400_000
    rows = [(0, 1, 1, 7, day, "SOLD", "a", 50), (0, 1, 2, 7, day, "SOLD", "b", 50), (0, 1, 3, 7, day, "SOLD", "a", 10),
            (1, 0, 1, 7, day, "SOLD", "a", 50), (0, 2, 1, 8, day, "PASSED", "b", 90), (0, 3, 0, 9, day, "SOLD", None, None)]
    found = bidder_report(spark.createDataFrame(
        rows, "partition int, offset long, bid_no int, auction_id long, closed_at long, outcome string, bidder string, amount_cents long"))
    assert {(str(r.day), *tuple(r)[1:]) for r in found.collect()} == {("1970-01-02", "a", 1, 2, 1, 50, 1.0), ("1970-01-02", "b", 2, 2, 0, 0, 0.0)}
