from eventlog_fixture import APP, lines_df

from tidepool.operators import jobmetrics as jm
from tidepool.sources import eventlogs as el


def test_final_record_matches_hand_computed_case(spark):
    rec = jm.app_final_record(lines_df(spark)).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r.app_duration, r.cpu_time, r.run_time, r.memory_usage) == (6, 3, 5, 3)
    assert (r.number_of_tasks, r.number_of_stages, r.number_of_jobs) == (4, 3, 2)
    assert (r.record_count, r.app_result, r.failure_reason, r.app_status) == ("10", "Failed", "boom", "Complete")
    assert (r.executor_cores, r.num_executors, r.queue_name) == ("4", "1", "etl")
    assert r.app_start_time == "2026-03-01T00:00:00.000" and r.app_end_time == "2026-03-01T00:00:06.900"


def test_progress_records_are_cumulative(spark):
    rows = sorted(jm.app_progress(lines_df(spark)).collect(), key=lambda r: r.job_id)
    assert [r.run_time for r in rows] == [4, 5]
    assert [r.number_of_tasks for r in rows] == [3, 4]
    assert [r.number_of_jobs for r in rows] == [1, 2]
    assert [r.app_duration for r in rows] == [4, 5]
    assert all(r.app_result == "InProgress" and r.record_count == "0" for r in rows)


def test_stage_owner_is_as_of_job_start(spark):
    own = {(r.stage_id): r.job_id for r in jm.stage_owner(lines_df(spark)).collect()}
    assert own == {0: 0, 1: 0, 2: 1}


def test_job_metrics_and_io(spark):
    jobs = {r.job_id: r for r in jm.job_metrics(lines_df(spark)).collect()}
    assert jobs[0].job_duration == 3 and jobs[1].job_duration == 0
    assert jobs[1].failure_message == "boom" and jobs[0].failure_message is None
    io = jm.app_io(lines_df(spark)).collect()[0]
    assert io.records_written == 10 and io.records_read == 0
    per_job = {r.job_id: r.records_read for r in jm.job_io(lines_df(spark)).collect()}
    assert per_job[0] == 100


def test_task_metrics_end_reasons(spark):
    tasks = {r.task_id: r for r in jm.task_metrics(lines_df(spark)).collect()}
    assert tasks[3].end_class == "java.lang.RuntimeException" and tasks[3].end_description == "boom"
    assert not tasks[3].successful and tasks[0].end_description == "Success"
    assert tasks[0].task_locality == 1 and tasks[0].job_id == 0 and tasks[3].job_id == 1


def test_ingest_quarantines_bad_lines(spark):
    # made-up damaged lines: a cut-off event, a non-object, and an event named by a number
    bad = ['{"Event":"SparkListenerTaskEnd","Stage ID":', '[1, 2]', '{"Event": 5}', '{"Event":"X"} trailing']
    good, quarantine = el.ingest(lines_df(spark, bad))
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["no_event", "not_json", "not_json", "not_json"]
    assert good.count() == 15
    assert {r.app_id for r in good.select("app_id").distinct().collect()} == {APP}


def test_stage_depth_and_accumulators(spark):
    depth = {r.job_id: (r.n_stages, r.depth) for r in jm.stage_dependency_depth(lines_df(spark)).collect()}
    assert depth == {0: (2, 2), 1: (2, 1)}
    accs = jm.stage_accumulators(lines_df(spark)).where("stage_id = 1").collect()
    assert {a.name for a in accs} >= {"number of output rows"} and "duration" not in {a.name for a in accs}


def test_app_path_rules(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("logs/eventlog_v2_app_7/events_12_app_7",), ("x/app_9.inprogress",), ("app_3",)], "p string")
    got = [(r.a, r.s) for r in df.select(el.app_id_of(F.col("p")).alias("a"), el.file_seq_of(F.col("p")).alias("s")).collect()]
    assert got == [("app_7", 12), ("app_9", 1), ("app_3", 1)]


def test_materialized_events_give_same_records(spark):
    lines = lines_df(spark)
    direct = sorted(map(tuple, jm.current_records(lines).drop("record_pos").collect()))
    via = sorted(map(tuple, jm.current_records(el.materialize(lines)).drop("record_pos").collect()))
    assert direct == via and len(direct) == 1


def test_stage_task_skew(spark):
    rows = {r.stage_id: r for r in jm.stage_task_skew(lines_df(spark)).collect()}
    assert rows[0].n_tasks == 2 and rows[0].max_ms == 1700 and 2 not in rows


def test_read_log_files_numbers_lines_per_file(spark, tmp_path):
    import json as _json

    from eventlog_fixture import events

    rolled = tmp_path / "eventlog_v2_app_9" / "events_1_app_9"
    rolled.parent.mkdir()
    rolled.write_text("\n".join(_json.dumps(e) for e in events()[:4]) + "\n")
    (tmp_path / "app_8.inprogress").write_text(_json.dumps(events()[2]) + "\n")
    lines = el.read_log_files(spark, str(tmp_path) + "/**")
    got = sorted((r.log_path.split("/")[-1], r.line_no) for r in lines.collect())
    assert got == [("app_8.inprogress", 1)] + [("events_1_app_9", i) for i in range(1, 5)]
    good, _ = el.ingest(lines)
    assert {r.app_id for r in good.select("app_id").distinct().collect()} == {"app_9", "app_8"}


def test_longest_chain_ignores_cycles_and_unlisted_parents():
    import pandas as pd

    from tidepool.operators.jobmetrics import _longest_chain
    # Made-up damaged stage graph: 1 -> 2 -> 3 -> 1 loops, 4 has an unlisted parent 9.
    pdf = pd.DataFrame({"app_id": ["a"] * 4, "job_id": [7] * 4, "n_stages": [4] * 4,
                        "stage_id": [1, 2, 3, 4], "parents": [[2], [3], [1], [9]]})
    out = _longest_chain(pdf).iloc[0]
    assert (out.n_stages, out.depth) == (4, 3)
    empty = pd.DataFrame({"app_id": ["a"], "job_id": [8], "n_stages": [0], "stage_id": [None], "parents": [None]})
    assert _longest_chain(empty).iloc[0].depth == 0
