import json
from itertools import permutations

import numpy as np
from eventlog_fixture import APP, events
from pyspark.sql import functions as F

from tidepool.operators import jobmetrics as jm
from tidepool.streaming.appstate import joined_ranges
from tidepool.streaming.eventlogs import status_stream
from tidepool.streaming.sources import file_stream

LINE_SCHEMA = "log_path string, line_no bigint, value string"


def rolled_lines(spark):
    """The made-up application split over three rolled files, plus a second, unfinished one."""
    evs = [json.dumps(e) for e in events()]
    other = "application_1000_0002"
    rows = [(f"logs/eventlog_v2_{APP}/events_1_{APP}", i + 1, v) for i, v in enumerate(evs[:8])]
    rows += [(f"logs/eventlog_v2_{APP}/events_2_{APP}", i + 1, v) for i, v in enumerate(evs[8:11])]
    rows += [(f"logs/eventlog_v2_{APP}/events_3_{APP}", i + 1, v) for i, v in enumerate(evs[11:])]
    start = dict(events()[2], **{"App ID": other})
    rows += [(f"logs/{other}.inprogress", 1, json.dumps(start)), (f"logs/{other}.inprogress", 2, evs[3])]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def land_files(df, folder, order):
    """Write one file per log file, in the given order of arrival."""
    paths = [r.log_path for r in df.select("log_path").distinct().orderBy("log_path").collect()]
    for i in order:
        df.where(F.col("log_path") == paths[i]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_status_is_independent_of_arrival_order(spark, tmp_path):
    lines = rolled_lines(spark)
    expected = sorted(map(tuple, jm.current_records(lines).drop("record_pos").collect()))
    assert {r[11] for r in expected} == {"Complete", "Running"}
    for k, order in enumerate([(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)]):
        folder = str(tmp_path / f"in{k}")
        land_files(lines, folder, order)
        out = status_stream(file_stream(spark, folder, LINE_SCHEMA, files_per_trigger=1),
                            str(tmp_path / f"out{k}"), str(tmp_path / f"ckpt{k}"))
        assert sorted(map(tuple, out.collect())) == expected


def test_running_record_counts_up_to_the_last_job_end(spark, tmp_path):
    """Without its end, an application is as of its last job end, whichever file comes last."""
    lines = rolled_lines(spark).where(~F.col("value").contains("SparkListenerApplicationEnd"))
    lines = lines.where(~(F.col("value").contains("SparkListenerJobEnd") & F.col("value").contains("boom")))
    expected = sorted(map(tuple, jm.current_records(lines).drop("record_pos").collect()))
    assert {r[12] for r in expected} == {"InProgress", ""}
    folder = str(tmp_path / "in")
    land_files(lines.union(lines.where("line_no = 3")), folder, (2, 1, 3, 0))  # some lines come twice
    out = status_stream(file_stream(spark, folder, LINE_SCHEMA), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted(map(tuple, out.collect())) == expected


def test_ranges_hold_the_same_numbers():
    for numbers in permutations([1, 2, 3, 7, 7, 9]):
        assert joined_ranges(np.array(numbers)[:, None][:, [0, 0]]).tolist() == [[1, 3], [7, 7], [9, 9]]
    assert joined_ranges(np.array([[5, 9], [1, 20], [21, 22], [30, 31]])).tolist() == [[1, 22], [30, 31]]
