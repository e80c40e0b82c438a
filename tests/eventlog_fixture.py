"""A small, made-up event log for tests: one application with two jobs, one of
which fails, written as event-log JSON lines (times are ms after a fixed start)."""

import json

T0 = 1_772_323_200_000
APP = "application_1000_0001"
PATH = f"spark-events/eventlog_v2_{APP}/events_1_{APP}"


def _acc(i, name, value):
    return {"ID": i, "Name": name, "Value": value}


def _task_end(stage, task, launch, finish, reason="Success", failed=False, speculative=False):
    r = {"Reason": reason}
    if reason == "ExceptionFailure":
        r.update({"Class Name": "java.lang.RuntimeException", "Description": "boom"})
    return {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
            "Task End Reason": r,
            "Task Info": {"Task ID": task, "Launch Time": T0 + launch, "Finish Time": T0 + finish,
                          "Executor ID": "1", "Host": "h1", "Locality": "NODE_LOCAL",
                          "Speculative": speculative, "Getting Result Time": 0,
                          "Failed": failed, "Killed": False}}


def _stage(stage, name, submit, complete, accs, parents=(), failure=None):
    info = {"Stage ID": stage, "Stage Attempt ID": 0, "Stage Name": name, "Number of Tasks": 1,
            "Parent IDs": list(parents), "Submission Time": T0 + submit,
            "Completion Time": T0 + complete, "Accumulables": accs}
    if failure:
        info["Failure Reason"] = failure
    return {"Event": "SparkListenerStageCompleted", "Stage Info": info}


def events():
    m = "internal.metrics."
    return [
        {"Event": "SparkListenerLogStart", "Spark Version": "4.1.0"},
        {"Event": "SparkListenerEnvironmentUpdate",
         "Spark Properties": {"spark.app.name": "demo", "spark.executor.cores": "4",
                              "spark.yarn.queue": "etl", "spark.ssl.keyPassword": "made-up"}},
        {"Event": "SparkListenerApplicationStart", "App Name": "demo", "App ID": APP,
         "Timestamp": T0, "User": "tester"},
        {"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": T0 + 1000, "Stage IDs": [0, 1]},
        _task_end(0, 0, 1200, 2500),
        _task_end(0, 1, 1300, 3000),
        _stage(0, "map at x", 1100, 3100,
               [_acc(1, m + "executorRunTime", 3000), _acc(2, m + "executorCpuTime", 2_000_000_000),
                _acc(3, m + "peakExecutionMemory", 2048), _acc(4, m + "input.recordsRead", 100),
                _acc(5, m + "input.bytesRead", "1000")]),
        _task_end(1, 2, 3200, 4500),
        _stage(1, "save at x", 3150, 4600,
               [_acc(6, m + "executorRunTime", 1400), _acc(7, m + "executorCpuTime", 1_000_000_000),
                _acc(8, m + "peakExecutionMemory", 1024), _acc(9, m + "output.recordsWritten", 10),
                _acc(10, m + "output.bytesWritten", 200), _acc(11, "number of output rows", "10"),
                _acc(12, "duration", "1.5")], parents=[0]),
        {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": T0 + 4700,
         "Job Result": {"Result": "JobSucceeded"}},
        {"Event": "SparkListenerJobStart", "Job ID": 1, "Submission Time": T0 + 5000, "Stage IDs": [0, 2]},
        _task_end(2, 3, 5100, 5700, reason="ExceptionFailure", failed=True),
        _stage(2, "count at x", 5050, 5750,
               [_acc(13, m + "executorRunTime", 700), _acc(14, m + "executorCpuTime", 500_000_000)],
               failure="task failed"),
        {"Event": "SparkListenerJobEnd", "Job ID": 1, "Completion Time": T0 + 5800,
         "Job Result": {"Result": "JobFailed", "Exception": {"Message": "boom"}}},
        {"Event": "SparkListenerApplicationEnd", "Timestamp": T0 + 6900},
    ]


def lines_df(spark, extra_lines=()):
    rows = [(PATH, i + 1, json.dumps(e)) for i, e in enumerate(events())]
    n = len(rows)
    rows += [(PATH, n + 1 + i, text) for i, text in enumerate(extra_lines)]
    rows.append(rows[3])  # an exact repeat of a line counts once
    return spark.createDataFrame(rows, "log_path string, line_no bigint, value string")
