"""Running totals of applications, kept as streaming state while their log files arrive.

A micro-batch reads its own event lines and one small state for each application that
they belong to, never earlier lines. The state holds a row of numbers for each finished
stage attempt, the job starts that list a stage, and task ids as ranges. Log positions
decide what counts, so files may arrive in any order, and a line that comes twice counts once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.functions.times import int_div
from tidepool.operators import jobmetrics as jm
from tidepool.session import ship_package
from tidepool.sources import eventlogs as el

SETTINGS = [name for name, _, _ in jm.APP_SETTINGS]
SUMS = ["cpu_ms", "run_ms", "peak_bytes", "bytes_read", "bytes_written", "records_read", "records_written"]
COUNTS = ["tasks", "stages", "jobs"]
EVENT_FIELDS = (f"{el.APP_START_SCHEMA}, {el.ENV_SCHEMA}, {el.JOB_START_SCHEMA}, "
                f"{el.JOB_END_SCHEMA.split(', ', 1)[1]}, {el.STAGE_SCHEMA}, `Task Info` struct<`Task ID`: bigint>")
FACTS = "app_id string, event string, pos bigint, id bigint, at bigint, texts array<string>, numbers array<bigint>, output array<bigint>"
STATE = "known string, attempts binary, listed binary, tasks binary, later binary"
TOTALS = ", ".join(["app_id string, app_name string, user string, start_ms bigint, complete_ms bigint, end_ms bigint",
                    *[f"{name} string" for name in SETTINGS], *[f"{name} bigint" for name in SUMS + COUNTS],
                    "any_failed boolean, failure_message string, output_rows bigint, phase int"])


def event_facts(lines: DataFrame) -> DataFrame:
    """What the totals need of each event line, one row a line; works on streams too."""
    checked = el._checked(lines).where(F.col("event").isin(el.METRIC_EVENTS))
    parsed = el.parse(checked.withColumnRenamed("value", "json"), EVENT_FIELDS)
    event, stage = F.col("event"), F.col("e.`Stage Info`")
    accs, name = stage["Accumulables"], stage["Stage Name"]
    measure = {column: jm.accumulator_value(accs, f"internal.metrics.{acc}") for column, acc in jm.STAGE_MEASURES}
    io = [F.when(jm.is_io_stage(name), measure[column]).otherwise(0) for column in SUMS[3:]]
    sums = F.array(int_div(measure["executor_cpu_ns"], 1_000_000), measure["executor_run_time"], measure["peak_execution_memory"], *io)
    written = F.filter(accs, lambda a: (a["Name"] == jm.OUTPUT_ROWS) & jm.whole_number(a["Value"]).isNotNull())
    output = F.array_max(F.transform(written, lambda a: F.array(
        F.coalesce(stage["Completion Time"], F.lit(-(2 ** 62))), F.coalesce(a["ID"], F.lit(-1)), jm.whole_number(a["Value"]))))
    return parsed.select(
        "app_id", "event", el.log_pos(F.col("file_seq"), F.col("line_no")).alias("pos"),
        F.when(event.isin(el.JOB_START, el.JOB_END), F.col("e.`Job ID`")).when(event == el.STAGE_COMPLETED, stage["Stage ID"])
        .when(event == el.TASK_END, F.col("e.`Task Info`.`Task ID`")).cast("long").alias("id"),
        F.when(event == el.JOB_END, F.col("e.`Completion Time`")).otherwise(F.col("e.Timestamp")).alias("at"),
        F.when(event == el.APP_START, F.array("e.`App Name`", "e.User"))
        .when(event == el.ENV_UPDATE, F.array(*jm.settings_columns(F.col("e.`Spark Properties`"))))
        .when(event == el.JOB_END, F.array("e.`Job Result`.Result", "e.`Job Result`.Exception.Message")).alias("texts"),
        F.when(event == el.JOB_START, F.array_compact("e.`Stage IDs`").cast("array<long>")).when(event == el.STAGE_COMPLETED, sums).alias("numbers"),
        F.when((event == el.STAGE_COMPLETED) & name.rlike(jm.WRITE_STAGE_PATTERN), output).alias("output"))


def joined_ranges(ranges: np.ndarray) -> np.ndarray:
    """Rows (first, last) of whole numbers as the fewest ranges that hold the same numbers."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    last = np.maximum.accumulate(ranges[:, 1])
    opens = np.append(True, ranges[1:, 0] > last[:-1] + 1)
    return np.c_[ranges[opens, 0], last[np.append(opens[1:], True)]]


def _rows(data: bytes | None, width: int) -> np.ndarray:
    return np.frombuffer(data or b"", np.int64).reshape(-1, width)


def _owners(attempts: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """The job of each stage attempt: the last that listed the stage before the attempt ended."""
    ends = pd.DataFrame(attempts[:, :2], columns=["pos", "stage"])
    starts = pd.DataFrame(listed, columns=["pos", "stage", "job"]).sort_values(["pos", "job"])
    return pd.merge_asof(ends, starts, on="pos", by="stage", allow_exact_matches=False)["job"].to_numpy(float)


def _take_in(known: dict, events: pd.DataFrame) -> None:
    """Bring the single facts of an application up to date."""
    for row in events.itertuples():
        at = None if pd.isna(row.at) else int(row.at)
        if row.event == el.APP_START and row.pos < known.get("start", [row.pos + 1])[0]:
            known["start"] = [row.pos, at, *row.texts]
        elif row.event == el.ENV_UPDATE and row.pos > known.get("settings", [-1])[0]:
            known["settings"] = [row.pos, *row.texts]
        elif row.event == el.APP_END and row.pos > known.get("end", [-1])[0]:
            known["end"] = [row.pos, at]
        elif row.event == el.JOB_END:
            if row.pos > known.get("job_end", [-1])[0]:
                known["job_end"] = [row.pos, at]
            if row.texts[0] == "JobFailed":
                # A missing time or number comes before all others.
                failure = [at is not None, at or 0, not pd.isna(row.id), 0 if pd.isna(row.id) else int(row.id), row.texts[1] or ""]
                known["failure"] = min(known.get("failure", failure), failure)
        elif row.event == el.STAGE_COMPLETED and row.output is not None:
            known["output"] = max(known.get("output", []), [int(number) for number in row.output])


def _totals(app_id: str, known: dict, attempts: np.ndarray, listed: np.ndarray, tasks: np.ndarray) -> pd.DataFrame:
    """The totals over ``tasks`` and the stage attempts that ended where they count (see ``_until``)."""
    _, start_ms, name, user = known["start"]
    counted = attempts[:, 0] <= _until(known)
    jobs, stages = _owners(attempts, listed)[counted], attempts[counted, 1]
    row = {"app_id": app_id, "app_name": name, "user": user, "start_ms": start_ms,
           "complete_ms": known.get("job_end", [0, None])[1], "end_ms": known.get("end", [0, None])[1],
           **dict(zip(SETTINGS, known.get("settings", [0] + [None] * len(SETTINGS))[1:])),
           **dict(zip(SUMS, attempts[counted, 2:].sum(axis=0).tolist())),
           "tasks": int((tasks[:, 1] - tasks[:, 0] + 1).sum()), "stages": len(np.unique(stages[stages >= 0])),
           "jobs": len(np.unique(jobs[jobs >= 0])), "any_failed": "failure" in known,
           "failure_message": known.get("failure", [""])[-1], "output_rows": known.get("output", [None])[-1],
           "phase": 2 if "end" in known else 1 if "job_end" in known else 0}
    return pd.DataFrame({column: pd.Series([value], dtype=object) for column, value in row.items()})


def _until(known: dict) -> float:
    """The last log position that counts: all once the application has ended, else its last job end."""
    return np.inf if "end" in known else known.get("job_end", [-1])[0]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new facts of one application into its state and return its totals, if its start is known."""
    known, *held = state.get if state.exists else ("{}", None, None, None, None)
    known = json.loads(known)
    attempts, listed, tasks, later = (_rows(data, width) for data, width in zip(held, (2 + len(SUMS), 3, 2, 2)))
    for events in batches:
        kind, ids = events["event"], events["id"].fillna(-1).astype(np.int64)
        ended, started, ran = kind == el.STAGE_COMPLETED, kind == el.JOB_START, (kind == el.TASK_END) & (ids >= 0)
        _take_in(known, events[~started & ~ran])
        if ended.any():
            new = np.c_[events["pos"][ended], ids[ended], np.stack(events["numbers"][ended])]
            attempts = np.concatenate([attempts, new])
            attempts = attempts[np.unique(attempts[:, 0], return_index=True)[1]]
        stages = [(pos, stage, job) for pos, job, numbers in zip(events["pos"][started], ids[started], events["numbers"][started])
                  if numbers is not None for stage in numbers]
        if stages:
            listed = np.unique(np.concatenate([listed, np.array(stages, np.int64)]), axis=0)
        later = np.concatenate([later, np.c_[ids[ran], events["pos"][ran]]])
    counted = later[:, 1] <= _until(known)
    tasks = joined_ranges(np.concatenate([tasks, later[counted][:, [0, 0]]]))
    state.update((json.dumps(known), *(part.tobytes() for part in (attempts, listed, tasks, later[~counted]))))
    if "start" in known:
        yield _totals(key[0], known, attempts, listed, tasks)


def live_records(lines: DataFrame) -> DataFrame:
    """A stream of event lines as a stream of application records.

    Each micro-batch gives the current record of every application that it has lines of and
    whose start is known: the final one once it has ended, else that of its last job end,
    else its start record. Write it in update mode. State grows with the stages and jobs of
    an application, not with its lines or tasks, and is kept after its end for late files.
    """
    ship_package(lines.sparkSession)
    totals = event_facts(lines).groupBy("app_id").applyInPandasWithState(_update, TOTALS, STATE, "update", GroupStateTimeout.NoTimeout)
    done, going = F.col("phase") == 2, F.col("phase") == 1
    until = F.when(done, F.col("end_ms")).when(going, F.col("complete_ms")).otherwise(F.col("start_ms"))
    rows = F.when(F.col("output_rows") != 0, F.col("output_rows")).otherwise(F.col("records_written"))
    settings = {name: F.coalesce(name, F.lit(default)) for name, _, default in jm.APP_SETTINGS}
    return totals.withColumns(settings).select(*jm.record_columns({
        "app_end_time": jm.format_millis(F.when(done, F.col("end_ms")).otherwise(F.col("start_ms"))),
        "app_duration": int_div(until - F.col("start_ms"), 1000),
        "cpu_time": int_div(F.col("cpu_ms"), 1000), "run_time": int_div(F.col("run_ms"), 1000),
        "memory_usage": int_div(F.col("peak_bytes"), 1024),
        "app_status": F.when(done, "Complete").otherwise("Running"),
        "app_result": F.when(done & F.col("any_failed"), "Failed").when(done, "Success").when(going, "InProgress").otherwise(""),
        "failure_reason": F.when(done, F.col("failure_message")).otherwise(""),
        "record_count": F.when(done, rows).otherwise(0),
        "number_of_tasks": F.col("tasks"), "number_of_stages": F.col("stages"), "number_of_jobs": F.col("jobs"),
        **{name: F.col(name) for name in SUMS[3:]}}))
