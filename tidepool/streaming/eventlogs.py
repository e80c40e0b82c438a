"""Event-log files read as a stream, keeping each application's record current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import jobmetrics as jm
from tidepool.sinks.tables import KeyedTable
from tidepool.streaming.appstate import live_records
from tidepool.streaming.run import drain

RECORD_NAMES = [c for c, _ in jm.RECORD_COLUMNS]


def status_stream(stream: DataFrame, out: str, checkpoint: str, on_final=None) -> DataFrame:
    """Merge the current record of each application that a micro-batch has lines of into
    the keyed status table. ``on_final(records, batch_id)`` receives those of applications
    that have ended (to publish them).

    Totals are kept as streaming state (see ``live_records``), so a batch costs what it
    brings, and the order in which files arrive does not change the final table."""
    fields = ", ".join(f"{name} {type_}" for name, type_ in jm.RECORD_COLUMNS)
    table = KeyedTable(stream.sparkSession, os.path.join(out, "status"), f"{fields}, batch bigint", ["app_id"], "batch")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per touched application, kept for the merge and the publish step.
        records = batch.persist()
        try:
            table.merge(records.withColumn("batch", F.lit(batch_id).cast("long")))
            if on_final is not None:
                on_final(records.where(F.col("app_status") == "Complete"), batch_id)
        finally:
            records.unpersist()

    drain(live_records(stream).writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return table.rows().select(*RECORD_NAMES)
