import json

from tidepool.sinks.topics import PRODUCER_DEFAULTS
from tidepool.sources.topics import kafka_options


def test_offsets_and_prefixes():
    opts = kafka_options("b1:9092,b2:9092", ["phone-models", "plain-lines"],
                         starting={"phone-models": {1: 1000, 0: -2}}, ending={"phone-models": {0: 5000, 1: -1}},
                         extra={"group.id": "g", "maxOffsetsPerTrigger": 5, "kafka.security.protocol": "SSL"})
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "phone-models,plain-lines"
    assert json.loads(opts["startingOffsets"]) == {"phone-models": {"1": 1000, "0": -2}}
    assert json.loads(opts["endingOffsets"]) == {"phone-models": {"0": 5000, "1": -1}}
    assert opts["kafka.group.id"] == "g" and opts["maxOffsetsPerTrigger"] == "5"
    assert opts["kafka.security.protocol"] == "SSL" and opts["failOnDataLoss"] == "false"
    assert kafka_options("b", ["t"])["startingOffsets"] == "earliest"
    assert PRODUCER_DEFAULTS == {"acks": "all", "retries": "3"}


def test_int_fields_raise_instead_of_wrapping(spark):
    import pytest
    from pyspark.sql import functions as F

    from tidepool.operators.jobmetrics import checked_int
    df = spark.createDataFrame([(2 ** 40,)], "v long")
    with pytest.raises(Exception):
        df.select(checked_int(F.col("v"), "cpu_time")).collect()
    assert spark.createDataFrame([(7,), (None,)], "v long").select(checked_int(F.col("v"), "x").alias("x")).collect()[0].x == 7


def test_live_stream_throttle():
    from tidepool.sources.topics import live_stream_options, max_offsets_per_trigger
    assert max_offsets_per_trigger(2, 2, 15) == 60
    opts = live_stream_options("b:9092", ["a", "b"], 2, 2, 15)
    assert opts["maxOffsetsPerTrigger"] == "60" and opts["startingOffsets"] == "earliest"
    assert "endingOffsets" not in opts and opts["groupIdPrefix"].startswith("tidepool-")
