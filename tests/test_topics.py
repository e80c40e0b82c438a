import datetime as dt
from tidepool.sources.topics import ENVELOPE_SCHEMA, envelope_strings, offset_range_filter

T = dt.datetime(2026, 3, 2, 12, 0)


def env(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def rec(topic, part, off, key, value, minutes=0):
    return (key, value, topic, part, off, T + dt.timedelta(minutes=minutes), 0)


def test_range_filter_and_text(spark):
    rows = [rec("p", part, off, b"k", b"\xffok") for part in (0, 1) for off in range(10)] + [rec("q", 0, 3, None, None)]
    start = {"p": {"1": 4, "*": -2}, "q": {"*": -2}}
    end = {"p": {"0": 2, "*": -1}, "q": {"*": -1}}
    got = sorted((r.topic, r.partition, r.offset) for r in offset_range_filter(env(spark, rows), start, end).collect())
    assert got == [("p", 0, 0), ("p", 0, 1)] + [("p", 1, o) for o in range(4, 10)] + [("q", 0, 3)]
    text = envelope_strings(env(spark, rows[:1])).first()
    assert text.value == "�ok"
