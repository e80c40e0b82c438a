"""Lines and messages at the edge of what their formats allow. All are made up for the test."""

import datetime as dt

import pytest
from tidepool.operators.validation import parse_staff_lines
from tidepool.sources.eventlogs import ingest

TIME = dt.datetime(2026, 3, 2)


def test_event_lines_are_one_json_object(spark):
    good = ['{"Event":"x"}\r', '\t{"Event":"x","a":1,"a":2}\t', '{"Event":"x","a":[1,{"b":"}"}]}', ' {"a":{"Event":1},"Event":"é"}']
    bad = {'{"Event":"x"}{"b":1}': "not_json", '{"Event":"x"}}': "not_json", '{"Event":"x"},{"b":1}': "not_json", '{"Event":5}': "no_event",
           '{"event":"x"}': "no_event", "{}": "no_event", '["Event"]': "not_json", '{"Event":"x","cut': "not_json", "": "not_json",
           "{'Event':'x'}": "not_json", '{"Event":"x",}': "not_json", "null": "not_json"}
    lines = spark.createDataFrame([("a", i, line) for i, line in enumerate([*good, *bad])], "log_path string, line_no long, value string")
    events, quarantine = ingest(lines)
    assert sorted((r.json, r.event) for r in events.collect()) == sorted((line, "é" if "é" in line else "x") for line in good)
    assert {r.text: r.reason for r in quarantine.collect()} == bad


@pytest.mark.parametrize("line, reason", [("1,a,b,5,\r", None), ("1\r,a,b,5,c", "bad_number"), ("1,a,b,5\n,c", "bad_number"),
                                          ("1,a,b,5.50,c,,", None), ("1,a,b,5", "field_count")])
def test_staff_fields_are_not_trimmed(spark, line, reason):
    row = parse_staff_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.reject_reason == reason
