"""Tool calls are linked, ordered, checked and rendered. All turns are made up for the test."""

import json

import pytest

from tidepool.llm.chat import chat_lines

TOOLS = [("find", "q", "string", True), ("find", "n", "integer", False), ("add", "x", "number", True), (None, None, None, None)]
CALLS = [("c1", 1, "a", "find", '{ "q": "é", "n": 2 }', ["b", "gone"]), ("c1", 1, "b", "add", '{"x": 1.50}', []),
         ("c1", 1, "b", "add", '{"x": 1.50}', []), ("c1", 1, "k", "add", '{"x": "1", "z": null}', ["a"]),
         ("c1", 3, "d", "find", "{}", None), ("c1", 3, "e", "nosuch", "{}", []), ("c1", 3, "f", "find", "oops", []),
         ("c1", 3, "g", "add", "[1]", []), ("c2", 0, "r1", "add", '{"x": 3}', ["r2"]), ("c2", 0, "r2", "add", '{"x": 3}', ["r1"]),
         ("c2", 0, None, "add", None, None), (None, None, "n", None, None, [None])]


@pytest.fixture(scope="module")
def lines(spark):
    messages = spark.createDataFrame([("c1", 0, "user", "hi\n\"you\""), ("c1", 1, "assistant", None), ("c2", 0, None, "x")],
                                     "conv_id string, turn int, role string, text string")
    calls = spark.createDataFrame(CALLS, "conv_id string, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c1", "a", "2"), ("c1", "b", "z"), ("c1", "b", "y"), ("c1", "lost", "?"), ("c2", None, "?")],
                                    "conv_id string, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "tool string, parameter string, kind string, required boolean")
    assert chat_lines(messages.limit(0), calls.limit(0), results, tools).count() == 0
    return chat_lines(messages, calls, results, tools).collect()


def test_calls_stand_before_those_that_need_them(lines):
    assert [(row.call_id, row.part) for row in lines if row.conv_id == "c1" and row.turn == 1] == [
        (None, 0), ("b", 1), ("b", 2), ("a", 1), ("a", 2), ("k", 1)]
    assert [row.call_id for row in lines if row.conv_id == "c2"] == [None, None, "r1", "r2"]
    assert {row.call_id: row.answered for row in lines if row.part == 1}["k"] is False


def test_arguments_are_checked(lines):
    assert {row.call_id: row.problems for row in lines if row.part == 1 and row.call_id != "n"} == {
        "a": [], "b": [], "k": ["unknown z", "x is no number"], "d": ["missing q"], "e": ["unknown tool"], "f": ["no object"],
        "g": ["no object"], "r1": [], "r2": [], None: ["no object"]}


def test_lines_are_canonical(lines):
    for row in lines:
        assert row.line == json.dumps(json.loads(row.line), ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    by_call = {(row.call_id, row.part): json.loads(row.line) for row in lines}
    assert by_call["a", 1] == {"arguments": {"n": 2, "q": "é"}, "id": "a", "name": "find", "role": "call"}
    assert by_call["b", 2] == {"content": "y", "id": "b", "role": "tool"} and by_call["f", 1]["arguments"] == "oops"


def test_ids_count_within_their_conversation(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame([(conv, 0, *call) for conv in (1, 2) for call in (
        ("call_0", "find", f'{{"q":"{conv}"}}', ["call_1"]), ("call_1", "find", '{"q":"x"}', []),
        (None, "find", '{"q":"y"}', ["call_0"]), (None, "find", '{"q":"z"}', ["call_0"]))],
        "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "call_0", "one"), (2, "call_0", "two")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "tool string, parameter string, kind string, required boolean")
    found = chat_lines(messages, calls, results, tools).collect()
    for conv, content in ((1, "one"), (2, "two")):
        own = [row for row in found if row.conv_id == conv]
        assert [(row.call_id, row.part, row.answered) for row in own] == [
            ("call_1", 1, False), ("call_0", 1, True), ("call_0", 2, None), (None, 1, False), (None, 1, False)]
        assert json.loads(own[1].line)["arguments"] == {"q": str(conv)} and json.loads(own[2].line)["content"] == content
