"""Rendering conversations with linked tool calls as canonical JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def _kind(value: Column) -> Column:
    """The JSON type of a variant: null, string, integer, number, boolean, array or object."""
    name = F.schema_of_variant(value)
    return (F.when(name == "VOID", "null").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name == "BIGINT", "integer").when(name.startswith("ARRAY"), "array")
            .when(name.startswith("OBJECT"), "object").otherwise("number"))


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``problems``: what is wrong with each call's arguments, in order, if anything.

    ``tools`` has a row for each ``tool, parameter, kind, required``; ``kind`` is a JSON type,
    and an integer is a number too. Possible problems: ``unknown tool``, ``no object`` (the
    arguments are not a JSON object), ``missing NAME``, ``unknown NAME`` and ``NAME is no KIND``.
    """
    schemas = tools.groupBy("tool").agg(F.sort_array(F.collect_set(
        F.struct(F.coalesce("parameter", F.lit("")).alias("parameter"), "kind", F.coalesce("required", F.lit(False)).alias("required"))
    )).alias("_schema")).withColumnRenamed("tool", "_tool")
    held = F.when(_kind(F.try_parse_json("arguments")) == "object", F.from_json("arguments", "map<string,variant>"))
    joined = calls.join(schemas, F.col("tool") == F.col("_tool"), "left").withColumn("_held", held)
    value = lambda p: F.try_element_at("_held", p["parameter"])
    fits = lambda p: (_kind(value(p)) == p["kind"]) | ((p["kind"] == "number") & (_kind(value(p)) == "integer"))
    has = lambda p: F.array_contains(F.map_keys("_held"), p["parameter"])
    missing = F.transform(F.filter("_schema", lambda p: p["required"] & ~has(p)), lambda p: F.concat(F.lit("missing "), p["parameter"]))
    wrong = F.transform(F.filter("_schema", lambda p: has(p) & ~fits(p)),
                        lambda p: F.concat(p["parameter"], F.lit(" is no "), p["kind"]))
    unknown = F.transform(F.array_except(F.array_sort(F.map_keys("_held")), F.transform("_schema", lambda p: p["parameter"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    problems = (F.when(F.col("_schema").isNull(), F.array(F.lit("unknown tool")))
                .when(F.col("_held").isNull(), F.array(F.lit("no object"))).otherwise(F.concat(missing, unknown, wrong)))
    return joined.withColumn("problems", problems).drop("_schema", "_tool", "_held")


def _call_key(call_id: str, *own: Column) -> Column:
    """Names a call within its conversation; never null, so calls without a conversation are linked too."""
    return F.to_json(F.struct("conv_id", F.col(call_id).alias("call_id"), *own))


def ordered_calls(calls: DataFrame) -> DataFrame:
    """``call, level`` for each call: 0 if it needs no other call, else one above the highest it needs.

    ``call`` is a key of the whole table (see ``_call_key``), and ``needs`` lists the ids of
    calls of the same conversation whose results a call uses. Ids that no call has, and
    calls of other turns, don't hold a call back: turns are in order already. Calls that
    need each other in a circle get the level null. Each round is one checkpointed join that
    settles all calls whose needs are settled, so there are as many as the longest chain
    of calls within one turn.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select("turn", "call").distinct()
    needs = (calls.select("conv_id", "turn", "call", F.explode("needs").alias("id")).select("turn", "call", _call_key("id").alias("need")).distinct()
             .join(known.withColumnRenamed("call", "need"), ["turn", "need"]).select("call", "need").checkpoint())
    waiting = needs
    settled = known.select("call").distinct().join(needs, "call", "left_anti").withColumn("level", F.lit(0)).checkpoint()
    level = 0
    while not waiting.isEmpty():
        level += 1
        still = waiting.join(settled.where(F.col("level") == level - 1).select(F.col("call").alias("need")), "need", "left_anti").checkpoint()
        done = waiting.select("call").distinct().join(still, "call", "left_anti")
        more = done.withColumn("level", F.lit(level)).checkpoint()
        if more.isEmpty():
            return settled.union(waiting.select("call", F.lit(None).cast("int").alias("level")).distinct())
        settled, waiting = settled.union(more), still
    return settled


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message, tool call and tool result as a line of canonical JSON, in reading order.

    Inputs: ``messages`` (conv_id, turn, role, text), ``calls`` (conv_id, turn, call_id, tool,
    arguments, needs), ``results`` (conv_id, call_id, content) and ``tools`` (see
    ``checked_calls``). Call ids need only be unique within a conversation.
    Calls follow the message of their turn, each before those that need it, and each with its
    result behind it. Canonical JSON has sorted keys, no white space and no null fields.
    A conversation is never gathered in one task: rows are range-sorted by conversation,
    turn and step.

    Arguments that are not JSON stand as a string. Repeated calls count once, and so do
    repeated results (the smallest content is taken). A result without a call is left out; a
    call without a result has ``answered`` false, as has each call without an id. Calls in a
    circle come last, in id order.

    Returns ``conv_id, turn, level, call_id, part`` (0 message, 1 call, 2 result), ``line,
    problems, answered``; the last two are null for all but calls.
    """
    # Calls without an id are all kept; those with the same turn and needs have one place in the order.
    unnamed = F.when(F.col("call_id").isNull(), F.struct("turn", "needs")).alias("unnamed")
    calls = calls.withColumn("call", _call_key("call_id", unnamed))
    calls = calls.where("call_id is not null").dropDuplicates(["call"]).union(calls.where("call_id is null"))
    levels = ordered_calls(calls).withColumnRenamed("call", "_call")
    answers = results.where("call_id is not null").groupBy(_call_key("call_id").alias("_for")).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = (checked_calls(calls, tools).join(levels, F.col("call") == F.col("_call"))
              .join(answers, F.col("call") == F.col("_for"), "left")
              .withColumn("level", F.coalesce("level", F.lit(2**31 - 1))))
    said = messages.select(
        "conv_id", "turn", F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("line"),
        F.lit(None).cast("array<string>").alias("problems"), F.lit(None).cast("boolean").alias("answered"))
    rest = (F.col("call_id").alias("id"), F.col("tool").alias("name"), F.lit("call").alias("role"))
    parsed = F.try_parse_json("arguments")
    call = F.when(parsed.isNull(), F.to_json(F.struct("arguments", *rest))).otherwise(
        F.to_json(F.struct(parsed.alias("arguments"), *rest)))
    result = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    made = linked.select("conv_id", "turn", "level", "call_id", F.lit(1).alias("part"), call.alias("line"), "problems",
                         F.coalesce("answered", F.lit(False)).alias("answered"))
    given = linked.where("answered").select("conv_id", "turn", "level", "call_id", F.lit(2).alias("part"), result.alias("line"),
                                            F.lit(None).cast("array<string>").alias("problems"), F.lit(None).cast("boolean").alias("answered"))
    return said.union(made).union(given).orderBy("conv_id", "turn", "level", "call_id", "part", "line")
