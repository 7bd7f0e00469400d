"""Conversations with tool calls as ordered, checked, canonical JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwave.session import cut_lineage

CALL = "array<struct<id:string,name:string,arguments:map<string,variant>>>"
ID = ["conv_id", "call_id"]
CALL_KEY = [*ID, "nth"]  # of several calls with one id


def _kind(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.schema_of_variant(value)
    return (F.when(name.isin("STRING", "BOOLEAN"), F.lower(name)).when(name == "BIGINT", "integer")
            .when(name.rlike("^(DOUBLE|FLOAT|DECIMAL)"), "number").when(name.startswith("ARRAY"), "array")
            .when(name.startswith("OBJECT"), "object").otherwise("null"))


def _ordered(calls: DataFrame) -> DataFrame:
    """Add ``place`` and ``level`` so that every call comes after those it uses.

    A call that is ready takes the latest place of the calls it uses, and a
    level above theirs.  Calls in or behind a cycle, or that use an unknown
    call, stay where they are with a null level.  Of calls with one id, others use the first.
    """
    needs = cut_lineage(calls.select(*CALL_KEY, F.explode(F.array_distinct("uses")).alias("used")))
    waiting = cut_lineage(calls.select(*CALL_KEY, "turn", F.size(F.array_distinct("uses")).alias("n")))
    ready = waiting.where("n = 0").select(*CALL_KEY, F.col("turn").alias("place"), F.lit(0).alias("level"))
    ready = cut_lineage(ready)
    while True:
        known = ready.where("nth = 1").select("conv_id", F.col("call_id").alias("used"), "place", "level")
        met = needs.join(known, ["conv_id", "used"]).groupBy(*CALL_KEY).agg(
            F.count_distinct("used").alias("n"), F.max("place").alias("after"), F.max("level").alias("above"))
        new = cut_lineage(waiting.join(met, [*CALL_KEY, "n"]).join(ready, CALL_KEY, "left_anti").select(
            *CALL_KEY, F.greatest("turn", "after").alias("place"), (F.col("above") + 1).alias("level")))
        if new.isEmpty():
            return calls.join(ready, CALL_KEY, "left").withColumn("place", F.coalesce("place", "turn"))
        ready = cut_lineage(ready.unionByName(new))


def format_tool_chats(turns: DataFrame, schemas: DataFrame) -> DataFrame:
    """Turn conversations into one canonical JSON message for each turn or tool call.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  An assistant's text
    may be ``{"tool_calls": [{"id", "name", "arguments"}]}``, and a text of role
    ``tool`` is ``{"tool_call_id", "content"}``.  An argument ``"$id"`` stands for the
    result of call ``id`` of the same conversation.  ``schemas`` has a row for each
    parameter: ``name`` of the tool, ``parameter``, ``type`` (string, integer, number,
    boolean, array or object) and ``required``; a tool without parameters has one row
    with a null ``parameter``.

    The result has ``conv_id``, ``place``, ``level``, ``turn``, ``index`` (sorting by
    these gives the messages' order, results known before they are used),
    ``call_id``, ``problems`` and ``message``.  Problems are unknown tools, missing,
    unknown or mistyped arguments, calls without a result or in a cycle, and results
    without a call.  Where a conversation uses an id for several calls, their results
    follow in the same order; further results are messages of their own.  ``content``
    beside ``tool_calls`` is a message before the calls, also where their list is empty.
    Identical repeated turns count once; null texts are empty messages.  JSON keys are
    in order and without spaces.
    """
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    # Calls and results refer to their conversation, so a null id keeps its plain turns only.
    parsed = F.from_json(F.get_json_object("text", "$.tool_calls"), CALL)
    with_calls = turns.withColumn("calls", F.when(
        (F.col("role") == "assistant") & F.col("text").startswith("{") & F.col("conv_id").isNotNull(), parsed))
    calls = with_calls.where("calls is not null").select(
        "conv_id", "turn", F.posexplode("calls").alias("index", "call")).select(
        "conv_id", "turn", "index", F.coalesce("call.id", F.lit("")).alias("call_id"), "call.name",
        F.coalesce("call.arguments", F.expr(f"from_json('{{}}', 'map<string,variant>')")).alias("arguments"))
    named = F.transform(F.map_values("arguments"), lambda v: F.to_json(v))
    calls = calls.withColumns({
        "nth": F.row_number().over(Window.partitionBy(*ID).orderBy("turn", "index")),
        "uses": F.transform(F.filter(named, lambda v: v.startswith('"$')),
                            lambda v: F.substring(v, F.lit(3), F.length(v) - 3)),
        "kinds": F.map_from_entries(F.transform(F.map_entries("arguments"), lambda e: F.struct(
            e["key"], F.when(F.to_json(e["value"]).startswith('"$'), "result")
            .otherwise(_kind(e["value"])))))})
    is_result = (F.col("role") == "tool") & F.get_json_object("text", "$.tool_call_id").isNotNull() \
        & F.col("conv_id").isNotNull()
    results = turns.where(is_result).select(
        "conv_id", F.get_json_object("text", "$.tool_call_id").alias("call_id"),
        F.get_json_object("text", "$.content").alias("result"), F.col("turn").alias("result_turn"))
    results = results.withColumn("nth", F.row_number().over(Window.partitionBy(*ID).orderBy("result_turn", "result")))
    known = schemas.groupBy("name").agg(F.collect_list(F.when(
        F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))).alias("known"))
    linked = _ordered(calls.drop("arguments", "kinds")).select(*CALL_KEY, "place", "level")
    linked = (calls.join(linked, CALL_KEY).join(results, CALL_KEY, "full")
              .join(known, "name", "left"))

    def fits(p: Column) -> Column:
        kind = F.col("kinds")[p["parameter"]]
        return kind.isin("result") | (kind == p["type"]) | ((kind == "integer") & (p["type"] == "number"))

    none = F.array().cast("array<string>")
    names = F.transform("known", lambda p: p["parameter"])
    problems = F.when(F.col("turn").isNull(), F.array(F.lit("result without a call"))).otherwise(F.concat(
        F.when(F.col("known").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.concat(
            F.transform(F.filter("known", lambda p: p["required"] & F.col("kinds")[p["parameter"]].isNull()),
                        lambda p: F.concat(F.lit("missing "), p["parameter"])),
            F.transform(F.filter("known", lambda p: ~fits(p)),
                        lambda p: F.concat(F.lit("wrong type of "), p["parameter"])),
            F.transform(F.array_except(F.map_keys("kinds"), names), lambda k: F.concat(F.lit("unknown "), k)))),
        F.when(F.col("result_turn").isNull(), F.array(F.lit("no result"))).otherwise(none),
        F.when(F.col("level").isNull(), F.array(F.lit("uses a cycle or an unknown call"))).otherwise(none)))
    arguments = F.concat(F.lit("{"), F.array_join(F.transform(
        F.array_sort(F.map_keys("arguments")), lambda k: F.concat(
            F.regexp_extract(F.to_json(F.struct(k.alias("k"))), r'^\{"k":(.*)\}$', 1), F.lit(":"),
            F.to_json(F.col("arguments")[k]))), ","), F.lit("}"))
    call = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    tool_rows = linked.select(
        "conv_id", F.coalesce("place", "result_turn").alias("place"), F.coalesce("level", F.lit(0)).alias("level"),
        F.coalesce("turn", "result_turn").alias("turn"), F.coalesce("index", F.lit(0)).alias("index"),
        "call_id", F.array_sort(problems).alias("problems"), call.alias("message"))
    beside = F.when(F.col("calls").isNotNull(), F.get_json_object("text", "$.content"))
    told = with_calls.where(~F.coalesce(is_result, F.lit(False))).withColumn("beside", beside).where(
        "calls is null or size(calls) = 0 or beside is not null").withColumn(
        "text", F.when(F.col("calls").isNull(), F.col("text")).otherwise(F.coalesce("beside", F.lit(""))))
    plain = told.select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("level"), "turn", F.lit(-1).alias("index"),
        F.lit(None).cast("string").alias("call_id"), none.alias("problems"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("message"))
    return tool_rows.unionByName(plain)
