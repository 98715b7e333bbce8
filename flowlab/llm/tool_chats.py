"""Format chats with tool calls: link calls to results, check arguments and write canonical JSON, all in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Turn chats into ordered JSON lines, one for each message, tool call and tool result.

    `messages` has a row per message: ``conv_id, turn, role, text``, ``tool_calls`` (an array of structs with
    ``id, name, arguments``, the last as JSON text) and, on messages that give a tool's result, ``tool_call_id``.
    `tools` has a row per tool: ``name`` and ``parameters``, an array of structs with ``name, type, required``.
    Types are those of JSON schemas: string, integer, number, boolean, array and object. Other columns are ignored.

    Returns ``conv_id, turn, call, step, result_turn, line, problems``. Sorting a chat by ``turn, call, step,
    result_turn`` puts every message before its calls and every call before its results, in whatever order they
    were recorded: ``turn`` is that of the message that made the call, ``call`` counts the message's calls from
    1, and ``step`` is 0 for messages, 1 for calls and 2 for results. Chats stay spread over rows, so one of any
    length is never gathered in a task.

    ``line`` is canonical JSON: keys sorted, no white space, null fields left out, numbers in one form.
    ``problems`` lists what is wrong with a call or result: an unknown tool, arguments that are no JSON object,
    that are missing, unexpected or of a wrong type, a repeated id, a call without result and a result without
    call. Such rows stay in place. A result belongs to the first call with its id; without one it stands at its
    own turn. Null ids match nothing. If `tools` repeats a name, one of its rows is used. Repeated messages give
    repeated lines.
    """
    results = messages.where(F.col("tool_call_id").isNotNull()).select(
        "conv_id", F.col("turn").alias("result_turn"), F.col("text").alias("output"), F.col("tool_call_id").alias("id"))
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "of")).select(
        "conv_id", "turn", (F.col("at") + 1).alias("call"), "of.id", "of.name", "of.arguments")
    first = (calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "call")).alias("first")))
    answered = results.groupBy("conv_id", "id").agg(F.count("*").alias("answers"))
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"), F.lit(True).alias("known"))

    calls = (calls.join(first, ["conv_id", "id"], "left").join(answered, ["conv_id", "id"], "left").join(known, "name", "left")
             .withColumn("json", F.try_parse_json("arguments"))
             .withColumn("given", F.expr("try_cast(json as map<string, variant>)")))
    again = F.struct("turn", "call") != F.col("first")
    call_lines = _lines(calls, 1, F.struct(F.coalesce("json", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
                                           "id", "name", F.lit("call").alias("type")),
                        _when(F.col("known").isNull(), "unknown tool"),
                        F.when(F.col("known"), _argument_problems()),
                        _when(again, "repeated id"), _when(F.col("answers").isNull(), "no result"))
    linked = results.join(first, ["conv_id", "id"], "left")
    result_lines = _lines(linked.select("*", F.coalesce("first.turn", "result_turn").alias("turn"),
                                        F.coalesce("first.call", F.lit(0)).alias("call")),
                          2, F.struct("id", "output", F.lit("result").alias("type")), _when(F.col("first").isNull(), "no call"))
    texts = messages.where(F.col("tool_call_id").isNull()).withColumn("call", F.lit(0))
    text_lines = _lines(texts, 0, F.struct(F.col("text").alias("content"), "role", F.lit("message").alias("type")))
    return text_lines.unionByName(call_lines).unionByName(result_lines)


def _lines(rows: DataFrame, step: int, line: Column, *problems: Column) -> DataFrame:
    result_turn = F.col("result_turn") if step == 2 else F.lit(None).cast(rows.schema["turn"].dataType)
    none = F.array().cast("array<string>")
    return rows.select("conv_id", "turn", "call", F.lit(step).alias("step"), result_turn.alias("result_turn"),
                       F.to_json(line).alias("line"), F.concat(none, *[F.coalesce(p, none) for p in problems]).alias("problems"))


def _when(condition: Column, problem: str) -> Column:
    return F.when(condition, F.array(F.lit(problem)))


def _argument_problems() -> Column:
    """What is wrong with the arguments in ``given``, by the tool's ``parameters``."""
    parameters = F.coalesce("parameters", F.array().cast("array<struct<name:string,type:string,required:boolean>>"))
    value = lambda p: F.element_at("given", p["name"])
    has = lambda p: F.map_contains_key("given", p["name"])
    missing = F.filter(parameters, lambda p: p["required"] & ~has(p))
    mistyped = F.filter(parameters, lambda p: has(p) & ~_is_a(value(p), p["type"]))
    names = F.transform(parameters, lambda p: p["name"])
    unexpected = F.filter(F.map_keys("given"), lambda key: ~F.array_contains(names, key))
    told = lambda what, found: F.transform(found, lambda p: F.concat(F.lit(what), p["name"]))
    return F.when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(F.concat(
        told("missing argument ", missing), told("wrong type of argument ", mistyped),
        F.transform(unexpected, lambda key: F.concat(F.lit("unexpected argument "), key))))


def _is_a(value: Column, wanted: Column) -> Column:
    """Whether a JSON value has the wanted type; null has none."""
    found = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    kind = (F.when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "BIGINT", "integer")
            .when(found.isin("DECIMAL", "DOUBLE", "FLOAT"), "number").when(found == "ARRAY", "array").when(found == "OBJECT", "object"))
    return F.coalesce((kind == wanted) | ((kind == "integer") & (wanted == "number")), F.lit(False))
