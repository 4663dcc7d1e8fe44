"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls meet their results in a hash join on conversation and identifier. A call
may name an earlier call whose result it uses; its level is the number of
calls it rests on, found by doubling the distance looked back in each step, so
a chain of a thousand calls takes ten joins. Arguments are checked against the
tool's declared parameters. All steps are joins and column functions: no
conversation is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplystar.llm.scratch import checkpointed

CALL = ["conv_id", "call_id"]


def json_or_text(arguments: Column) -> Column:
    """Arguments as a variant: null ones as an empty object, those that aren't JSON as text."""
    quoted = F.try_parse_json(F.to_json(F.struct(arguments.alias("text"))))
    text = F.try_variant_get(quoted, "$.text", "variant")
    return F.coalesce(F.try_parse_json(F.coalesce(arguments, F.lit("{}"))), text)


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that use no other, else one more than the call used.

    ``calls`` has conv_id, call_id and uses, one row per call. Using a call
    that doesn't exist counts as using none. Calls in a circle, or resting on
    one, have a null level.
    """
    known = calls.select("conv_id", F.col("call_id").alias("uses"))
    linked = calls.where("uses is not null").select(*CALL, "uses").join(known, ["conv_id", "uses"])
    steps = checkpointed(
        calls.select(*CALL).join(linked, CALL, "left").select(*CALL, "uses", F.col("uses").isNotNull().cast("int").alias("level"))
    )
    waiting = steps.where("uses is not null").count()
    while waiting:
        back = steps.select(
            "conv_id", F.col("call_id").alias("uses"), F.col("uses").alias("further"), F.col("level").alias("more")
        )
        steps = checkpointed(
            steps.join(back, ["conv_id", "uses"], "left").select(
                *CALL, F.col("further").alias("uses"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
            )
        )
        left = steps.where("uses is not null").count()
        if left == waiting:
            break
        waiting = left
    return steps.select(*CALL, F.when(F.col("uses").isNull(), F.col("level")).alias("level"))


def _type_fits(declared: Column, found: Column) -> Column:
    whole, number = found == "BIGINT", found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return (
        F.when(declared == "integer", whole)
        .when(declared == "number", number)
        .when(declared == "string", found == "STRING")
        .when(declared == "boolean", found == "BOOLEAN")
        .when(declared == "object", found.startswith("OBJECT"))
        .when(declared == "array", found.startswith("ARRAY"))
        .otherwise(F.lit(False))
    )


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts.

    ``parameters`` is an array of (name, type, required). Arguments that are
    null count as an empty object.
    """
    text = F.coalesce(arguments, F.lit("{}"))
    value = F.try_parse_json(text)
    keys = F.json_object_keys(text)
    values = F.from_json(text, "map<string,variant>")  # a name may hold any character, so it can't be part of a path

    def check(p: Column) -> Column:
        given = F.array_contains(keys, p["name"])
        found = F.schema_of_variant(F.try_element_at(values, p["name"]))
        return (
            F.when(~given & p["required"], F.concat(F.lit("missing "), p["name"]))
            .when(given & ~F.coalesce(_type_fits(p["type"], found), F.lit(False)), F.concat(F.lit("type of "), p["name"]))
        )

    unknown = F.transform(
        F.array_except(keys, F.transform(parameters, lambda p: p["name"])), lambda k: F.concat(F.lit("unknown "), k)
    )
    declared = F.filter(F.transform(parameters, check), lambda x: x.isNotNull())
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(value.isNull() | keys.isNull(), F.array(F.lit("not a JSON object")))
        .otherwise(F.sort_array(F.concat(declared, unknown)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, level, faults, answered, message), one row per distinct call.

    ``calls`` has conv_id, call_id, turn, tool, arguments (JSON text) and uses
    (the call_id whose result it needs, or null); ``results`` has conv_id,
    call_id, turn and content; ``schemas`` has tool, parameter, type and
    required, one row per parameter. Sorting a conversation by level puts each
    call after those it needs. ``message`` is the call with its result as
    canonical JSON; null arguments are an empty object, and arguments that are
    no JSON stay text.

    Of several calls or results with one identifier the first by turn counts,
    then the smallest by content. Calls without conversation or identifier
    can't be linked and are left out; so are results without a call. Other
    columns are ignored.
    """
    first_call = F.min(F.struct("turn", "tool", "arguments", "uses")).alias("c")
    calls = calls.where("conv_id is not null and call_id is not null").groupBy(*CALL).agg(first_call).select(*CALL, "c.*")
    answers = results.groupBy(*CALL).agg(F.min(F.struct("turn", "content")).alias("answer"))
    parameter = F.struct(F.col("parameter").alias("name"), "type", F.coalesce("required", F.lit(False)).alias("required"))
    declared = schemas.where("parameter is not null").groupBy("tool").agg(F.sort_array(F.collect_set(parameter)).alias("parameters"))
    linked = (
        calls.join(call_levels(calls), CALL)
        .join(answers, CALL, "left")
        .join(declared, "tool", "left")
    )
    # the names of these fields are in alphabetical order, and so are the keys of all objects below them
    message = F.to_json(
        F.struct(
            json_or_text(F.col("arguments")).alias("arguments"),
            F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("answer.content").alias("result"),
        )
    )
    return linked.select(
        *CALL, "level", argument_faults(F.col("arguments"), F.col("parameters")).alias("faults"),
        F.col("answer").isNotNull().alias("answered"), message.alias("message"),
    )
