"""Linking the tool calls of chats to their results, as canonical JSON messages.

A call may need the results of earlier calls. Calls are joined to results and needs by
identifier, put in topological order by level, checked against the tools' parameter
schemas, and written as JSON with sorted keys, so that equal calls give equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored


def call_levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``(call_id, level)``: 0 for calls that need none, else one more than the highest they need.

    ``needs`` has ``call_id`` and ``needed_id``. Calls in a cycle, and calls that need
    one of those, have a null level. Needs that name no call are ignored. Each turn
    settles the calls whose needs are settled, so there are as many as levels.
    """
    ids = calls.select("call_id").distinct()
    open_needs = stored(needs.select("call_id", "needed_id").distinct()
                        .join(ids.select(F.col("call_id").alias("known")), F.col("needed_id") == F.col("known"), "left_semi"),
                        "open-needs")
    levels, level = [], 0
    waiting = stored(ids, "waiting-calls")
    while True:
        blocked = open_needs.select(F.col("call_id").alias("blocked")).distinct()
        ready = stored(waiting.join(blocked, F.col("call_id") == F.col("blocked"), "left_anti"), "ready-calls")
        if ready.isEmpty():
            break
        levels.append(ready.withColumn("level", F.lit(level)))
        done = ready.select(F.col("call_id").alias("done"))
        waiting = stored(waiting.join(done, F.col("call_id") == F.col("done"), "left_anti"), "waiting-calls")
        open_needs = stored(open_needs.join(done, F.col("needed_id") == F.col("done"), "left_anti"), "open-needs")
        level += 1
    result = waiting.withColumn("level", F.lit(None).cast("int"))
    for settled in levels:
        result = result.unionByName(settled)
    return result


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(call_id, problems)`` for calls whose ``arguments`` do not fit their tool's parameters.

    ``schemas`` has one row per parameter: ``tool, parameter, type`` (a JSON schema type)
    and ``required``.
    """
    given = calls.select("call_id", "tool", F.explode(F.coalesce(
        F.from_json("arguments", "map<string, variant>"), F.create_map().cast("map<string, variant>")))
        .alias("name", "value"))
    kind = F.schema_of_variant("value")
    text = F.col("value").cast("string")
    # As in JSON schemas, a number without a fraction is an integer however it is written.
    whole = F.when(kind == "DOUBLE", text.cast("double") % 1 == 0).otherwise(text.rlike(r"^-?\d+(\.0+)?$"))
    json_type = (F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & whole, "integer").when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
                 .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                 .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("null"))
    rules = schemas.select(F.col("tool").alias("of_tool"), "parameter", "type", "required")
    typed = given.select("call_id", "tool", "name", json_type.alias("given"))
    wrong = (typed.join(rules, (F.col("tool") == F.col("of_tool")) & (F.col("name") == F.col("parameter")), "left")
             .where(F.col("type").isNull() | ~((F.col("type") == F.col("given"))
                                               | ((F.col("type") == "number") & (F.col("given") == "integer"))))
             .select("call_id", F.concat(F.when(F.col("type").isNull(), "unknown ").otherwise("wrong type "), "name")
                     .alias("problem")))
    asked = (calls.select(F.col("call_id").alias("asked_id"), "tool")
             .join(rules.where("required"), F.col("tool") == F.col("of_tool")).select("asked_id", "parameter"))
    missing = (asked.join(typed, (F.col("asked_id") == F.col("call_id")) & (F.col("parameter") == F.col("name")), "left_anti")
               .select(F.col("asked_id").alias("call_id"), F.concat(F.lit("missing "), "parameter").alias("problem")))
    return (wrong.unionByName(missing).groupBy("call_id")
            .agg(F.array_sort(F.collect_set("problem")).alias("problems")))


def canonical_numbers(json: Column) -> Column:
    """JSON text whose whole numbers have no ``.0``; strings stay as they are."""
    return F.regexp_replace(json, r'("(?:[^"\\]|\\.)*+")|(?<=\d)\.0(?=[,}\]])', "$1")


def link_tool_calls(calls: DataFrame, results: DataFrame, needs: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, level, problems, linked, message``.

    Takes ``calls (conv_id, call_id, tool, arguments)``, ``results (conv_id, call_id, content)``
    and ``needs (conv_id, call_id, needed_id)``. Identifiers count within a conversation only.
    Sorted by level and ``call_id``, a conversation's messages respect all needs.
    ``message`` is the call with its result. Arguments that are no JSON object have the
    problem "not an object" and are written as null. A call without a result is not
    ``linked``; of several results the smallest text counts, and of several calls with one
    identifier the first by tool and arguments. Calls without an identifier are left out.
    """
    def within(id_column: str) -> Column:
        """An identifier together with its conversation."""
        return F.when(F.col(id_column).isNotNull(), F.to_json(F.struct("conv_id", F.col(id_column).alias("id"))))

    calls = stored(calls.where("call_id is not null").groupBy("conv_id", F.col("call_id").alias("id"))
                   .agg(F.min(F.struct("tool", "arguments")).alias("call"))
                   .select("conv_id", "id", F.to_json(F.struct("conv_id", "id")).alias("call_id"), "call.*"), "tool-calls")
    results = results.select(within("call_id").alias("call_id"), "content")
    needs = needs.select(within("call_id").alias("call_id"), within("needed_id").alias("needed_id"))
    parsed = F.try_parse_json("arguments")
    answers = results.groupBy(F.col("call_id").alias("answered")).agg(F.min("content").alias("content"))
    levels = call_levels(calls, needs).withColumnRenamed("call_id", "levelled")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    checked = calls.withColumn("valid", is_object).withColumn("parsed", F.when(is_object, parsed))
    problems = argument_problems(checked.where("valid"), schemas).withColumnRenamed("call_id", "faulty")
    return (checked.join(answers, F.col("call_id") == F.col("answered"), "left")
            .join(levels, F.col("call_id") == F.col("levelled"))
            .join(problems, F.col("call_id") == F.col("faulty"), "left")
            .select("conv_id", F.col("id").alias("call_id"), "level",
                    F.when(~F.col("valid"), F.array(F.lit("not an object")))
                    .otherwise(F.coalesce("problems", F.array().cast("array<string>"))).alias("problems"),
                    F.col("answered").isNotNull().alias("linked"),
                    canonical_numbers(F.to_json(
                        F.struct(F.col("parsed").alias("arguments"), "id", F.col("content").alias("result"), "tool"),
                        {"ignoreNullFields": "false"})).alias("message")))
