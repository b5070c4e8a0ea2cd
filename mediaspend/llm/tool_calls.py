"""Chat transcripts with linked tool calls, as canonical JSON lines.

Calls and results are joined by conversation and call id, put in an order in
which no call comes before one whose result it uses, checked against the
parameters of their tool, and written as JSON with sorted keys and no blanks.
Every step is a DataFrame operation, and no conversation is ever gathered in one
place, so one that holds a third of all messages is spread like any other.

Inputs, any of which may be empty and have further columns:

* messages: ``conv_id``, ``turn``, ``role``, ``text``
* calls: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text),
  ``uses`` (ids of the calls whose results it needs; may be null)
* results: ``conv_id``, ``turn``, ``call_id``, ``content``
* tools: ``tool``, ``parameters`` (array of ``name``, ``type``, ``required``), with
  the types string, integer, number, boolean, array and object

Calls only need ordering within a turn, as turns are ordered already. When an id
was answered more than once, the first result by turn, then by content, stands with
its call, and the others in their own turns. Nothing is left out: calls and results
with faults are written too, with the faults named.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.session import stored

ID = ["conv_id", "call_id"]

# How the variant types of JSON values begin, for each parameter type.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def _argument_faults(values: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments: missing, of another type, or not
    among the tool's parameters."""
    kinds = F.create_map(*[
        x for name, starts in JSON_TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, starts)))
    ])

    def check(p: Column) -> Column:
        found = F.get(F.filter(values, lambda v: v["name"] == p["name"]), F.lit(0))
        return (
            F.when(found.isNull() & p["required"], F.concat(F.lit("missing:"), p["name"]))
            .when(found.isNotNull() & ~F.array_contains(F.element_at(kinds, p["type"]), found["type"]),
                  F.concat(F.lit("type:"), p["name"]))
        )

    known = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(
        F.filter(values, lambda v: ~F.array_contains(known, v["name"])), lambda v: F.concat(F.lit("unknown:"), v["name"])
    )
    return F.concat(F.array_compact(F.transform(parameters, check)), unknown)


def _circles(edges: DataFrame) -> DataFrame:
    """The calls that use themselves through others, without those that only wait
    for them: calls that no other one waits for are taken away until none is left.
    A call between two circles counts as part of them."""
    left, n = edges, edges.count()
    while True:
        used = left.select("conv_id", F.col("used").alias("call_id")).distinct()
        left, before = stored(left.join(used, ID, "left_semi").select(*ID, "used"), "tool_calls/circles"), n
        n = left.count()
        if n == before:
            return left.select(*ID).distinct().withColumn("inside", F.lit(True))


def _canonical(json: Column) -> Column:
    """JSON text in which whole numbers have no decimals, however they were
    written. Strings are matched first, so numbers inside them stay."""
    return F.regexp_replace(json, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+)\.0(?![0-9E])', "$1$2")


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``step`` and ``fault`` of every call that uses
    another; ``step`` is 0 for calls that can go first in their turn."""
    known = calls.groupBy(*ID).agg(F.min("turn").alias("turn"))
    uses = calls.select(*ID, "turn", F.explode("uses").alias("used")).where("used IS NOT NULL").distinct()
    used = known.select("conv_id", F.col("call_id").alias("used"), F.col("turn").alias("used_turn"))
    uses = stored(uses.join(used, ["conv_id", "used"], "left"), "tool_calls/uses")
    faults = uses.select(
        *ID, F.lit(0).alias("step"),
        F.when(F.col("used_turn").isNull(), F.concat(F.lit("unknown_use:"), "used"))
        .when(F.col("used_turn") > F.col("turn"), F.concat(F.lit("used_before_made:"), "used")).alias("fault"),
    ).where("fault IS NOT NULL")
    edges = uses.where("used_turn = turn").select(*ID, "used")
    found, step, n = faults, 0, edges.count()
    while n:
        # Calls that wait for none that waits itself have their step now.
        waiting = edges.select("conv_id", F.col("call_id").alias("used")).distinct()
        rest = stored(edges.join(waiting, ["conv_id", "used"], "left_semi").select(*ID, "used"), "tool_calls/waiting")
        step, before, n = step + 1, n, rest.count()
        if n == before:  # what is left waits for calls that wait for each other
            circle = _circles(edges)
            fault = F.when(F.col("inside"), F.lit("uses_itself"))
            stuck = edges.select(*ID).distinct().join(circle, ID, "left")
            after = F.when(F.col("inside"), F.lit(step)).otherwise(F.lit(step + 1))
            found = found.unionByName(stuck.select(*ID, after.alias("step"), fault.alias("fault")))
            break
        ready = edges.select(*ID).distinct().join(rest.select(*ID).distinct(), ID, "left_anti")
        found = found.unionByName(ready.select(*ID, F.lit(step).alias("step"), F.lit(None).cast("string").alias("fault")))
        edges = rest
    return found.groupBy(*ID).agg(F.max("step").alias("step"), F.array_sort(F.collect_set("fault")).alias("use_faults"))


def format_chat(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, call and result: ``conv_id``, ``turn``, ``step``,
    ``part`` (0 message, 1 call, 2 result), ``call_id``, ``faults`` and ``json``.
    ``conv_id``, ``turn``, ``step``, ``part``, ``call_id`` and ``json`` order the transcript."""
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses")
    answers = results.groupBy(*ID).agg(
        F.min(F.struct("turn", "content")).alias("answer"), F.count("*").alias("n_answers")
    )
    ids = calls.groupBy(*ID).agg(F.count("*").alias("n_calls"), F.min(F.struct("turn", "tool")).alias("made"))
    arguments = F.expr("coalesce(try_parse_json(arguments), CAST(arguments AS VARIANT))")  # broken JSON stays as text
    values = F.expr(
        "transform(map_entries(try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')), "
        "e -> named_struct('name', e.key, 'type', regexp_extract(schema_of_variant(e.value), '^[A-Z]+', 0)))"
    )
    linked = (
        calls.join(tools.select("tool", "parameters"), "tool", "left")
        .join(ids.select(*ID, "n_calls"), ID, "left")
        .join(answers, ID, "left")
        .join(_steps(calls), ID, "left")
        .withColumn("values", values)
    )
    faults = F.concat(
        F.when(F.col("call_id").isNull(), F.array(F.lit("no_id"))).otherwise(F.array()),
        F.when(F.col("n_calls") > 1, F.array(F.lit("repeated_id"))).otherwise(F.array()),
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown_tool"))).otherwise(F.array()),
        F.when(F.col("values").isNull(), F.array(F.lit("bad_arguments")))
        .when(F.col("parameters").isNull(), F.array())
        .otherwise(_argument_faults(F.col("values"), F.col("parameters"))),
        F.when(F.col("n_answers").isNull(), F.array(F.lit("no_result"))).otherwise(F.array()),
        F.coalesce("use_faults", F.array()),
    )
    none = F.array().cast("array<string>")
    said = messages.select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        none.alias("faults"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    made = linked.select(
        "conv_id", "turn", F.coalesce("step", F.lit(0)).alias("step"), F.lit(1).alias("part"), "call_id",
        faults.alias("faults"),
        _canonical(F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "tool"))).alias("json"),
    )
    steps = linked.groupBy(*ID).agg(F.max("step").alias("step"))
    known = answers.join(ids.select(*ID, "made"), ID, "left").join(steps, ID, "left")
    is_first = F.struct("turn", "content").eqNullSafe(F.col("answer"))
    answered = results.select(*ID, "turn", "content").join(known, ID, "left").select(
        "conv_id",
        F.when(is_first, F.coalesce("made.turn", "turn")).otherwise(F.greatest("made.turn", "turn")).alias("turn"),
        F.coalesce("step", F.lit(0)).alias("step"), F.lit(2).alias("part"), "call_id",
        F.concat(
            F.when(F.col("made").isNull(), F.array(F.lit("no_call"))).otherwise(F.array()),
            F.when(F.col("n_answers") > 1, F.array(F.lit("repeated_result"))).otherwise(F.array()),
        ).alias("faults"),
        F.to_json(
            F.struct("content", F.col("call_id").alias("id"), F.col("made.tool").alias("tool"))
        ).alias("json"),
    )
    return said.unionByName(made).unionByName(answered)
