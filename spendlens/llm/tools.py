"""Tool calls of chat transcripts, linked to their results for training.

A call names a tool and has arguments, a JSON object; an argument ``"$id"``
stands for the result of the call ``id`` of the same conversation.  Calls and
results are joined by identifier, ordered so that each call follows those it
refers to, checked against the tools' parameters, and written as canonical JSON:
keys in order, no white space, numbers in their shortest form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import saved

KEY = ["conv_id", "call_id"]
#: What the type of a JSON value begins with, by the name of a parameter's type.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def chains(single: DataFrame) -> DataFrame:
    """For calls that refer to one other (conv_id, call_id, ``needs``): the first
    call down the line that doesn't, as ``needs``, and the ``steps`` to it.

    Every round doubles the distance that has been covered.  Calls that lead into
    a circle never arrive; they are what is left, and left out, once a round no
    longer lowers the number of calls under way.
    """
    at, under_way = single.withColumns({"steps": F.lit(1).cast("long"), "more": F.lit(True)}), None
    while True:
        ahead = at.select("conv_id", F.col("call_id").alias("needs"), F.col("needs").alias("next"), F.col("steps").alias("further"))
        at = saved(at.join(ahead, ["conv_id", "needs"], "left").select(
            *KEY, F.coalesce("next", "needs").alias("needs"), (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("more"),
        ))
        left = at.where("more").count()
        if left in (0, under_way):
            return at.where("NOT more").drop("more")
        under_way = left


def depths(calls: DataFrame) -> DataFrame:
    """Calls (conv_id, call_id, ``refers``) with their ``depth``: 0 if they refer
    to no other call of the conversation, else one more than the deepest of
    these. Calls in a circle of references, or behind one, are left out.

    Lines of calls with one reference each are shortened first, so the number of
    rounds grows only with the levels of calls that have several."""
    on = ["conv_id", "needs"]
    known = calls.select(*KEY).distinct()
    needs = calls.select(*KEY, F.explode(F.array_distinct("refers")).alias("needs")).join(known.withColumnRenamed("call_id", "needs"), on, "left_semi")
    needs = saved(needs.groupBy(*KEY).agg(F.collect_list("needs").alias("needs")))
    lines = chains(needs.where(F.size("needs") == 1).select(*KEY, F.col("needs")[0].alias("needs")))
    ends = lines.select("conv_id", F.col("call_id").alias("needs"), F.col("needs").alias("end"), "steps")
    waiting = needs.where(F.size("needs") > 1).select(*KEY, F.explode("needs").alias("needs")).join(ends, on, "left")
    waiting = waiting.select(
        *KEY, F.coalesce("end", "needs").alias("needs"), (1 + F.coalesce("steps", F.lit(0))).alias("steps"), F.lit(None).cast("long").alias("reached")
    )
    done = ready = saved(known.join(needs, KEY, "left_anti").withColumn("depth", F.lit(0).cast("long")))
    while not waiting.isEmpty():
        waiting = saved(waiting.join(ready.withColumnRenamed("call_id", "needs"), on, "left").select(
            *KEY, "needs", "steps", F.coalesce("reached", F.col("depth") + F.col("steps")).alias("reached")
        ))
        ready = waiting.groupBy(*KEY).agg(F.max("reached").alias("depth"), F.count_if(F.col("reached").isNull()).alias("open"))
        ready = saved(ready.where("open = 0").drop("open"))
        if ready.isEmpty():
            break
        done, waiting = done.unionByName(ready), waiting.join(ready, KEY, "left_anti")
    on_lines = lines.join(done.withColumnRenamed("call_id", "needs"), on).select(*KEY, (F.col("depth") + F.col("steps")).alias("depth"))
    return done.unionByName(on_lines).withColumn("depth", F.col("depth").cast("int"))


def unknown_references(calls: DataFrame) -> DataFrame:
    """Calls that refer to identifiers without a call in their conversation, with
    these as ``unknown``."""
    needs = calls.select(*KEY, F.explode(F.array_distinct("refers")).alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("needs"))
    return needs.join(known, ["conv_id", "needs"], "left_anti").groupBy(*KEY).agg(F.sort_array(F.collect_list("needs")).alias("unknown"))


def once(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The first row of every identifier, and all other different rows with
    their ``fault``: the identifier is repeated or missing."""
    rows = rows.select(*KEY, *order)
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    by_key, row = Window.partitionBy(*KEY).orderBy(*order), F.struct(*order)
    placed = rows.where(named).withColumns({"place": F.row_number().over(by_key), "same": F.lag(row).over(by_key).eqNullSafe(row)})
    placed = saved(placed.where("NOT same"))
    repeated = placed.where("place > 1").select(*KEY, *order, F.lit("repeated identifier").alias("fault"))
    missing = rows.where(~named).distinct().withColumn("fault", F.lit("no identifier"))
    return placed.where("place = 1").select(*KEY, *order), repeated.unionByName(missing)


def problem(arguments: Column, keys: Column, parameters: Column, unknown: Column) -> Column:
    """The first thing wrong with a call's arguments, or null. A reference may
    stand for a value of any type, unless it is one of the ``unknown``."""

    def fits(p: Column) -> Column:
        value = F.call_function("try_variant_get", arguments, F.concat(F.lit("$['"), p["name"], F.lit("']")), F.lit("variant"))
        kind, text = F.schema_of_variant(value), F.to_json(value)
        types = F.lit("^$")
        for name, starts in TYPES.items():
            types = F.when(p["type"] == name, f"^({starts})").otherwise(types)
        refers = F.regexp_extract(text, r'^"\$([^"\\]+)"$', 1)
        refers = (refers != "") & ~F.array_contains(unknown, refers)
        absent = ~F.coalesce(F.array_contains(keys, p["name"]), F.lit(False))
        return F.when(absent, ~p["required"]).otherwise(F.coalesce(F.regexp_like(kind, types) | refers, F.lit(False)))

    wrong = F.transform(F.filter(parameters, lambda p: ~fits(p)), lambda p: p["name"])
    extra = F.array_except(keys, F.transform(parameters, lambda p: p["name"]))
    return (
        F.when(parameters.isNull(), "unknown tool")
        .when(keys.isNull(), "arguments are no JSON object")
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong or missing: "), F.array_join(F.array_sort(wrong), ", ")))
        .when(F.size(extra) > 0, F.concat(F.lit("not a parameter: "), F.array_join(F.array_sort(extra), ", ")))
        .when(F.size(unknown) > 0, F.concat(F.lit("refers to no call: "), F.array_join(unknown, ", ")))
    )


def json_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, else null."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == "#end"
    value = F.try_variant_get(pair, "$[0]", "variant")
    return F.when(whole & F.try_variant_get(pair, "$[2]", "variant").isNull() & F.schema_of_variant(value).startswith("OBJECT"), value)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result without a call.

    ``calls`` has conv_id, call_id, turn, name and arguments (text); ``results``
    has conv_id, call_id, turn and content; ``tools`` has name and parameters,
    an array of (name, type, required).  The result has conv_id, call_id, turn,
    ``depth``, ``problem`` (null if all is well) and ``message``, the canonical
    JSON of id, name, arguments and result.  Ordered by conv_id, depth, turn and
    call_id, every call follows those it refers to.

    Repeated rows count once.  Of several calls, or results, with one identifier
    the earliest is linked, and the smallest text among those of one turn; the
    others, and those without an identifier or conversation, are rows with that
    problem.  The depth is null for these, for calls in a circle of references and
    for results without a call.
    """
    calls, other_calls = once(calls, ["turn", "name", "arguments"])
    results, other_results = once(results, ["turn", "content"])
    value = json_object(F.col("arguments"))
    calls = calls.withColumn("value", value).withColumn("given", F.to_json("value"))
    refers = F.regexp_extract_all("given", F.lit(r'(?<!\\)"\$([^"\\]+)"(?!:)'), F.lit(1))
    calls = saved(calls.drop("value").withColumn("refers", F.coalesce(refers, F.array().cast("array<string>"))))
    answers = results.select(*KEY, F.col("turn").alias("answered"), "content", F.lit(True).alias("has"))
    linked = calls.withColumn("called", F.lit(True)).join(answers, KEY, "full").join(depths(calls), KEY, "left")
    linked = linked.join(unknown_references(calls), KEY, "left")
    linked = linked.join(tools.select("name", "parameters"), "name", "left")
    value = F.try_parse_json("given")
    reason = (
        F.when(F.col("called").isNull(), "result without a call")
        .otherwise(F.coalesce(
            problem(value, F.json_object_keys("given"), F.col("parameters"), F.coalesce("unknown", F.array().cast("array<string>"))),
            F.when(F.col("depth").isNull(), "refers to itself"),
            F.when(F.col("has").isNull(), "no result"),
        ))
    )

    def message(value: Column, name: Column, content: Column) -> Column:
        return F.to_json(F.struct(value.alias("arguments"), F.col("call_id").alias("id"), name.alias("name"), content.alias("result"))).alias("message")

    def faulty(rows: DataFrame, *parts: Column) -> DataFrame:
        return rows.select(*KEY, "turn", F.lit(None).cast("int").alias("depth"), F.col("fault").alias("problem"), message(*parts))

    no_value, no_text = F.try_parse_json(F.lit(None).cast("string")), F.lit(None).cast("string")
    whole = linked.select(
        *KEY, F.coalesce("turn", "answered").alias("turn"), "depth", reason.alias("problem"), message(value, F.col("name"), F.col("content"))
    )
    return (
        whole.unionByName(faulty(other_calls, json_object(F.col("arguments")), F.col("name"), no_text))
        .unionByName(faulty(other_results, no_value, no_text, F.col("content")))
    )
