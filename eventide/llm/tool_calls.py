"""Tool calls of chat logs: linked to their results, put in order, checked and serialised."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import shared_root

_TYPES = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: _is_number(v) and v == int(v),
    "number": lambda v: _is_number(v),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}
# Keyword, the values it applies to, and what a value has to hold to.
_LIMITS = {
    "enum": (lambda v: True, lambda v, options: any(_equal(v, o) for o in options)),
    "const": (lambda v: True, lambda v, other: _equal(v, other)),
    "minimum": (lambda v: _is_number(v), lambda v, limit: v >= limit),
    "maximum": (lambda v: _is_number(v), lambda v, limit: v <= limit),
    "exclusiveMinimum": (lambda v: _is_number(v), lambda v, limit: v > limit),
    "exclusiveMaximum": (lambda v: _is_number(v), lambda v, limit: v < limit),
    "minLength": (_TYPES["string"], lambda v, limit: len(v) >= limit),
    "maxLength": (_TYPES["string"], lambda v, limit: len(v) <= limit),
    "minItems": (_TYPES["array"], lambda v, limit: len(v) >= limit),
    "maxItems": (_TYPES["array"], lambda v, limit: len(v) <= limit),
}
_PARTS = {"type", "required", "properties", "additionalProperties", "items"}
# Keywords that describe a value and don't limit it.
_NOTES = {"title", "description", "default", "examples", "deprecated", "$schema", "$id", "$comment"}


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _equal(a: object, b: object) -> bool:
    """JSON equality: 1 equals 1.0 but not true."""
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_equal, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_equal(v, b[k]) for k, v in a.items())
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def canonical_json(value: object) -> str:
    """One spelling per JSON value: sorted keys, no spaces, characters unescaped."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _unique_keys(pairs: list[tuple[str, object]]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def schema_problem(value: object, schema: object, at: str = "arguments") -> str | None:
    """The first breach of a JSON schema, or the first of its keywords that isn't supported."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    if not isinstance(schema, dict):
        return f"{at}: schema not supported"
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    unknown = sorted(schema.keys() - _LIMITS.keys() - _PARTS - _NOTES) or [k for k in kinds if k not in _TYPES]
    if unknown:
        return f"{at}: {unknown[0]} in schema not supported"
    if kinds and not any(_TYPES[k](value) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    for keyword, (applies, holds) in _LIMITS.items():
        if keyword in schema and applies(value) and not holds(value, schema[keyword]):
            return f"{at}: breaks {keyword}"
    inner = []
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        missing = [k for k in schema.get("required", []) if k not in value]
        if missing:
            return f"{at}: {missing[0]} is missing"
        inner = [(f"{at}.{k}", value[k], known.get(k, others)) for k in sorted(value)]
    elif isinstance(value, list):
        inner = [(f"{at}[{i}]", v, schema.get("items", True)) for i, v in enumerate(value)]
    return next((p for where, v, s in inner if (p := schema_problem(v, s, where))), None)


def _message(call_id: str | None, tool: str | None, arguments: str | None, schema: str | None) -> tuple[str | None, str | None]:
    """The call as canonical JSON, or the problem that its arguments or its tool's schema have."""
    try:
        value = json.loads(arguments or "", object_pairs_hook=_unique_keys)
        message = canonical_json({"arguments": value, "id": call_id, "name": tool})
        message.encode()  # fails on half a character
    except (ValueError, RecursionError):
        return None, "arguments: not JSON"
    try:
        problem = schema_problem(value, json.loads(schema)) if schema else "unknown tool"
    except (ValueError, TypeError, AttributeError, RecursionError, OverflowError):
        problem = "schema not valid"
    return (None, problem.encode(errors="replace").decode()) if problem else (message, None)


@F.arrow_udf(T.StructType([T.StructField("message", T.StringType()), T.StructField("problem", T.StringType())]))
def _messages(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("message", pa.string()), ("problem", pa.string())])
    for batch in columns:
        yield pa.array([_message(*(v.as_py() for v in row)) for row in zip(*batch)], kind)


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: the longest chain of calls that must come before it, following ``needs``.

    Each pass doubles the distance looked back. Needs of unknown calls don't
    count; calls in or behind a circle have a null level.
    """
    shared_root(calls.sparkSession)
    # Calls are known by one value, which also tells a null conversation from others.
    node = lambda call_id: F.when(call_id.isNotNull(), F.to_json(F.array(F.col("conv_id").cast("string"), call_id)))
    named = calls.where("call_id is not null")
    ids = named.select("conv_id", "call_id", node(F.col("call_id")).alias("node")).distinct()
    links = named.select("conv_id", node(F.col("call_id")).alias("node"), F.explode("needs").alias("need"))
    links = links.select("node", node(F.col("need")).alias("next")).distinct()
    links = links.join(ids.select(F.col("node").alias("next")), "next", "left_semi").withColumn("level", F.lit(1))
    back = ids.select("node").join(links, "node", "left").select("node", "next", F.coalesce("level", F.lit(0)).alias("level")).checkpoint()
    # No chain is longer than its conversation has calls.
    longest = ids.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    left, reach = back.where("next is not null").count(), 1
    while left and reach <= longest:
        further = back.select(F.col("node").alias("next"), F.col("next").alias("beyond"), F.col("level").alias("more"))
        back = back.join(further, "next", "left").select(
            "node", F.col("beyond").alias("next"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
        )
        back = back.groupBy("node", "next").agg(F.max("level").alias("level")).checkpoint()
        left, reach = back.where("next is not null").count(), 2 * reach
    levels = back.groupBy("node").agg(F.when(F.count("next") == 0, F.max("level")).alias("level"))
    return ids.join(levels, "node").select("conv_id", "call_id", "level")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Tool calls with their results, in an order in which they can be replayed.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments``
    (JSON) and ``needs`` (a list of the calls whose results it uses, or null);
    ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``; ``schemas`` has ``tool`` and its JSON
    ``schema``. Identifiers hold within a conversation. Returns a row per call, and per result without a call or beyond its first, with ``level``,
    ``message`` and ``result`` (canonical JSON) and ``problem`` (null if none).
    Sorting a conversation by ``level``, ``turn`` and ``call_id`` puts calls after
    all that they need.

    Of several results of a call the first by turn and content counts; the others are reported. Calls
    without an id find no result. Bad arguments, unknown tools, missing results, results before their
    call and circular needs are reported, not dropped; repeated calls stay
    repeated; empty tables give what the others hold.
    """
    # Equal results are counted, so that a call with very many of them needs no single task.
    counted = results.groupBy("conv_id", "call_id", "turn", "content").agg(F.count("*").alias("times"))
    first = counted.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    first = first.select(F.col("conv_id").alias("answered_in"), F.col("call_id").alias("answered"), "answer", F.lit(True).alias("has_result"))
    levels = dependency_levels(calls).select(F.col("conv_id").alias("level_in"), F.col("call_id").alias("level_of"), "level")
    tools = schemas.groupBy("tool").agg(F.min("schema").alias("schema"))
    checked = (
        calls.select("conv_id", "turn", "call_id", "tool", "arguments")
        .join(tools, "tool", "left")
        .join(levels, F.col("conv_id").eqNullSafe(F.col("level_in")) & (F.col("call_id") == F.col("level_of")), "left")
        .withColumn("call", _messages("call_id", "tool", "arguments", "schema"))
        .withColumn("has_call", F.lit(True))
        .join(first, F.col("conv_id").eqNullSafe(F.col("answered_in")) & (F.col("call_id") == F.col("answered")), "full")
    )
    result = F.to_json(F.struct(F.coalesce("answer.content", F.lit("")).alias("content"), F.col("answered").alias("id")))
    problem = F.coalesce(
        F.when(F.col("has_call").isNull(), "result without a call"),
        F.col("call.problem"),
        F.when(F.col("has_result").isNull(), "no result"),
        F.when(F.col("answer.turn") < F.col("turn"), "result before its call"),
        F.when(F.col("level").isNull() & F.col("call_id").isNotNull(), "circular needs"),
    )
    call_id = F.coalesce("call_id", "answered")
    linked = checked.select(
        F.coalesce("conv_id", "answered_in").alias("conv_id"),
        F.coalesce("turn", "answer.turn").alias("turn"),
        call_id.alias("call_id"),
        "level",
        F.col("call.message").alias("message"),
        F.when(F.col("has_result"), result).alias("result"),
        problem.alias("problem"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("answered_in")) & F.col("call_id").eqNullSafe(F.col("answered"))
    is_first = F.struct("turn", "content").eqNullSafe(F.col("answer")).cast("int")
    surplus = counted.join(first, same).withColumn("more", F.col("times") - is_first).where("more > 0")
    return linked.unionByName(
        surplus.select("*", F.explode(F.expr("sequence(1L, more)"))).select(
            "conv_id",
            "turn",
            "call_id",
            F.lit(None).cast("int").alias("level"),
            F.lit(None).cast("string").alias("message"),
            F.to_json(F.struct(F.coalesce("content", F.lit("")).alias("content"), F.col("call_id").alias("id"))).alias("result"),
            F.when(F.col("call_id").isNull(), "result without a call").otherwise("another result").alias("problem"),
        )
    )
