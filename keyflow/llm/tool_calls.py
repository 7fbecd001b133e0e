"""Link tool calls in conversations with their results and write them as canonical JSON.

Calls and results are joined by conversation and call id.  A call may need the
results of others; its level is one above the highest of theirs, so ordering a
conversation by level, turn and id puts every call after what it needs.
Arguments are checked against the tool's JSON schema.  Each call becomes one line,
so a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import checkpointed

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
DEEPEST = 100


class _OutOfRange(ValueError):
    """A number that JSON allows but that can't be kept."""


def _number(read):
    def run(digits: str):
        try:
            value = read(digits)
        except ValueError as e:
            raise _OutOfRange from e
        if value in (float("inf"), float("-inf")):
            raise _OutOfRange
        return value

    return run


def _no_constant(name: str) -> None:
    raise ValueError(name)  # NaN and Infinity aren't JSON


def _depth(value: Any) -> int:
    """How many arrays and objects lie in each other, up to one more than ``DEEPEST``."""
    level, depth = [value], 0
    while depth <= DEEPEST and (level := [x for x in level if isinstance(x, (dict, list))]):
        level = [y for x in level for y in (x.values() if isinstance(x, dict) else x)]
        depth += 1
    return depth


def read_arguments(text: str | None) -> tuple[Any, str | None]:
    """The value of a JSON text and the fault that keeps it from being read.  No text is a null."""
    try:
        value = json.loads(text or "null", parse_constant=_no_constant, parse_float=_number(float), parse_int=_number(int))
    except _OutOfRange:
        return None, "arguments: number out of range"
    except ValueError:
        return None, "arguments: not JSON"
    except RecursionError:
        return None, "arguments: nested too deeply"
    return (None, "arguments: nested too deeply") if _depth(value) > DEEPEST else (value, None)


def canonical_json(value: Any) -> str:
    """One spelling for equal values: sorted keys, no spaces, whole numbers without a fraction, text unescaped.

    Only halves of a character pair, which no encoding can hold, stay escaped.
    """

    def plain(x: Any) -> Any:
        if isinstance(x, float) and x.is_integer() and abs(x) < 2**53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    line = json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return line.encode("utf-8", "backslashreplace").decode()


def _is_of(value: Any, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _TYPES.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer()


def schema_fault(value: Any, schema: Mapping | bool, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema (type, enum, required, properties, additionalProperties, items)."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical_json(value) not in map(canonical_json, schema["enum"]):
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if fault := schema_fault(value[name], known.get(name, others), f"{at}.{name}"):
                return fault
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value) if (f := schema_fault(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def _chain_starts(jumps: DataFrame, longest: int) -> DataFrame:
    """Follow chains of single needs to where they start, in steps that double: ``at`` and the ``steps`` to it.

    ``start`` is null while a call only points to the next one.  Chains that lead
    into a circle have no start and get no row.
    """
    done, moving = jumps.where("start IS NOT NULL"), jumps.where("start IS NULL")
    for _ in range(longest.bit_length()):
        if moving.isEmpty():
            break
        ahead = done.unionByName(moving).select(
            "conv_id", F.col("call_id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), F.col("start").alias("found"))
        moved = checkpointed(moving.join(ahead, ["conv_id", "at"]).select(
            "conv_id", "call_id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("found").alias("start")))
        done, moving = done.unionByName(moved.where("start IS NOT NULL")), moved.where("start IS NULL")
    return done


def call_levels(calls: DataFrame) -> DataFrame:
    """Level per (conv_id, call_id): 0 without needs, else one above the highest call needed.

    Needed ids that the conversation has no call for are ignored.  Calls that need
    each other in a circle, or need such a call, get no row.  A chain of calls that
    each need one other takes a number of turns that grows with the logarithm of its length;
    calls with several needs take one turn per level of such calls.
    """
    key = ["conv_id", "call_id"]
    ids = calls.select(*key).dropna().distinct()
    needs = checkpointed(calls.select(*key, F.explode("needs").alias("need")).distinct()
                         .join(ids.withColumnRenamed("call_id", "need"), ["conv_id", "need"]))
    counted = ids.join(needs.groupBy(*key).agg(F.count("*").alias("n"), F.min("need").alias("need")), key, "left")
    one = F.coalesce(F.col("n") == 1, F.lit(False))
    jumps = checkpointed(counted.select(
        *key, F.when(one, F.col("need")).otherwise(F.col("call_id")).alias("at"), one.cast("int").alias("steps"),
        F.when(~one, F.when(F.col("n").isNull(), "free").otherwise("several")).alias("start")))
    longest = jumps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    starts = _chain_starts(jumps, longest)
    levels = starts.where("start = 'free'").select(*key, F.col("steps").alias("level"))
    several = jumps.where("start = 'several'")
    if several.isEmpty():
        return levels

    above = starts.select("conv_id", F.col("call_id").alias("need"), "at", (F.col("steps") + 1).alias("above"), "start")
    waiting = needs.join(several.select(*key), key).join(above, ["conv_id", "need"], "left").select(
        *key, "at", "above", F.when(F.col("start") == "free", F.col("above")).alias("level"))
    found = []
    while True:
        waiting = checkpointed(waiting)
        ready = checkpointed(waiting.groupBy(*key).agg(F.count("*").alias("n"), F.count("level").alias("met"), F.max("level").alias("level"))
                             .where("n = met").select(*key, "level"))
        if ready.isEmpty():
            break
        found.append(ready)
        new = ready.select("conv_id", F.col("call_id").alias("at"), F.col("level").alias("reached"))
        waiting = waiting.join(ready, key, "left_anti").join(new, ["conv_id", "at"], "left").select(
            *key, "at", "above", F.coalesce("level", F.col("reached") + F.col("above")).alias("level"))
    for ready in found:
        reached = ready.select("conv_id", F.col("call_id").alias("at"), "level")
        after = starts.where("start = 'several'").join(reached, ["conv_id", "at"])
        levels = levels.unionByName(after.select(*key, (F.col("level") + F.col("steps")).alias("level")))
    return levels


def _lines(schemas: Mapping[str, Mapping]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, lines = [], []
            for row in batch.select(["call_id", "name", "arguments", "is_call", "has_result", "content", "level"]).to_pylist():
                value, fault = read_arguments(row["arguments"])
                if not row["is_call"]:
                    fault = "result without call"
                elif row["name"] not in schemas:
                    fault = "unknown tool"
                elif fault is None:
                    fault = schema_fault(value, schemas[row["name"]])
                if fault is None and row["level"] is None and row["call_id"] is not None:
                    fault = "needs itself"
                if fault is None and not row["has_result"]:
                    fault = "no result"
                status.append((fault or "ok").encode("utf-8", "backslashreplace").decode())
                lines.append(canonical_json({
                    "arguments": row["arguments"] if value is None else value, "id": row["call_id"], "name": row["name"], "result": row["content"]}))
            kept = batch.select(["conv_id", "level", "turn", "call_id"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(status, pa.string()), pa.array(lines, pa.string())],
                                             names=["conv_id", "level", "turn", "call_id", "status", "line"])

    return run


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, and per result without one: conv_id, level, turn, call_id, status and canonical JSON line.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and needs (ids);
    ``results`` has conv_id, turn, call_id and content.  If a call got several results,
    the earliest counts.  Rows with a null id are linked with nothing.  ``status`` is
    ``ok`` or the first fault found; the line is written either way.  Arguments that can't be
    read (no JSON, numbers out of range, more than ``DEEPEST`` levels) stand in it as text.
    """
    first = results.where("call_id IS NOT NULL AND conv_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("r"))
    lone = results.where("call_id IS NULL OR conv_id IS NULL").select("conv_id", "call_id", F.struct("turn", "content").alias("r"))
    key = ["conv_id", "call_id"]
    own = calls.select(*key, F.struct("turn", "name", "arguments").alias("c"))
    joined = own.join(first.unionByName(lone), key, "full").join(call_levels(calls), key, "left")
    rows = joined.select(
        "conv_id", "level", F.coalesce("c.turn", "r.turn").cast("bigint").alias("turn"), "call_id", "c.name", "c.arguments",
        F.col("c").isNotNull().alias("is_call"), F.col("r").isNotNull().alias("has_result"), "r.content")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(_lines(schemas), f"conv_id {kinds['conv_id']}, level int, turn bigint, call_id {kinds['call_id']}, status string, line string")
