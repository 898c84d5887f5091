"""Linking tool calls with their results in chat transcripts.

A call is a turn of role ``call`` with ``{"id", "name", "arguments"}`` as its text,
a result one of role ``result`` with ``{"id", "content"}``. Results are joined to
calls by conversation and id, and each is placed right after its call.
"""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
#: Keyword: what it applies to, whether a value meets the keyword's number, and what to say if not.
BOUNDS = {
    "minimum": ("number", lambda v, n: v >= n, "less than"),
    "maximum": ("number", lambda v, n: v <= n, "more than"),
    "exclusiveMinimum": ("number", lambda v, n: v > n, "not more than"),
    "exclusiveMaximum": ("number", lambda v, n: v < n, "not less than"),
    "multipleOf": ("number", lambda v, n: math.isfinite(v) and Fraction(str(v)) % Fraction(str(n)) == 0, "not a multiple of"),
    "minLength": ("string", lambda v, n: len(v) >= n, "shorter than"),
    "maxLength": ("string", lambda v, n: len(v) <= n, "longer than"),
    "minItems": ("array", lambda v, n: len(v) >= n, "fewer items than"),
    "maxItems": ("array", lambda v, n: len(v) <= n, "more items than"),
    "minProperties": ("object", lambda v, n: len(v) >= n, "fewer properties than"),
    "maxProperties": ("object", lambda v, n: len(v) <= n, "more properties than"),
}
CHOICES = ("allOf", "anyOf", "oneOf")
NAMED = ("properties", "patternProperties", "$defs", "definitions")
OTHERS = {"type", "enum", "const", "pattern", "required", "additionalProperties", "items", "uniqueItems", "not", "$ref"}
NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$comment"}
#: Deeper nesting counts as malformed.
DEEPEST = 100


def has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, JSON_TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def comparable(value: object) -> object:
    """A hashable form that is equal for equal JSON values: 1 equals 1.0, but not true."""
    if isinstance(value, dict):
        return frozenset((k, comparable(v)) for k, v in value.items())
    if isinstance(value, list):
        return tuple(comparable(v) for v in value)
    return (bool, value) if isinstance(value, bool) else value


def referred(root: dict | bool, ref: str) -> dict | bool:
    """The part of a schema that a reference such as ``#/$defs/name`` means."""
    if not isinstance(ref, str) or (ref != "#" and not ref.startswith("#/")):
        raise ValueError(f"only references into the schema itself are supported, not {ref!r}")
    found = root
    for step in ref.split("/")[1:]:
        step = unquote(step).replace("~1", "/").replace("~0", "~")
        try:
            found = found[int(step) if isinstance(found, list) else step]
        except (KeyError, IndexError, TypeError, ValueError):
            raise ValueError(f"nothing is found at {ref}") from None
    return found


def check_schema(root: dict | bool) -> None:
    """Raises ``ValueError`` for a schema that ``argument_errors`` can't apply in full."""
    seen, waiting = set(), [root]

    def visit(schema: object, around: tuple[int, ...]) -> None:
        if isinstance(schema, bool):
            return
        if not isinstance(schema, dict):
            raise ValueError(f"not a schema: {schema!r}")
        if id(schema) in around:
            raise ValueError("a schema refers to itself for the same value")
        if id(schema) in seen:
            return
        seen.add(id(schema))
        if unknown := schema.keys() - BOUNDS.keys() - OTHERS - NOTES - {*CHOICES, *NAMED}:
            raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
        kinds = schema.get("type", [])
        if unknown := {*([kinds] if isinstance(kinds, str) else kinds)} - JSON_TYPES.keys():
            raise ValueError(f"unknown types: {', '.join(sorted(map(str, unknown)))}")
        for word in BOUNDS.keys() & schema.keys():
            if not has_type(schema[word], "number"):
                raise ValueError(f"{word} must be a number")
        for pattern in [*schema.get("patternProperties", {}), schema.get("pattern", "")]:
            try:
                re.compile(pattern)
            except re.error as wrong:
                raise ValueError(f"pattern {pattern!r}: {wrong}") from None
        waiting.extend(part for word in NAMED for part in schema.get(word, {}).values())
        waiting.extend(schema[word] for word in ("items", "additionalProperties") if word in schema)
        same_value = [part for word in CHOICES for part in schema.get(word, [])]
        same_value += [schema["not"]] if "not" in schema else []
        same_value += [referred(root, schema["$ref"])] if "$ref" in schema else []
        for part in same_value:
            visit(part, (*around, id(schema)))

    for schema in waiting:
        visit(schema, ())


def argument_errors(value: object, schema: dict | bool, path: str = "arguments", root: dict | bool | None = None) -> list[str]:
    """Where a value breaks a JSON schema that ``check_schema`` accepts. Patterns are Python's."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    root = schema if root is None else root
    errors = lambda part, value=value, path=path: argument_errors(value, part, path, root)
    if "type" in schema:
        kinds = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        if not any(has_type(value, kind) for kind in kinds):
            return [f"{path}: not of type {' or '.join(kinds)}"]
    allowed = [*([schema["enum"]] if "enum" in schema else []), *([[schema["const"]]] if "const" in schema else [])]
    found = [f"{path}: not an allowed value" for values in allowed if comparable(value) not in map(comparable, values)]
    for word, (kind, meets, wrong) in BOUNDS.items():
        if word in schema and has_type(value, kind) and not meets(value, schema[word]):
            found.append(f"{path}: {wrong} {schema[word]}")
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        found.append(f"{path}: doesn't match {schema['pattern']}")
    if isinstance(value, dict):
        known, patterns, others = schema.get("properties", {}), schema.get("patternProperties", {}), schema.get("additionalProperties", True)
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            parts = [known[name]] if name in known else []
            parts += [part for pattern, part in patterns.items() if re.search(pattern, name)]
            if not parts and others is False:
                found.append(f"{path}.{name}: unknown")
                continue
            for part in parts or [others]:
                found += errors(part, value[name], f"{path}.{name}")
    if isinstance(value, list):
        if schema.get("uniqueItems") and len({comparable(item) for item in value}) < len(value):
            found.append(f"{path}: repeated items")
        for n, item in enumerate(value):
            found += errors(schema.get("items", True), item, f"{path}[{n}]")
    for part in [*schema.get("allOf", []), *([referred(root, schema["$ref"])] if "$ref" in schema else [])]:
        found += errors(part)
    if "anyOf" in schema and all(errors(part) for part in schema["anyOf"]):
        found.append(f"{path}: matches no schema of anyOf")
    if "oneOf" in schema and (n := sum(not errors(part) for part in schema["oneOf"])) != 1:
        found.append(f"{path}: matches {n} schemas of oneOf")
    if "not" in schema and not errors(schema["not"]):
        found.append(f"{path}: matches the schema of not")
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys and no optional spaces."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parsed_object(text: str | None) -> dict | None:
    """The JSON object in a text, if it is one that can be written as JSON again.

    Half a surrogate pair, as in text that was cut off, numbers beyond the range of
    doubles, NaN, and more than ``DEEPEST`` levels of nesting make it malformed.
    """

    def finite(number: str) -> float:
        if abs(value := float(number)) == float("inf") or value != value:
            raise ValueError(number)
        return value

    try:
        found = json.loads(text or "", parse_float=finite, parse_constant=finite)
        level, depth = [found], 0
        while level:
            depth += 1
            level = [part for value in level if isinstance(value, (dict, list)) for part in (value.values() if isinstance(value, dict) else value)]
            if depth > DEEPEST:
                return None
        canonical(found).encode()
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def link_tool_calls(turns: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per turn of ``conv_id, turn, role, text``: ids, order, ``status`` and the canonical ``message``.

    ``tools`` maps a tool's name to the schema of its arguments; a schema with
    keywords that can't be checked raises ``ValueError``. Sorting by ``after``,
    ``step`` and ``turn`` within a conversation gives the topological order:
    ``after`` is the call's turn for a linked result, and the own turn otherwise;
    ``step`` is 1 for linked results, which may be stored before their call, and 0 otherwise.

    ``status`` is null for ordinary turns. A call is ``linked``, ``unanswered``,
    ``invalid`` (``errors`` says why) or ``malformed`` (no JSON object with an
    id); a result is ``linked``, ``orphan`` or ``malformed``. Of calls that
    repeat an id, the earliest takes the results. Null roles and texts are
    ordinary; null conversations link nothing. An empty table gives an empty one.
    """
    for name, schema in tools.items():
        try:
            check_schema(schema)
        except ValueError as wrong:
            raise ValueError(f"schema of tool {name}: {wrong}") from None
    tool_turn = F.coalesce(F.col("role").isin("call", "result"), F.lit(False))

    @F.pandas_udf("boolean")
    def well_formed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: parsed_object(t) is not None).astype(bool)

    call_id = F.when(well_formed(F.when(tool_turn, F.col("text"))), F.get_json_object("text", "$.id"))
    rows = turns.select("conv_id", "turn", "role", "text", call_id.alias("call_id"))
    tied = rows.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("role") == "call", F.col("turn"))).alias("called"), F.count(F.when(F.col("role") == "result", 1)).alias("results")
    )
    linked = rows.join(tied.hint("shuffle_hash"), ["conv_id", "call_id"], "left")

    @F.pandas_udf("errors array<string>, message string")
    def checked(role: pd.Series, text: pd.Series) -> pd.DataFrame:
        out = []
        for r, t in zip(role, text):
            errors, message = [], {"role": r, "content": t}
            if r in ("call", "result"):
                parsed = parsed_object(t)
                if parsed is None:
                    errors = ["not a JSON object"]
                else:
                    message = {"role": r} | {k: v for k, v in parsed.items() if k != "role"}
                    if r == "call":
                        name = parsed.get("name")
                        known = tools.get(name) if isinstance(name, str) else None
                        errors = argument_errors(parsed.get("arguments"), known) if known is not None else ["unknown tool"]
            out.append((errors, canonical(message)))
        return pd.DataFrame(out, columns=["errors", "message"])

    linked_result = (F.col("role") == "result") & F.col("called").isNotNull()
    is_call, first = F.col("role") == "call", F.col("turn") == F.col("called")
    status = (
        F.when(~F.coalesce(F.col("role").isin("call", "result"), F.lit(False)), F.lit(None))
        .when(F.col("call_id").isNull(), "malformed")
        .when(is_call & (F.size("checked.errors") > 0), "invalid")
        .when(is_call, F.when(first & (F.col("results") > 0), "linked").otherwise("unanswered"))
        .otherwise(F.when(F.col("called").isNotNull(), "linked").otherwise("orphan"))
    )
    return linked.withColumn("checked", checked("role", "text")).select(
        "conv_id", "turn", "role", "call_id",
        F.when(linked_result, F.col("called")).otherwise(F.col("turn")).alias("after"),
        F.when(linked_result, 1).otherwise(0).alias("step"),
        status.alias("status"), F.col("checked.errors").alias("errors"), F.col("checked.message").alias("message"),
    )
