"""Format conversations with tool calls as canonical JSON lines.

Calls and results are joined by their identifier.  Calls come in topological
order: a call may use results of earlier turns, which the order of turns
settles, and results of calls in its own message, which are sorted message by
message.  Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointstream.session import materialize

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None),
          "integer": int, "number": (int, float)}


#: Arguments nested deeper than this are an error of the call.
MAX_DEPTH = 100


def whole_numbers(value: object, depth: int = 0) -> object:
    """The value with numbers like 1.0 as integers, which they are in JSON."""
    if depth > MAX_DEPTH:
        raise RecursionError
    if isinstance(value, dict):
        return {k: whole_numbers(v, depth + 1) for k, v in value.items()}
    if isinstance(value, list):
        return [whole_numbers(v, depth + 1) for v in value]
    whole = isinstance(value, float) and math.isfinite(value) and value == int(value)
    return int(value) if whole else value


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space, and whole numbers without a fraction."""
    return json.dumps(whole_numbers(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """Where a value breaks a JSON schema.  Knows ``type, enum, minimum, maximum,
    properties, required, additionalProperties`` and ``items``."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind])
                 or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not a listed value")
    if isinstance(value, (int, float)) and not (
            schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf)):
        errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{at}.{k}: unknown" for k in sorted(set(value) - set(known))]
        for k in sorted(set(value) & set(known)):
            errors += schema_errors(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for n, part in enumerate(value):
            errors += schema_errors(part, schema["items"], f"{at}[{n}]")
    return errors


def _references(value: object) -> set[str]:
    """Calls whose results the arguments use, written as ``"$identifier"``."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return set().union(*map(_references, value))
    return {value[1:]} if isinstance(value, str) and value.startswith("$") else set()


def _not_json(name: str) -> None:
    raise ValueError(name)


def read_arguments(text: str | None) -> tuple[object, list[str]]:
    """The arguments of a call, or their text and what is wrong with it.

    NaN and infinite numbers are no JSON.  Escaped halves of a character can't
    be written as UTF-8, so they are an error as well.
    """
    try:
        arguments = whole_numbers(json.loads(text or "{}", parse_constant=_not_json))
        json.dumps(arguments, ensure_ascii=False, allow_nan=False).encode()
    except RecursionError:
        return text, ["arguments: nested too deeply"]
    except UnicodeEncodeError:
        return text, ["arguments: half a character"]
    except ValueError:
        return text, ["arguments: not JSON"]
    return arguments, []


def order_calls(calls: list[dict], tools: dict[str, dict]) -> list[dict]:
    """The calls of one message, each behind those that it refers to, otherwise as
    listed.  Calls that refer to each other in a circle come last."""
    waiting = []
    for call in calls:
        arguments, errors = read_arguments(call["arguments"])
        if call["name"] not in tools:
            errors.append("unknown tool")
        elif not errors:
            errors = schema_errors(arguments, tools[call["name"]])
        waiting.append({"id": call["id"], "name": call["name"], "arguments": canonical(arguments),
                        "errors": errors, "uses": sorted(_references(arguments))})
    done: list[dict] = []
    while waiting:
        open_ids = {c["id"] for c in waiting}
        ready = [c for c in waiting if not open_ids.intersection(c["uses"])]
        if not ready:
            ready = [c | {"errors": [*c["errors"], "circular reference"]} for c in waiting]
            open_ids = set()
        done += ready
        placed = {id(c) for c in ready}
        waiting = [c for c in waiting if id(c) not in placed] if open_ids else []
    return done


def ordered(calls: str | Column, tools: dict[str, dict]) -> Column:
    @F.pandas_udf("array<struct<id:string,name:string,arguments:string,errors:array<string>,"
                  "uses:array<string>>>")
    def order(messages: pd.Series) -> pd.Series:
        return messages.map(lambda calls: order_calls(
            [c for c in calls if c is not None] if calls is not None else [], tools))

    return order(calls)


def _message_json(role: str, content: str) -> Column:
    @F.pandas_udf("string")
    def lines(roles: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([canonical({"role": r, "content": c})
                          for r, c in zip(roles, contents, strict=True)])

    return lines(role, content)


def _call_json(*columns: str | Column) -> Column:
    @F.pandas_udf("string")
    def lines(ids: pd.Series, names: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.Series:
        return pd.Series([canonical({"role": "tool", "id": i, "name": n, "result": r,
                                     "arguments": None if a is None else json.loads(a)})
                          for i, n, a, r in zip(ids, names, arguments, results, strict=True)])

    return lines(*columns)


def format_tool_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """``conv_id, turn, step, call_id, errors, line``: a conversation's JSON lines
    in the order of ``turn, step``.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (a list of ``id,
    name, arguments``, where the arguments are JSON) and ``call_id`` for results.
    ``tools`` gives each tool's schema.  A message is step 0; its calls follow,
    each with its result, the earliest if there are several.  Errors name what
    is wrong with a call: its arguments, an unknown tool, a missing result, or a
    reference to a call that neither is earlier nor in the same message.
    Results without a call keep their turn and are errors too.  Messages
    without a conversation or turn are formatted, but nothing is linked to them.
    """
    is_result = F.col("call_id").isNotNull()
    plain = messages.filter(~is_result).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"),
        F.array().cast("array<string>").alias("errors"), _message_json("role", "text").alias("line"))
    # Written once, since the arguments would be checked again for each use below.
    calls = materialize(
        messages.filter(~is_result & (F.size("calls") > 0))
             .select("conv_id", "turn", F.posexplode(ordered("calls", tools)).alias("step", "call"))
             .select("conv_id", "turn", (F.col("step") + 1).alias("step"),
                     F.col("call.id").alias("call_id"), "call.name", "call.arguments", "call.errors",
                     "call.uses"), "calls")
    results = (messages.filter(is_result).groupBy("conv_id", "call_id")
               .agg(F.min(F.struct("turn", "text")).alias("result")))

    made = (calls.groupBy(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_use"))
            .agg(F.min("turn").alias("_made")))
    uses = calls.filter(F.size("uses") > 0).select("conv_id", "turn", "step", F.explode("uses").alias("use"))
    unmet = (uses.join(made, (uses["conv_id"] == made["_conv"]) & (uses["use"] == made["_use"]), "left")
             .filter(F.col("_made").isNull() | (F.col("_made") > F.col("turn")))
             .groupBy("conv_id", "turn", "step")
             .agg(F.sort_array(F.collect_set(F.concat(F.lit("no earlier call "), "use"))).alias("unmet")))

    none = F.array().cast("array<string>")
    linked = (calls.join(unmet, ["conv_id", "turn", "step"], "left")
              .join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
              .select("conv_id", F.coalesce("turn", "result.turn").alias("turn"),
                      F.coalesce("step", F.lit(0)).alias("step"), "call_id",
                      F.concat(F.coalesce("errors", F.array(F.lit("result without a call"))),
                               F.coalesce("unmet", none),
                               F.when(F.col("result").isNull(), F.array(F.lit("no result")))
                               .otherwise(none)).alias("errors"),
                      _call_json("call_id", "name", "arguments", F.col("result.text")).alias("line")))
    return plain.unionByName(linked)
