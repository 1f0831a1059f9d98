"""Format conversations with tool calls for training.

Calls and results are linked by a hash join on their identifier, calls are put after those
whose results they use, arguments are checked against the tool's schema, and each
conversation is serialised as canonical JSON: sorted keys, no spare white space."""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import stage

_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list,
          "null": type(None)}


def _is_a(value, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, object)) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_errors(value, schema: dict | bool, path: str = "$") -> list[str]:
    """What in ``value`` breaks a JSON schema (type, required, properties, additionalProperties,
    items, enum, minimum, maximum), each as 'path: reason'. A type may be a list of types, and
    a schema may be true (anything) or false (nothing)."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                errors += schema_errors(value[k], known[k], f"{path}.{k}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed_arguments(text: str | None) -> tuple[object, str]:
    """The value of a JSON text and an empty string, or the text itself and what is wrong with it.

    Numbers too large for a double, NaN, and halves of surrogate pairs are no JSON that others
    can read. Values nested too deeply for a chat in one piece are left as text, too."""
    try:
        value = json.loads(text or "")
        canonical([[[[[[value]]]]]]).encode()  # as deep as it stands in a chat
    except ValueError:
        return text, "$: not JSON"
    except RecursionError:
        return text, "$: nested too deeply"
    return value, ""


def check_arguments(name: str | None, arguments: str | None, tools: dict[str, dict]) -> str:
    """Errors of a call's arguments, joined by '; '; empty if they are valid."""
    if name not in tools:
        return "unknown tool"
    value, error = parsed_arguments(arguments)
    return error or "; ".join(schema_errors(value, tools[name]))


def call_order(calls: list[tuple[str, int, set[str]]]) -> dict[str, int]:
    """Position of each call (id, turn, ids it uses): after all calls it uses, else by turn and
    id. Calls that wait for each other in a circle come last, by turn and id."""
    calls = sorted(calls, key=lambda c: (c[1], c[0]))
    known = {c[0] for c in calls}
    waits = {c: (uses & known) - {c} for c, _, uses in calls}
    users: dict[str, list[str]] = {}
    for call, needed in waits.items():
        for other in needed:
            users.setdefault(other, []).append(call)
    turn = {c: t for c, t, _ in calls}
    ready, order = [(t, c) for c, t, _ in calls if not waits[c]], {}
    heapq.heapify(ready)
    while ready:
        _, call = heapq.heappop(ready)
        order[call] = len(order)
        for user in users.get(call, []):
            waits[user].discard(call)
            if not waits[user]:
                heapq.heappush(ready, (turn[user], user))
    for call, _, _ in calls:
        order.setdefault(call, len(order))
    return order


def _render(messages: list, calls: list) -> str:
    """One conversation as canonical JSON. Calls stand at the first turn that asks for one of
    them or later ones need, in their order; each is followed by its result."""
    order = call_order([(c["call_id"], c["turn"], set(c["uses"] or ())) for c in calls])
    by_id = {c["call_id"]: c for c in calls}
    turns = sorted(c["turn"] for c in calls)
    lines = [(m["turn"], 0, i, {"role": m["role"], "content": m["text"]})
             for i, m in enumerate(sorted(messages, key=lambda m: (m["turn"], m["role"] or "", m["text"] or "")))]
    for call_id, place in order.items():
        c = by_id[call_id]
        call = {"role": "assistant", "tool_call": {"id": call_id, "name": c["name"], "arguments": parsed_arguments(c["arguments"])[0]}}
        if c["errors"]:
            call["errors"] = c["errors"].split("; ")
        lines.append((turns[place], 1, 2 * place, call))
        if c["answered"]:
            lines.append((turns[place], 1, 2 * place + 1, {"role": "tool", "id": call_id, "content": c["result"]}))
    return canonical({"messages": [x[3] for x in sorted(lines, key=lambda x: x[:3])]})


def after_needed_parts(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, later``: the turn to which calls must move that need a result from a
    later part of their conversation. Each round moves the calls that wait for one known to
    stand later, so there are as many rounds as such calls wait for each other in a row."""
    needs = stage(calls.select("conv_id", "call_id", F.explode("call.uses").alias("needed")).distinct(), "needed_calls")
    places = stage(calls.select("conv_id", "call_id", F.col("call.turn").alias("turn")), "call_turns")
    moved = places.select("conv_id", "call_id", F.col("turn").alias("later")).limit(0)
    while True:
        now = places.join(moved, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", F.coalesce("later", "turn").alias("turn"))
        needed = now.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("later"))
        waiting = needs.join(now, ["conv_id", "call_id"]).join(needed, ["conv_id", "needed"]).where(
            F.floor(F.col("later") / PART_TURNS) > F.floor(F.col("turn") / PART_TURNS))
        found = stage(waiting.groupBy("conv_id", "call_id").agg(F.max("later").alias("later")), "moved_calls")
        if found.isEmpty():
            return moved
        moved = stage(moved.union(found).groupBy("conv_id", "call_id").agg(F.max("later").alias("later")), "moved_calls")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each part of a conversation: conv_id, part, n_messages, n_calls, n_linked, n_invalid, chat.

    ``messages``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id, name, arguments
    (JSON), uses (ids of calls whose results it needs). ``results``: conv_id, call_id, result.
    A repeated message, call id or result id within a conversation counts once (the smallest
    row); results without a call and rows without conv_id are left out. Calls without a
    result stay, unanswered. A null turn counts as 0. Conversations longer than PART_TURNS
    turns continue in further parts, so that no conversation has to fit one task. A call that
    needs a result from a later part moves there. Arguments that are no JSON stay as text."""
    check = F.udf(lambda name, arguments: check_arguments(name, arguments, tools), "string")
    turn = F.coalesce("turn", F.lit(0)).cast("long")
    part = F.floor(turn / PART_TURNS)
    said = messages.where("conv_id is not null").select("conv_id", part.alias("part"), turn.alias("turn"), "role", "text").distinct()
    asked = calls.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct(turn.alias("turn"), "name", "arguments", F.array_sort("uses").alias("uses"))).alias("call"))
    asked = stage(asked, "calls")
    asked = asked.join(after_needed_parts(asked), ["conv_id", "call_id"], "left").withColumn(
        "call", F.col("call").withField("turn", F.coalesce("later", "call.turn"))).drop("later")
    given = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min("result").alias("result"), F.lit(True).alias("answered"))
    linked = asked.join(given.hint("shuffle_hash"), ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "call.*", "result", F.coalesce("answered", F.lit(False)).alias("answered")) \
        .withColumn("part", F.floor(F.col("turn") / PART_TURNS)).withColumn("errors", check("name", "arguments"))
    fields = ["call_id", "turn", "name", "arguments", "uses", "errors", "answered", "result"]
    empty_calls = F.lit(None).cast(linked.select(F.struct(*fields).alias("x")).schema["x"].dataType)
    empty_message = F.lit(None).cast(said.select(F.struct("turn", "role", "text").alias("x")).schema["x"].dataType)
    rows = said.select("conv_id", "part", F.struct("turn", "role", "text").alias("message"), empty_calls.alias("call")).unionByName(
        linked.select("conv_id", "part", empty_message.alias("message"), F.struct(*fields).alias("call")))
    grouped = rows.groupBy("conv_id", "part").agg(F.collect_list("message").alias("messages"), F.collect_list("call").alias("calls"))
    render = F.udf(_render, "string")
    return grouped.select(
        "conv_id", "part", F.size("messages").cast("long").alias("n_messages"), F.size("calls").cast("long").alias("n_calls"),
        F.size(F.filter("calls", lambda c: c.answered)).cast("long").alias("n_linked"),
        F.size(F.filter("calls", lambda c: c.errors != "")).cast("long").alias("n_invalid"),
        render("messages", "calls").alias("chat"))


#: Turns in one part of a conversation.
PART_TURNS = 1000
