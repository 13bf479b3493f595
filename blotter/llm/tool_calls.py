"""Convert tool-use conversations to ordered, validated lines of canonical JSON.

Logs record tool calls in generation order and results in arrival order. For training, each call
must follow the calls it depends on and be followed by its own result.

Each message's calls are parsed, validated and topologically sorted map-side. Calls and results are
then hash-joined on call id. A conversation is never collected into a single task, regardless of
its length.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.json_values import (
    to_canonical_json,
    validate_schema,
    parse_strict_json,
    find_references,
    find_violations,
)
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import OrderedGroups, RunningSum
from blotter.shipping import ship_package
from blotter.sources.storage import materialize

_EVENT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "step": pa.int32(),
        "call_id": pa.string(),
        "needs": pa.list_(pa.string()),
        "errors": pa.list_(pa.string()),
        "json": pa.string(),
    }
)
_CONTENT_COLS = ("role", "text", "tool_calls", "tool_call_id")
_MESSAGES_PER_BATCH = 1000


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert messages to events in training order, each with its JSON and validation errors.

    `messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` (an array of `id`, `name` and
    `arguments` as JSON text) and, for the 'tool' role, the `tool_call_id` it responds to. In
    arguments, {"$ref": id} references another call's result. `tools` maps names to JSON Schemas.

    Returns `conv_id`, `position` (1-based), `turn`, `kind` ('message', 'call' or 'result'),
    `call_id`, `json` and `errors`. No event is dropped; `errors` may contain:

    - for a call: unknown_tool, malformed_arguments, 'invalid_arguments <path>: <keyword>',
      missing_id, duplicate_id, missing_result, circular_reference, unknown_reference,
      forward_reference
    - for a result: missing_id, orphan_result, duplicate_result, result_before_call

    Call ids are scoped to a conversation. A result follows the first call with its id, or stays at
    its own turn if unmatched. Calls in or downstream of a cycle sort last within their message.
    Null roles, names and texts are serialized as null, and null or blank arguments as {}. Rows with
    a null `conv_id` form one conversation, and null turns sort first. Ties on turn are broken by a
    content hash, and duplicate rows are kept. Texts are never truncated. Other columns are ignored,
    and empty input produces no rows.
    """
    for schema in tools.values():
        validate_schema(schema)
    events = materialize(_explode_events(messages, tools))
    links = materialize(_summarize_call_links(events))
    kind = col("kind")
    call_position = col("call_place")

    linked = join_lookup(
        events.withColumn("link", _call_join_key("call_id")), links, ["link"], "left"
    )
    linked = join_lookup(
        linked, _find_reference_errors(events, links), ["link", "place"], "left"
    )
    link_checks = {
        "duplicate_id": (kind == "call") & (col("calls") > 1),
        "missing_result": (kind == "call") & col("results").isNull(),
        "orphan_result": (kind == "result") & call_position.isNull(),
        "duplicate_result": (kind == "result") & (col("results") > 1),
        "result_before_call": (kind == "result")
        & (col("place.turn") < call_position.turn),
    }
    link_errors = array_compact(
        array(*(when(condition, name) for name, condition in link_checks.items()))
    )
    validated = linked.select(
        *("conv_id", "place", "kind", "call_id", "json"),
        coalesce(when(kind == "result", call_position), "place").alias("anchor"),
        concat("errors", link_errors, coalesce("reference_faults", array())).alias(
            "errors"
        ),
    )
    # For events with the same `anchor`, 'call' sorts before 'result'.
    conversations = OrderedGroups(["conv_id"], ["anchor", "kind", "place"])
    numbered = conversations.scan(
        conversations.slice_hot(validated, events), position=RunningSum(lit(1))
    )
    return numbered.select(
        "conv_id", "position", "place.turn", "kind", "call_id", "json", "errors"
    )


def _call_join_key(call_id_col: str) -> Column:
    """Build a null-safe join key; using a struct lets null conversation ids match."""
    return struct("conv_id", col(call_id_col).alias("call_id"))


def _explode_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, call and result, with its log position in `place`."""
    ship_package(messages.sparkSession)
    df = messages.select(
        "conv_id", "turn", xxhash64(*_CONTENT_COLS).alias("tie"), *_CONTENT_COLS
    )
    schema = df.drop(*_CONTENT_COLS).schema.add(
        "events", from_arrow_type(pa.list_(_EVENT_TYPE))
    )
    return (
        df.mapInArrow(partial(_add_events, dict(tools)), schema)
        .select("conv_id", "turn", "tie", inline("events"))
        .withColumn("place", struct("turn", "tie", "step"))
        .drop("turn", "tie", "step")
    )


def _summarize_call_links(events: DataFrame) -> DataFrame:
    """Count `calls` and `results` per call id and find the position of the first call."""

    def group_by_call_id(kind: str) -> GroupedData:
        events_with_id = events.where(
            (col("kind") == kind) & col("call_id").isNotNull()
        )
        return events_with_id.groupBy(_call_join_key("call_id").alias("link"))

    calls = group_by_call_id("call").agg(
        count("*").alias("calls"), F.min("place").alias("call_place")
    )
    results = group_by_call_id("result").agg(count("*").alias("results"))
    return calls.join(results.hint("shuffle_hash"), "link", "full")


def _find_reference_errors(events: DataFrame, links: DataFrame) -> DataFrame:
    """Find calls whose cross-message references point to an unknown or later call."""
    references = events.withColumn("needed", explode("needs")).select(
        _call_join_key("needed").alias("link"),
        _call_join_key("call_id").alias("user"),
        "place",
    )
    target_position = col("call_place")
    error = when(target_position.isNull(), "unknown_reference").when(
        target_position > col("place"), "forward_reference"
    )
    return materialize(
        join_lookup(references, links, ["link"], "left")
        .where(error.isNotNull())
        .groupBy(col("user").alias("link"), "place")
        .agg(sort_array(collect_set(error)).alias("reference_faults"))
    )


def _add_events(
    tools: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MESSAGES_PER_BATCH):
            chunk = batch.slice(start, _MESSAGES_PER_BATCH)
            events = [
                _message_to_events(tools, **message)
                for message in chunk.select(_CONTENT_COLS).to_pylist()
            ]
            keys = chunk.drop_columns(list(_CONTENT_COLS))
            yield keys.append_column("events", pa.array(events, pa.list_(_EVENT_TYPE)))


def _message_to_events(
    tools: dict, role: str, text: str, tool_calls: list, tool_call_id: str
) -> list[dict]:
    if role == "tool":
        errors = ["missing_id"] * (tool_call_id is None)
        body = {"type": "tool_result", "id": tool_call_id, "content": text}
        first_event = {
            "kind": "result",
            "call_id": tool_call_id,
            "errors": errors,
            "json": to_canonical_json(body),
        }
    else:
        body = {"type": "message", "role": role, "content": text}
        first_event = {"kind": "message", "errors": [], "json": to_canonical_json(body)}
    calls = _topological_sort(
        [_validate_call(tools, call or {}) for call in tool_calls or ()]
    )
    return [event | {"step": step} for step, event in enumerate([first_event, *calls])]


def _validate_call(tools: dict, call: dict) -> dict:
    call_id = call.get("id")
    name = call.get("name")
    raw_arguments = call.get("arguments") or ""
    errors = ["missing_id"] * (call_id is None) + ["unknown_tool"] * (name not in tools)
    try:
        arguments = parse_strict_json(raw_arguments.strip() or "{}")
        errors += [
            f"invalid_arguments {violation}"
            for violation in find_violations(arguments, tools.get(name, True))
        ]
    except ValueError:
        arguments = raw_arguments
        errors.append("malformed_arguments")
    body = {"type": "tool_call", "id": call_id, "name": name, "arguments": arguments}
    dependencies = sorted(find_references(arguments))
    return {
        "kind": "call",
        "call_id": call_id,
        "needs": dependencies,
        "errors": errors,
        "json": to_canonical_json(body),
    }


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort calls with Kahn's algorithm, preserving input order where possible.

    Updates each call's `needs` in place to keep only dependencies not found in `calls`.
    """
    first_index_by_id = {
        call["call_id"]: i for i, call in reversed(list(enumerate(calls)))
    }
    dependents = defaultdict(list)
    in_degree = [0] * len(calls)
    for i, call in enumerate(calls):
        for dep_id in first_index_by_id.keys() & call["needs"]:
            dependents[first_index_by_id[dep_id]].append(i)
            in_degree[i] += 1
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in first_index_by_id
        ]
    ready = [i for i, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        ordered.append(calls[i := heapq.heappop(ready)])
        for dependent in dependents[i]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [call for call, degree in zip(calls, in_degree) if degree]
    return ordered + [
        call | {"errors": [*call["errors"], "circular_reference"]} for call in blocked
    ]
