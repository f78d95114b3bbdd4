"""Convert chat logs with tool calls into linked, ordered, validated and canonical training records.

The log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``, and optionally
``tool_calls`` and ``tool_call_id``. ``tool_calls`` is a JSON array of calls, each with ``id``,
``name``, ``arguments`` (an object or a JSON-encoded object) and an optional ``depends_on``, the ids
of calls whose results it needs. ``tool_call_id`` identifies the call that a message with role
``tool`` responds to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from triplake.llm.argument_checks import Schema, find_violations
from triplake.llm.expressions import let, named_struct
from triplake.llm.running import running_total
from triplake.operators.joins import lookup_join, skewed_join
from triplake.storage.scratch import ScratchDirectory

_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_MAX_DEPTH = 2**31 - 1


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Schema], part_size: int = 1000
) -> DataFrame:
    """Return one row per message, call and result, with its ``position`` in the conversation.

    Messages are ordered by turn. A message's calls follow it in topological order: first the calls
    with no dependencies, then their results (wherever they were logged), then the calls that depend
    on those, and so on. ``json`` is the row in canonical form: keys sorted at every level, no
    whitespace and nulls omitted. ``tools`` maps each tool name to its argument schema.

    Conversations are split into one ``part`` per ``part_size`` rows, so that a very long one does
    not end up in a single task. The output is partitioned by part, so :func:`serialize` needs no
    shuffle.

    Invalid rows are kept and flagged in ``errors``. Calls in or downstream of a dependency cycle
    sort last in their message. If an id is reused, the first call is matched to the first result.
    Duplicate rows are removed, ties on turn are broken by a content hash, null turns sort last,
    null text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    if part_size < 1:
        raise ValueError("part_size must be positive")
    scratch = ScratchDirectory(messages.sparkSession)
    parsed = _parse_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    calls = transform("calls", lambda call, index: _validate_call(call, index, tools))
    tool_event_array = flatten(
        array_compact(array(when(is_result, array(_validate_message())), calls))
    )
    # Only calls and results need linking. All other messages go straight to part assignment.
    tool_events = scratch.keep(parsed.select("conv_id", inline(tool_event_array)))
    chat_events = parsed.filter(~is_result).select(
        "conv_id", _validate_message().alias("it")
    )
    chat_events = chat_events.select("conv_id", "it.*").withColumn("slot", col("place"))
    linked = _link_calls_to_results(tool_events, scratch)
    events = linked.unionByName(chat_events.select(linked.columns))

    event_conv_ids = messages.select("conv_id").union(
        tool_events.filter("kind = 'call'").select("conv_id")
    )
    event_counts = event_conv_ids.groupBy("conv_id").count()
    long_conversations = scratch.keep(
        event_counts.filter(col("count") > part_size).select(_conversation_key())
    )
    events_with_parts = _with_parts(events, long_conversations, part_size, scratch)

    # Only duplicate rows share a slot.
    part_window = Window.partitionBy("conv_id", "part").orderBy("slot")
    ranked = events_with_parts.withColumns(
        {
            "position": col("part") * part_size + dense_rank().over(part_window) - 1,
            "repeat": row_number().over(part_window) > rank().over(part_window),
        }
    )
    return ranked.filter(~col("repeat")).select(
        "conv_id", "part", "position", "kind", "call_id", "json", "errors"
    )


def serialize(events: DataFrame) -> DataFrame:
    """Serialize the output of :func:`link_tool_calls` to one canonical JSON record per conversation.

    Long conversations get one record per ``part`` to bound the record size. Each record includes
    ``n_messages``, ``n_calls``, ``errors`` and ``valid``.
    """
    parts = events.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct("position", "json"))).alias("rows"),
        count("*").alias("n_messages"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("errors")))).alias("errors"),
    )
    record_json = format_string('{"messages":[%s]}', array_join("rows.json", ","))
    return parts.withColumns({"valid": size("errors") == 0, "json": record_json}).drop(
        "rows"
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Add each row's ``message`` sort key, parsed ``calls`` and their dependency ``depths``."""
    fields = ("role", "text", "tool_calls", "tool_call_id")
    columns = {
        name: col(name) if name in messages.columns else lit(None) for name in fields
    }
    normalized = messages.select(
        "conv_id",
        "turn",
        *(columns[name].cast("string").alias(name) for name in fields),
    )
    tiebreaker = xxhash64(*fields, *map(isnull, fields))
    return (
        normalized.fillna({"text": ""})
        .withColumn(
            "message",
            named_struct(last=isnull("turn"), turn=col("turn"), tie=tiebreaker),
        )
        .withColumn("calls", from_json("tool_calls", _CALLS_SCHEMA))
        .withColumn("depths", _dependency_depths(col("calls")))
    )


def _link_calls_to_results(
    tool_events: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Match results to calls, flag link errors and add a ``slot`` that sorts results after calls."""
    keyed = tool_events.select("*", _call_key("call_id"), _event_key())

    def get_first_occurrences(kind: str) -> DataFrame:
        events_with_id = keyed.filter((col("kind") == kind) & isnotnull("call_id"))
        return events_with_id.groupBy("key").agg(F.min("place").alias(kind))

    links = scratch.keep(
        get_first_occurrences("call").join(
            get_first_occurrences("result").hint("shuffle_hash"), "key", "full"
        )
    )
    dependencies = tool_events.select(
        "conv_id", "place", explode("needs").alias("needed")
    )
    unmet_dependencies = scratch.keep(
        skewed_join(dependencies.select("*", _call_key("needed")), links, "key")
        .filter("call IS NULL OR result IS NULL OR call.message > place.message")
        .select(_event_key(), lit("unmet_dependency").alias("unmet"))
        .distinct()
    )

    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    is_matched_result = is_result & isnotnull("call") & (col("place") == col("result"))
    slot = when(
        is_matched_result, col("call").withField("answer", lit(True))
    ).otherwise(col("place"))
    link_error = (
        when(is_call & (col("place") != col("call")), "duplicate_call")
        .when(is_call & isnull("result"), "missing_result")
        .when(is_result & isnull("call"), "orphan_result")
        .when(is_result & ~is_matched_result, "duplicate_result")
    )
    errors = concat("errors", array_compact(array(link_error, "unmet")))
    return skewed_join(
        lookup_join(keyed, unmet_dependencies, "event"), links, "key"
    ).select(
        "conv_id", slot.alias("slot"), "kind", "call_id", "json", errors.alias("errors")
    )


def _with_parts(
    events: DataFrame,
    long_conversations: DataFrame,
    part_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``part``: 0 for short conversations, derived from a distributed rank for long ones."""
    with_default_part = events.withColumn("part", lit(0).cast("long"))
    if long_conversations.isEmpty():
        return with_default_part
    short_conv_events, long_conv_events = (
        lookup_join(
            with_default_part.select("*", _conversation_key()),
            long_conversations,
            "conversation",
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    ranked = running_total(
        long_conv_events.distinct(), ["conv_id", "slot"], lit(1), "rank", scratch
    )
    ranked = scratch.keep(ranked)
    min_ranks = scratch.keep(
        ranked.groupBy("conversation").agg(F.min("rank").alias("first"))
    )
    split_events = lookup_join(ranked, min_ranks, "conversation", "inner").withColumn(
        "part", expr(f"(rank - first) div {int(part_size)}")
    )
    return short_conv_events.select(with_default_part.columns).unionByName(
        split_events.select(with_default_part.columns)
    )


def _validate_message() -> Column:
    """Build a message's event struct (calls excluded), with its ``place`` and row-level errors."""
    call_id = when(col("role") == "tool", col("tool_call_id"))
    has_malformed_calls = isnull("calls") & ~col("tool_calls").rlike(r"^\s*(null)?\s*$")
    canonical = named_struct(
        content=col("text"), role=col("role"), tool_call_id=call_id
    )
    return named_struct(
        place=_event_sort_key(lit(-1), lit(0)),
        kind=when(col("role") == "tool", "result").otherwise("message"),
        call_id=call_id,
        needs=array().cast("array<string>"),
        json=to_json(canonical),
        errors=_error_flags(
            missing_role=isnull("role"), malformed_calls=has_malformed_calls
        ),
    )


def _validate_call(call: Column, index: Column, tools: Mapping[str, Schema]) -> Column:
    """Build a call's event struct, with its ``place`` and the errors detectable before linking."""
    depth, name = col("depths")[index], call["name"]
    dependencies = sort_array(array_distinct(array_compact(call["depends_on"])))

    def build_event(arguments: Column) -> Column:
        canonical = named_struct(
            arguments=coalesce(arguments, call["arguments"].cast("variant")),
            depends_on=when(array_size(dependencies) > 0, dependencies),
            id=call["id"],
            name=name,
        )
        call_errors = _error_flags(
            missing_id=call["id"].isNull(),
            unknown_tool=name.isNull() | ~name.isin(list(tools)),
            malformed_arguments=arguments.isNull(),
            cyclic_dependency=depth.isNull(),
        )
        schema_violations = (
            when(
                (name == tool) & arguments.isNotNull(),
                find_violations(arguments, schema),
            )
            for tool, schema in tools.items()
        )
        return named_struct(
            place=_event_sort_key(coalesce(depth, lit(_MAX_DEPTH)), index),
            kind=lit("call"),
            call_id=call["id"],
            needs=dependencies,
            json=to_json(named_struct(role=col("role"), tool_call=canonical)),
            errors=concat(call_errors, coalesce(*schema_violations, array())),
        )

    return let(try_parse_json(coalesce(call["arguments"], lit("{}"))), build_event)


def _dependency_depths(calls: Column) -> Column:
    """Compute each call's depth (longest dependency chain in its message) with Kahn's algorithm.

    A call in or downstream of a cycle is never resolved, so its depth stays null.
    """

    def resolve_next_layer(depths: Column, depth: Column) -> Column:
        pending_ids = zip_with(
            calls,
            depths,
            lambda call, call_depth: when(call_depth.isNull(), call["id"]),
        )

        def update_depths(ids: Column) -> Column:
            def resolve_depth(call: Column, call_depth: Column) -> Column:
                is_blocked = arrays_overlap(call["depends_on"], ids).eqNullSafe(True)
                return coalesce(call_depth, when(~is_blocked, depth))

            return zip_with(calls, depths, resolve_depth)

        should_continue = (depth == 0) | array_contains(depths, depth - 1)
        return when(should_continue, let(pending_ids, update_depths)).otherwise(depths)

    initial_depths = transform(calls, lambda _: lit(None).cast("int"))
    return aggregate(
        transform(calls, lambda _, index: index), initial_depths, resolve_next_layer
    )


def _event_sort_key(depth: Column, index: Column) -> Column:
    return named_struct(
        message=col("message"), depth=depth, answer=lit(False), index=index
    )


def _conversation_key() -> Column:
    return struct("conv_id").alias("conversation")


def _call_key(call_id_column: str) -> Column:
    return struct("conv_id", col(call_id_column).alias("id")).alias("key")


def _event_key() -> Column:
    return struct("conv_id", "place").alias("event")


def _error_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
