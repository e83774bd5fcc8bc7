"""Format tool-use chats: join calls to results, then order, validate and serialize them as JSON.

Conversations are never collected into a single row, so they can be of any length. Only built-in
DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.frames import with_pushdown_barrier
from marketvane.llm.columns import bind_once
from marketvane.llm.json_schema import find_schema_violations
from marketvane.operators.lookup import lookup
from marketvane.operators.series import Series, row_count
from marketvane.scratch import materialized

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS_SCHEMA = "name string, parameters string"

_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
_ORDER_COLUMNS = ("sequence", "message", "depth", "index")
_LAST_POSITION = 2**63 - 1


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, tool call and tool result, in replayable order.

    A message's ``tool_calls`` is a JSON array of objects with ``id``, ``name``, ``arguments`` and
    an optional ``depends_on`` list of call ids. A message with role ``tool`` is the result of the
    call ``tool_call_id``. Both columns are optional. ``tools`` holds each tool's ``name`` and the
    JSON Schema of its ``parameters``; for duplicate names, the maximum schema string is used.

    The output has ``conv_id``, a consecutive 0-based ``position``, ``turn``, ``kind``, ``call_id``,
    ``errors`` and ``json`` (compact, with sorted keys); other columns are dropped. Calls follow
    their message in dependency order, and each result directly follows its call, regardless of
    when it was logged.

    No rows are dropped: validation failures are reported in ``errors``. Duplicate rows are kept,
    null text is treated as empty, null turns sort last, and rows with a null ``conv_id`` form one
    conversation. Ties on turn are broken by a hash of the message content.
    """
    messages = _prepare_messages(messages)
    is_result = F.col("role").eqNullSafe("tool")
    chat_messages = messages.where(~is_result)
    results = messages.where(is_result)
    results = results.withColumn("link", _call_join_key("tool_call_id"))
    calls = materialized(_validate_calls(_explode_calls(chat_messages), tools))
    call_stats = materialized(_aggregate_by_call_id(calls, results))

    output_dfs = (
        _build_message_rows(chat_messages),
        _build_call_rows(calls, call_stats),
        _build_result_rows(results, call_stats),
    )
    combined = reduce(DataFrame.unionByName, output_dfs)
    series = Series.balanced(
        combined, ["conv_id"], [*_ORDER_COLUMNS, "kind", "content"]
    )
    numbered = series.with_running(number=row_count()).frame()
    position = (F.col("number") - 1).alias("position")
    return numbered.select(
        "conv_id", position, "turn", "kind", "call_id", "errors", "json"
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Fill in defaults and add sort keys. The ``message`` hash breaks ties within a turn."""
    optional_cols = (
        (F.col(name) if name in messages.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("tool_calls", "tool_call_id")
    )
    text = F.coalesce("text", F.lit("")).alias("text")
    return messages.select("conv_id", "turn", "role", text, *optional_cols).select(
        "*",
        F.coalesce("turn", F.lit(_LAST_POSITION)).alias("sequence"),
        F.xxhash64("role", "text", "tool_calls", "tool_call_id").alias("message"),
        F.lit(-1).alias("depth"),
        F.lit(-1).alias("index"),
    )


def _call_join_key(call_id_col: str) -> Column:
    return F.struct("conv_id", F.col(call_id_col).alias("id"))


def _explode_calls(chat_messages: DataFrame) -> DataFrame:
    """Return one row per call, with its dependency ``depth`` within its message."""
    with_calls = chat_messages.where(F.col("tool_calls").isNotNull())
    with_calls = with_calls.withColumn(
        "calls", F.from_json("tool_calls", _CALLS_SCHEMA)
    )
    calls_with_depth = F.arrays_zip(
        F.col("calls").alias("call"),
        _compute_dependency_depths(F.col("calls")).alias("depth"),
    )
    calls = with_pushdown_barrier(with_calls, ["calls"]).select(
        "conv_id",
        "turn",
        "sequence",
        "message",
        F.col("calls.id").alias("siblings"),
        F.posexplode(calls_with_depth).alias("index", "entry"),
    )
    depends_on = F.coalesce(F.array_compact("entry.call.depends_on"), F.array())
    return calls.withColumns(
        {
            "link": _call_join_key("entry.call.id"),
            "name": F.col("entry.call.name"),
            "arguments": F.coalesce("entry.call.arguments", F.lit("{}")),
            "depends_on": F.sort_array(F.array_distinct(depends_on)),
            "needs_earlier": F.array_except(depends_on, "siblings"),
            "is_circular": F.col("entry.depth").isNull(),
            "depth": F.coalesce("entry.depth", F.size("siblings")),
        }
    ).drop("siblings", "entry")


def _compute_dependency_depths(calls: Column) -> Column:
    """Compute each call's topological depth (Kahn's algorithm), or null if blocked by a cycle.

    Calls from earlier messages always come first, so only calls within one message need sorting.
    """

    def resolve_level(depths: Column, level: Column) -> Column:
        def assign_ready_depths(pending_ids: Column) -> Column:
            def resolve_depth(call: Column, depth: Column) -> Column:
                is_blocked = F.arrays_overlap(
                    call["depends_on"], pending_ids
                ).eqNullSafe(True)
                return F.coalesce(depth, F.when(~is_blocked, level))

            return F.zip_with(calls, depths, resolve_depth)

        pending_ids = F.zip_with(
            calls, depths, lambda call, depth: F.when(depth.isNull(), call["id"])
        )
        made_progress = (level == 0) | F.array_contains(depths, level - 1)
        return F.when(
            made_progress, bind_once(pending_ids, assign_ready_depths)
        ).otherwise(depths)

    initial_depths = F.array_repeat(F.lit(None).cast("int"), F.size(calls))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(calls)), initial_depths, resolve_level
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add per-call validation ``errors`` and normalize ``arguments`` to canonical JSON."""
    schema = F.coalesce(F.max("parameters"), F.lit("{}"))
    schemas = tools.groupBy("name").agg(schema.alias("schema"))
    parsed = calls.join(lookup(schemas), "name", "left").withColumns(
        {"value": F.try_parse_json("arguments"), "rules": F.try_parse_json("schema")}
    )
    parsed_args = F.col("value")
    parsed_schema = F.col("rules")
    errors = _build_error_array(
        missing_id=F.col("link.id").isNull(),
        circular_dependency=F.col("is_circular"),
        unknown_tool=F.col("schema").isNull(),
        unreadable_schema=F.col("schema").isNotNull() & parsed_schema.isNull(),
        unreadable_arguments=parsed_args.isNull(),
    )
    violations = F.coalesce(
        F.when(
            parsed_args.isNotNull(), find_schema_violations(parsed_args, parsed_schema)
        ),
        F.array(),
    )
    canonical_args = F.to_json(
        F.coalesce(parsed_args, F.col("arguments").cast("variant"))
    )
    return (
        with_pushdown_barrier(parsed, ["value", "rules"])
        .withColumns(
            {"errors": F.concat(errors, violations), "arguments": canonical_args}
        )
        .drop("value", "rules", "schema", "is_circular")
    )


def _aggregate_by_call_id(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each call id's ``first`` call and counts of calls, results and unmet dependencies."""
    calls_with_id = calls.where(F.col("link.id").isNotNull())
    first_calls = materialized(
        calls_with_id.groupBy("link").agg(
            F.min(F.struct(*_ORDER_COLUMNS, "name")).alias("first"),
            F.count("*").alias("calls"),
        )
    )
    dependencies = calls_with_id.select(
        "*", F.explode("needs_earlier").alias("needed")
    ).select(
        F.col("link").alias("caller"),
        "sequence",
        _call_join_key("needed").alias("link"),
    )
    is_met = (F.col("first.sequence") < F.col("sequence")).eqNullSafe(True)
    unmet = (
        _linked(dependencies, first_calls)
        .where(~is_met)
        .select(F.col("caller").alias("link"))
    )
    references = results.select("link", F.lit(True).alias("is_result")).unionByName(
        unmet.withColumn("is_result", F.lit(False))
    )
    counts = references.groupBy("link").agg(
        F.count_if("is_result").alias("results"),
        F.count_if(~F.col("is_result")).alias("unmet"),
    )
    return _linked(first_calls, counts).fillna(0, ["results", "unmet"])


def _linked(df: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Left hash join to a table with one row per call id, so duplicate ids cause no fan-out."""
    return df.join(call_stats.hint("shuffle_hash"), "link", "left")


def _build_error_array(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _build_output_rows(
    df: DataFrame, kind: str, call_id: Column, errors: Column, **fields: Column
) -> DataFrame:
    fields["type"] = F.lit(kind)
    payload = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conv_id",
        "turn",
        *_ORDER_COLUMNS,
        "content",
        F.lit(kind).alias("kind"),
        call_id.alias("call_id"),
        errors.alias("errors"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("json"),
    )


def _build_message_rows(chat_messages: DataFrame) -> DataFrame:
    has_tool_calls = ~F.trim("tool_calls").isin("", "null")
    errors = _build_error_array(
        missing_role=F.col("role").isNull(),
        unreadable_calls=has_tool_calls
        & F.from_json("tool_calls", _CALLS_SCHEMA).isNull(),
    )
    chat_messages = chat_messages.withColumn("content", F.col("message"))
    null_call_id = F.lit(None).cast("string")
    return _build_output_rows(
        chat_messages,
        "message",
        null_call_id,
        errors,
        role=F.col("role"),
        content=F.col("text"),
    )


def _build_call_rows(calls: DataFrame, call_stats: DataFrame) -> DataFrame:
    errors = _build_error_array(
        duplicate_id=F.col("calls") > 1,
        unmet_dependency=F.col("unmet") > 0,
        unanswered=F.coalesce("results", F.lit(0)) == 0,
    )
    return _build_output_rows(
        _linked(calls, call_stats).withColumn("content", F.col("message")),
        "tool_call",
        F.col("link.id"),
        F.concat("errors", errors),
        id=F.col("link.id"),
        name=F.col("name"),
        arguments=F.parse_json("arguments"),
        depends_on=F.col("depends_on"),
    )


def _build_result_rows(results: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Build result rows that inherit their call's sort keys. Unmatched results keep their own."""
    errors = _build_error_array(
        unknown_call=F.col("first").isNull(),
        duplicate_id=F.col("calls") > 1,
        duplicate_result=F.col("results") > 1,
    )
    sort_keys = {name: F.coalesce(f"first.{name}", name) for name in _ORDER_COLUMNS}
    return _build_output_rows(
        _linked(results, call_stats).withColumns(
            {"content": F.xxhash64("message", "turn"), **sort_keys}
        ),
        "tool_result",
        F.col("link.id"),
        errors,
        id=F.col("link.id"),
        name=F.col("first.name"),
        content=F.col("text"),
    )
