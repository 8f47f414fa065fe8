"""Convert chat logs with tool use to ordered, validated transcripts in canonical JSON, using only Spark built-ins.

No step collects a conversation into one row or one task: calls are joined to their results by ID, and
entries are numbered in slices. This tolerates skew, where one agent session or turn is a large part of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.columns import join_aggregate
from pricepanel.llm.json_schema import canonical_variant, let, find_schema_violations
from pricepanel.llm.scratch import ScratchStore

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_SLICE = 256
LINES_PER_SLICE = 10_000


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, tool call and tool result: (conv_id, position, kind, call_id, problems, json).

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (see ``CALLS_SCHEMA``; ``arguments`` is
    JSON) and ``tool_call_id``, which marks a call's result. ``tools`` has ``name`` and ``parameters``, a JSON Schema.

    ``position`` is zero-based and ordered by turn. A message's calls follow it in topological order of ``depends_on``,
    and each call is followed by its result, regardless of log order. ``json`` has sorted keys at every level,
    normalized numbers and no extra whitespace or absent fields, so equal entries serialize identically. Invalid rows
    are kept, and ``problems`` lists their errors: an unknown tool, malformed or invalid arguments, a dependency that
    is cyclic or not called earlier, a missing or reused ID, and an unmatched call or result.

    Identical rows are deduplicated. Null turns sort last, and ties within a turn are broken by a content hash.
    Rows with a null ``conv_id`` form one conversation. If several calls or results share an ID, only the first is
    matched. Null roles and texts are omitted from the JSON, long texts are not truncated, other columns are ignored,
    and empty input produces empty output. The two tool columns are optional for logs without tool use.
    """
    scratch = ScratchStore(messages.sparkSession)
    entries = scratch.store(_explode_messages(messages))
    chat_messages, calls, results = (
        entries.filter(F.col("kind") == kind)
        for kind in ("message", "tool_call", "tool_result")
    )
    first_occurrences = scratch.store(_get_first_occurrences(entries))
    calls = join_aggregate(
        _with_unmet_dependencies(calls, first_occurrences),
        first_occurrences,
        "link",
        "left",
    )
    # Materialize the schemas so Spark knows their size: it broadcasts a small table, or else splits skewed tool keys.
    unique_tools = tools.groupBy(F.col("name").alias("tool")).agg(
        F.max("parameters").alias("parameters")
    )
    schemas = scratch.store(
        unique_tools.select(
            "tool", canonical_variant(F.col("parameters")).alias("schema")
        )
    )
    lines = scratch.store(
        _format_lines(
            chat_messages,
            F.col("place"),
            F.array(),
            content=F.col("text"),
            role=F.col("role"),
        )
        .unionByName(_format_call_lines(calls, schemas))
        .unionByName(
            _format_result_lines(join_aggregate(results, first_occurrences, "link"))
        )
    )
    scratch.release(entries, first_occurrences, schemas)
    return _assign_positions(lines, scratch).select(
        "conv_id", "position", "kind", "call_id", "problems", "json"
    )


def topological_order(calls: Column) -> Column:
    """Return the indexes of a message's calls in dependency order, with ties in list order (Kahn's algorithm).

    Calls that are part of a cycle, or depend on one, are omitted. IDs are resolved to indexes once, and each
    iteration checks only the dependents of the previous frontier.
    """
    indexes = F.transform(calls, lambda _, index: index)

    def resolve_dependencies(ids: Column) -> Column:
        def get_dependency_indexes(call: Column) -> Column:
            positions = F.transform(
                call["depends_on"], lambda dep_id: F.array_position(ids, dep_id) - 1
            )
            return F.coalesce(
                F.filter(positions, lambda pos: pos >= 0), F.array()
            ).cast("array<int>")

        return F.transform(calls, get_dependency_indexes)

    def sort_by_level(deps: Column, dependents: Column) -> Column:
        def advance_frontier(state: Column, _: Column) -> Column:
            def is_ready(index: Column) -> Column:
                return F.forall(
                    deps[index], lambda dep: F.array_contains(state["done"], dep)
                )

            candidates = F.array_distinct(
                F.flatten(F.transform(state["wave"], lambda index: dependents[index]))
            )
            return let(
                F.sort_array(F.filter(candidates, is_ready)),
                lambda frontier: _advance_sort_state(state["done"], frontier),
            )

        initial_state = let(
            F.filter(indexes, lambda index: F.size(deps[index]) == 0),
            lambda frontier: _advance_sort_state(F.array(), frontier),
        )
        return F.aggregate(indexes, initial_state, advance_frontier)["done"]

    return let(
        let(calls["id"], resolve_dependencies),
        lambda deps: let(
            _invert_dependencies(deps),
            lambda dependents: sort_by_level(deps, dependents),
        ),
    )


def _advance_sort_state(visited: Column, frontier: Column) -> Column:
    return F.struct(F.concat(visited, frontier), frontier).cast(
        "struct<done: array<int>, wave: array<int>>"
    )


def _invert_dependencies(deps: Column) -> Column:
    """Return the dependents of each call. Sorting the edges by dependency makes each call's dependents contiguous."""

    def build_edges(call_deps: Column, index: Column) -> Column:
        return F.transform(
            call_deps, lambda dep: F.struct(dep.alias("needed"), index.alias("call"))
        )

    def to_adjacency_lists(edges: Column) -> Column:
        def get_dependents(_: Column, index: Column) -> Column:
            first, last_from_end = (
                F.array_position(edges[name], index).cast("int")
                for name in ("needed", "backwards")
            )
            count = F.when(
                first > 0, F.size(edges["call"]) + 2 - first - last_from_end
            ).otherwise(0)
            return F.slice(edges["call"], F.greatest(first, F.lit(1)), count)

        return F.transform(deps, get_dependents)

    def to_struct_of_arrays(edges: Column) -> Column:
        columns = {
            "needed": edges["needed"],
            "backwards": F.reverse(edges["needed"]),
            "call": edges["call"],
        }
        return F.struct(*(values.alias(name) for name, values in columns.items()))

    return let(
        let(
            F.sort_array(F.flatten(F.transform(deps, build_edges))), to_struct_of_arrays
        ),
        to_adjacency_lists,
    )


def _call_join_key(call_id: Column) -> Column:
    """Build the join key for calls and results. Using a struct makes the comparison of ``conv_id`` null-safe."""
    return F.struct("conv_id", call_id.alias("call_id"))


def _explode_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message, tool result and tool call. ``place`` is the sort key within a conversation."""
    messages = messages.withColumns(
        dict.fromkeys({"tool_calls", "tool_call_id"} - {*messages.columns}, F.lit(None))
    )
    content_cols = [
        F.col(name).cast("string") for name in ("role", "text", "tool_call_id")
    ]
    calls = F.coalesce(F.col("tool_calls").cast(CALLS_SCHEMA), F.array()).alias("calls")
    df = messages.select(
        "conv_id", F.col("turn").cast("long"), *content_cols, calls
    ).distinct()
    df = df.withColumns(
        {
            "tie": F.xxhash64(F.to_json(F.struct(*df.columns))),
            "sorted": topological_order(F.col("calls")),
        }
    )
    message_placeholder = F.array(F.lit(None).cast("int"))
    steps = F.concat(
        message_placeholder,
        F.array_union("sorted", F.transform("calls", lambda _, index: index)),
    )
    is_call = F.col("step") > 0
    is_result = F.col("tool_call_id").isNotNull()
    call = F.get("calls", F.col("index"))
    call_id = F.when(is_call, call["id"]).otherwise(F.col("tool_call_id"))
    return df.select("*", F.posexplode(steps).alias("step", "index")).select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("undated"), "turn", "tie", "step").alias(
            "place"
        ),
        F.when(is_call, "tool_call")
        .when(is_result, "tool_result")
        .otherwise("message")
        .alias("kind"),
        call_id.alias("call_id"),
        _call_join_key(call_id).alias("link"),
        "role",
        F.when(~is_call, F.col("text")).alias("text"),
        call.alias("call"),
        (F.col("step") > F.size("sorted")).alias("cyclic"),
    )


def _get_first_occurrences(entries: DataFrame) -> DataFrame:
    """Return the sort keys of the first call and the first result for each call ID in a conversation."""
    kinds = ("call", "result")
    aggs = (
        F.min(F.when(F.col("kind") == f"tool_{kind}", F.col("place"))).alias(
            f"first_{kind}"
        )
        for kind in kinds
    )
    return entries.filter(F.col("call_id").isNotNull()).groupBy("link").agg(*aggs)


def _with_unmet_dependencies(
    calls: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    calls = calls.withColumn("entry", F.struct("conv_id", "place"))
    deps = calls.select(
        "conv_id", "entry", "place", F.explode("call.depends_on").alias("needed")
    )
    unmet = (
        join_aggregate(
            deps.withColumn("link", _call_join_key(F.col("needed"))),
            first_occurrences,
            "link",
            "left",
        )
        .filter(F.col("first_call").isNull() | (F.col("first_call") >= F.col("place")))
        .select("entry", F.lit(True).alias("unmet"))
        .distinct()
    )
    return calls.join(unmet.hint("shuffle_hash"), "entry", "left")


def _collect_problems(checks: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )


def _format_lines(
    entries: DataFrame, sort_key: Column, problems: Column, **fields: Column
) -> DataFrame:
    fields["type"] = F.col("kind")
    return entries.select(
        "conv_id",
        sort_key.alias("place"),
        "kind",
        "call_id",
        problems.cast("array<string>").alias("problems"),
        F.to_json(
            F.struct(*(fields[name].alias(name) for name in sorted(fields)))
        ).alias("json"),
    )


def _format_call_lines(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    parsed = calls.withColumn("arguments", canonical_variant(F.col("call.arguments")))
    calls = parsed.join(schemas, F.col("call.name") == F.col("tool"), "left")
    checks = {
        "missing id": F.col("call_id").isNull(),
        "reused id": F.col("place") != F.col("first_call"),
        "no result": F.col("first_result").isNull(),
        "cyclic dependency": F.col("cyclic"),
        "unmet dependency": F.col("unmet") & ~F.col("cyclic"),
        "unknown tool": F.col("tool").isNull(),
        "malformed arguments": F.col("arguments").isNull(),
    }
    return _format_lines(
        calls,
        F.col("place"),
        F.concat(
            _collect_problems(checks),
            find_schema_violations(F.col("arguments"), F.col("schema")),
        ),
        arguments=F.coalesce("arguments", F.col("call.arguments").cast("variant")),
        depends_on=F.when(
            F.size("call.depends_on") > 0,
            F.array_sort(F.array_distinct("call.depends_on")),
        ),
        id=F.col("call_id"),
        name=F.col("call.name"),
    )


def _format_result_lines(results: DataFrame) -> DataFrame:
    is_first = F.col("place") == F.col("first_result")
    problems = _collect_problems(
        {"reused id": ~is_first, "no call": F.col("first_call").isNull()}
    )
    sort_key = F.coalesce(F.when(is_first, F.col("first_call")), "place")
    return _format_lines(
        results, sort_key, problems, content=F.col("text"), id=F.col("call_id")
    )


def _assign_slices(lines: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Add ``slice``, an order-preserving partition key: a range of turns, or part of a turn for oversized ranges."""
    turn_bucket = F.floor(F.col("place.turn") / TURNS_PER_SLICE)
    lines = lines.withColumn(
        "run", F.struct("conv_id", "place.undated", turn_bucket.alias("turns"))
    )
    oversized = scratch.store(
        lines.groupBy("run").count().filter(F.col("count") > LINES_PER_SLICE)
    )
    sub_key = F.when(
        F.col("count").isNotNull(),
        F.struct("place.turn", F.shiftright("place.tie", 54).alias("ties")),
    )
    return (
        lines.join(oversized, "run", "left")
        .withColumn("slice", F.struct("run", sub_key.alias("part")))
        .drop("count")
    )


def _assign_positions(lines: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Add ``position``: the zero-based row number within a slice, offset by the size of the preceding slices."""
    lines = _assign_slices(lines, scratch)
    running_total = F.sum("count").over(
        Window.partitionBy("slice.run.conv_id").orderBy("slice")
    )
    offsets = (
        lines.groupBy("slice")
        .count()
        .select("slice", (running_total - F.col("count")).alias("earlier"))
    )
    # A result shares its call's ``place``, so ordering by ``kind`` puts it right after the call.
    row_number = F.row_number().over(
        Window.partitionBy("slice").orderBy("place", "kind")
    )
    return lines.join(offsets.hint("shuffle_hash"), "slice").withColumn(
        "position", F.col("earlier") + row_number - 1
    )
