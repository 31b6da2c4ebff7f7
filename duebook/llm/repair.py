"""Repair conversations to the expected structure: an optional system turn followed by user/assistant pairs.

Repairs are planned on fingerprints rather than full text. Each conversation is numbered in slices and split into
segments (the `stretch` column) of a few dozen rows, whose candidate edit routes are searched independently (see
`edit_search`). Most conversations fit in one segment. For longer ones, routes are merged in a tree reduction, a few
dozen segments at a time, and the route chosen at the root is propagated back down. No task searches or holds more
than one segment's worth of data at once, and the result is still globally optimal for the conversation.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from duebook.functions.text import first_match, is_in, literal
from duebook.llm.columns import named_struct
from duebook.llm.edit_search import (
    ROLE_TRANSITIONS,
    START,
    EditCosts,
    joined_routes,
    row_routes,
)
from duebook.llm.tasks import (
    materialise_with_cleanup,
    limit_arrow_batch_size,
    texts_to_bytes,
)
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup
from duebook.operators.running import with_row_number
from duebook.sources.scratch import materialise

SEGMENT_ROWS = 32
MAX_SEGMENT_ROWS = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

# Rows with the same turn and role are ordered by a text prefix of this length, then by the text's hash.
_TIEBREAK_CHARS = 64
# Maximum number of role/fault patterns whose routes are cached per task.
_PATTERN_CACHE_SIZE = 20_000
_DIGEST_BATCH_SIZE = 10_000

_ROUTES_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.string(),
            "path": pa.string(),
            "exit": pa.string(),
            "cost": pa.int64(),
        }
    )
)
_VALID_ROLE_PAIRS = [
    state + initial
    for state, initials in ROLE_TRANSITIONS.items()
    if state != START
    for initial in initials
]
_WHITESPACE = literal(" \t\n\v\f\r")


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation's role initials match `(s?(ua)+)?`.

    Takes rows of (`conv_id`, `turn`, `role`, `text`) and returns one row per edit, sequenced by `step`, with the
    `edit` code (the initial of Delete, Insert, Keep or Rerole), its `cost` and the `new_role`. Cost ties go to the
    plan with the lexicographically smallest edit codes. Edits other than insertions also carry the source row's
    `turn`, `role` and `fingerprint`, `gap` (the number of missing turn numbers after it), `is_illegal` (whether the
    transition to the next row's role is invalid) and the first matching `fault`:

    - `blank`: whitespace only; `duplicate`: same role and text as an earlier row. Both must be deleted.
    - `truncated`: the last non-whitespace character is not one of `.!?`.

    Rows are ordered by `turn` (nulls first), then by role and text prefix. A null role or text is treated as empty,
    a repeated row counts as a duplicate, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input returns an empty plan. Conversations and texts may be of any length. `stretch_rows` sets
    the segment size and does not affect which edits are chosen.
    """
    if not 2 <= stretch_rows <= MAX_SEGMENT_ROWS:
        raise ValueError(f"stretch_rows must be from 2 to {MAX_SEGMENT_ROWS}")
    limit_arrow_batch_size(turns.sparkSession)

    def build_plan() -> DataFrame:
        segments = _with_candidate_routes(
            _split_into_segments(_detect_faults(turns), stretch_rows),
            stretch_rows,
            costs,
        )
        return _explode_edits(
            _select_best_routes(materialise(segments), stretch_rows),
            stretch_rows,
            costs,
        )

    return materialise_with_cleanup(turns.sparkSession, build_plan)


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a repair plan and return rows of (`conv_id`, `step`, `turn`, `role`, `text`).

    Inserted rows have a null turn and empty text.
    """
    texts = (
        _with_fingerprint(turns)
        .select("fingerprint", "text")
        .dropDuplicates(["fingerprint"])
    )
    retained_turns = plan.where("edit IN ('K', 'R')").join(texts, "fingerprint")
    inserted_turns = with_columns(plan.where("edit = 'I'"), text="''")
    return project(
        retained_turns.unionByName(inserted_turns),
        "conv_id",
        "step",
        "turn",
        role="new_role",
        text="text",
    )


def summarise_repairs(plan: DataFrame) -> DataFrame:
    """Aggregate a plan per conversation: `gaps`, counts of each of `FAULT_TYPES`, `illegal` pairs, `cost` and `audit`.

    `audit` concatenates the edit codes in order, so an output row only needs to hold one byte per edit.
    """
    agg_exprs = {
        "gaps": "sum(gap)",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULT_TYPES},
        "illegal": "count_if(is_illegal)",
        "cost": "sum(cost)",
    }
    ordered_concat = (
        "array_join(sort_array(collect_list(struct({0}, {1}))).{1}, '')".format
    )
    segment_stats = summarise(
        plan, ["conv_id", "stretch"], **agg_exprs, edits=ordered_concat("step", "edit")
    )
    total_exprs = {name: f"sum({name})" for name in agg_exprs}
    return summarise(
        segment_stats,
        ["conv_id"],
        **total_exprs,
        audit=ordered_concat("stretch", "edits"),
    )


def hash_conversations(repaired_turns: DataFrame) -> DataFrame:
    """Compute `repaired_sha256` over the newline-joined `role:text` lines of each non-empty conversation.

    SHA-256 cannot be merged from partial results, so each conversation is streamed through one task in batches.
    """
    output_schema = project(
        repaired_turns, "conv_id", repaired_sha256="string(NULL)"
    ).schema
    arrow_schema = to_arrow_schema(output_schema)

    def hash_lines(lines: Iterator[tuple[object, bytes]]) -> str:
        hasher = sha256(next(lines)[1])
        for _, line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"].to_pylist(), texts_to_bytes(batch["line"]))
        )
        digests = (
            (conv_id, hash_lines(conv_lines))
            for conv_id, conv_lines in groupby(lines, itemgetter(0))
        )
        return (
            pa.record_batch(list(zip(*rows)), arrow_schema)
            for rows in batched(digests, _DIGEST_BATCH_SIZE)
        )

    limit_arrow_batch_size(repaired_turns.sparkSession)
    formatted_lines = project(
        repaired_turns, "conv_id", "step", line="concat(role, ':', text)"
    )
    return (
        formatted_lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(hash_partition, output_schema)
    )


def _with_fingerprint(turns: DataFrame) -> DataFrame:
    """Add `fingerprint`, a hash of the conversation ID, role and text. Null roles and texts become empty strings."""
    normalised = project(
        turns, "conv_id", "turn", role="coalesce(role, '')", text="coalesce(text, '')"
    )
    return with_columns(
        normalised,
        fingerprint="unhex(sha2(concat(to_json(struct(conv_id, role)), text), 256))",
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Add each row's `fault` and `place` (its zero-based position in the conversation), and drop the text."""
    last_char = f"right(trim(TRAILING {_WHITESPACE} FROM text), 1)"
    feature_exprs = {
        "opening": f"left(text, {_TIEBREAK_CHARS})",
        "tie": "xxhash64(text)",
        "ending": last_char,
    }
    features = materialise(
        with_columns(_with_fingerprint(turns), **feature_exprs).drop("text")
    )
    numbered = with_row_number(
        features, "conv_id", ["turn", "role", "opening", "tie"], "number"
    )
    numbered = materialise(
        project(
            numbered,
            "conv_id",
            "turn",
            "role",
            "fingerprint",
            "ending",
            place="number - 1",
        )
    )
    duplicates = summarise(
        numbered, ["fingerprint"], first_place="min(place)", copies="count(*)"
    ).where("copies > 1")
    fault_conditions = (
        "ending = ''",
        "place > first_place",
        f"NOT {is_in('ending', '.!?')}",
    )
    joined = lookup(numbered, duplicates.drop("copies"), ["fingerprint"], salted=True)
    return with_columns(
        joined, fault=first_match(dict(zip(FAULT_TYPES, fault_conditions, strict=True)))
    )


def _split_into_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Collect each segment's turns into `rows`, followed by the first row of the next segment, if any."""
    return summarise(
        with_columns(
            turns,
            stretch=f"explode(sequence(greatest(place - 1, 0) DIV {segment_size}, place DIV {segment_size}))",
        ),
        ["struct(conv_id) AS conversation", "stretch"],
        rows="sort_array(collect_list(struct(place, turn, role, fingerprint, fault)))",
        is_last=f"count(*) <= {segment_size}",
    )


def _with_candidate_routes(
    segments: DataFrame, segment_size: int, costs: EditCosts
) -> DataFrame:
    def search_routes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_row_routes = lru_cache(_PATTERN_CACHE_SIZE)(
            partial(row_routes, costs=costs)
        )
        for columns in batches:
            yield pa.array(
                list(
                    map(cached_row_routes, *(column.to_pylist() for column in columns))
                ),
                _ROUTES_TYPE,
            )

    row_code = "concat(rpad(r.role, 1, '-'), coalesce(left(r.fault, 1), '-'))"
    pattern_col = expr(
        f"array_join(transform(slice(rows, 1, {segment_size}), r -> {row_code}), '')"
    )
    routes_col = arrow_udf(search_routes, from_arrow_type(_ROUTES_TYPE))(
        pattern_col, expr("stretch = 0"), "is_last"
    )
    return segments.withColumn("routes", routes_col)


def _select_best_routes(segments: DataFrame, fan_in: int) -> DataFrame:
    """Add `route`: the candidate in each segment's `routes` that belongs to its conversation's optimal plan."""
    is_only_segment = "stretch = 0 AND is_last"
    resolved = with_columns(segments.where(is_only_segment), route="routes[0]")
    unresolved = segments.where(f"NOT ({is_only_segment})")
    if unresolved.isEmpty():
        return resolved

    def merge_routes(
        members: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        get_summary = itemgetter("entry", "exit", "cost")
        candidates = (
            [list(map(get_summary, routes)) for routes in group]
            for group in members.to_pylist()
        )
        return pa.array(
            list(
                map(
                    joined_routes, candidates, is_first.to_pylist(), is_last.to_pylist()
                )
            ),
            _ROUTES_TYPE,
        )

    group_keys = {"conversation": "conversation", "stretch": f"stretch DIV {fan_in}"}
    groups = summarise(
        project(unresolved, "is_last", **group_keys, member="struct(stretch, routes)"),
        [*group_keys],
        members="sort_array(collect_list(member)).routes",
        is_last="max(is_last)",
    )
    routes_col = arrow_udf(merge_routes, from_arrow_type(_ROUTES_TYPE))(
        "members", expr("stretch = 0"), "is_last"
    )
    parent_routes = _select_best_routes(
        materialise(groups.withColumn("routes", routes_col).drop("members")), fan_in
    )
    joined = follow(
        unresolved,
        project(parent_routes, *group_keys, choices="route.path"),
        group_keys,
    )
    route_index = (
        f"ascii(substring(choices, int(stretch % {fan_in}) + 1, 1)) - ascii('A')"
    )
    return resolved.unionByName(
        with_columns(joined, route=f"routes[{route_index}]").drop("choices")
    )


def _explode_edits(
    segments: DataFrame, segment_size: int, costs: EditCosts
) -> DataFrame:
    """Explode the labels of each selected route into one row per edit."""
    labels = segments.selectExpr(
        "*", "posexplode(regexp_extract_all(route.path, '..', 0)) AS (number, label)"
    )
    row_index = "number - regexp_count(left(route.path, 2 * number), 'I')"
    row_pair = named_struct(
        own=f"get(rows, {row_index})", next=f"get(rows, {row_index} + 1)"
    )
    edits = with_columns(
        labels,
        edit="left(label, 1)",
        pair=f"IF(startswith(label, 'I'), NULL, {row_pair})",
    )
    base_cost = f"map('D', {costs.delete}, 'I', {costs.insert}, 'K', 0, 'R', {costs.rerole})[edit]"
    return project(
        edits,
        "conversation.conv_id",
        "stretch",
        # An optimal plan has at most one insertion before each row and two after the last, so steps never collide.
        step=f"stretch * {2 * segment_size} + number",
        edit="edit",
        cost=f"{base_cost} + IF(edit <> 'D' AND pair.own.fault = 'truncated', {costs.truncated}, 0)",
        new_role="""CASE WHEN edit = 'K' THEN pair.own.role
            WHEN edit <> 'D' THEN IF(endswith(label, 'u'), 'user', 'assistant') END""",
        **{
            name: f"pair.own.{name}"
            for name in ("turn", "role", "fingerprint", "fault")
        },
        gap="greatest(bigint(pair.next.turn) - pair.own.turn - 1, 0)",
        is_illegal=f"{is_in('left(pair.own.role, 1) || left(pair.next.role, 1)', _VALID_ROLE_PAIRS)} IS FALSE",
    )
