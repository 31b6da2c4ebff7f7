"""Exact substring deduplication of long passages, using a distributed suffix array.

1. Each text is split into overlapping *chunks*: runs of windows that share an anchor (see `suffixes`). Every
   window in a chunk contains its *core*, the bytes starting at the anchor, and the core's hash is the chunk's
   *bucket*. A bucket is therefore one interval of the corpus's sparse suffix array. Only positions and bucket
   IDs are shuffled.
2. A chunk's bytes are fetched only if its bucket contains another chunk. Tasks sort buckets and emit repeated spans.
3. A bucket that is too large for one task is sorted in blocks. The distinct chunks in each block are then split
   into smaller chunks with longer cores for another pass. This handles skew however much of the corpus contains
   a passage, and terminates at the latest when the core covers a full window.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr
from xxhash import xxh3_64_intdigest

from duebook.llm.columns import DOCUMENT_KEY, join_results, let, pack_rows, named_struct
from duebook.llm.suffixes import (
    count_anchor_offsets,
    iter_anchored_chunks,
    compute_repeat_extents,
)
from duebook.llm.tasks import (
    materialise_with_cleanup,
    map_groups,
    apply_text_udf,
    texts_to_bytes,
)
from duebook.operators.aggregates import top_k_per_key
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup, restrict
from duebook.operators.series import SeriesWindow
from duebook.sources.scratch import materialise

MIN_REPEAT_BYTES = 400
# Short enough to catch any typical passage of over 50 words, but long enough not to match common stock sentences.
MIN_PASSAGE_BYTES = 250
MIN_BYTES_UPPER_BOUND = 100_000

# Approximate number of suffix bytes that a task sorts at once.
BLOCK_BYTES = 1_600_000
# Maximum number of sub-chunks that a chunk in an oversized bucket is split into for the next pass.
FAN_OUT = 16

_CHUNK_POSITIONS_SCHEMA = (
    "ARRAY<STRUCT<bucket: BIGINT, start: INT, stop: INT, lead: INT>>"
)
_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, stop: INT>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `spans`: each document's maximal repeated UTF-8 byte ranges, as zero-based [`start`, `stop`) offsets.

    A byte is repeated if it lies in a substring of `min_bytes` bytes that also occurs at another position, in the
    same document or a different one. All occurrences are reported, and matches never cross document boundaries.
    Null text is treated as empty, and duplicate rows count as repeats of each other. IDs may be null or non-unique.
    Texts are searched in full regardless of length, and empty input returns an empty DataFrame. `block_bytes` only
    controls how the work is partitioned.
    """
    joined = join_results(
        docs, DOCUMENT_KEY, _compute_spans_by_key(docs, min_bytes, block_bytes)
    )
    return joined.withColumn("spans", expr("coalesce(spans, array())"))


def find_repeats_by_length(
    docs: DataFrame, min_bytes: Mapping[str, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add one column per entry in `min_bytes`, containing the `find_repeats` spans for that minimum length.

    Every long repeat lies within a span of shorter repeats. Only the shortest length therefore needs a full scan;
    each later search is limited to the documents in which the previous one found a long enough span.
    """
    (shortest_name, shortest_window), *longer_windows = sorted(
        min_bytes.items(), key=itemgetter(1)
    )

    def compute_span_columns() -> DataFrame:
        spans = _compute_spans_by_key(docs, shortest_window, block_bytes)
        all_spans = spans.withColumnRenamed("spans", shortest_name)
        for name, window in longer_windows:
            candidates = spans.filter(
                f"exists(spans, span -> span.stop - span.start >= {window})"
            )
            candidate_docs = materialise(
                restrict(
                    docs.select("doc_id", "text"), candidates, {"key": DOCUMENT_KEY}
                )
            )
            spans = _compute_spans_by_key(candidate_docs, window, block_bytes)
            all_spans = all_spans.join(
                spans.withColumnRenamed("spans", name), "key", "left"
            )
        return all_spans

    joined = join_results(
        docs,
        DOCUMENT_KEY,
        materialise_with_cleanup(docs.sparkSession, compute_span_columns),
    )
    return joined.withColumns({name: coalesce(name, array()) for name in min_bytes})


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, keeping all rows.

    A character is removed if any of its bytes falls within a span.
    """
    joined = lookup(
        pack_rows(docs, key=DOCUMENT_KEY),
        _compute_spans_by_key(docs, min_bytes, BLOCK_BYTES),
        ["key"],
    )
    aligned_span = named_struct(
        start=_nearest_char_boundary("span.start", -1),
        stop=_nearest_char_boundary("span.stop", 1),
    )
    aligned_spans = let(
        f"transform(spans, span -> {aligned_span})", data="binary(row.text)"
    )
    cleaned_text = expr(
        f"IF(spans IS NULL, row.text, string({bytes_outside_spans('row.text', aligned_spans)}))"
    )
    return joined.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def bytes_outside_spans(text: str, spans: str) -> str:
    """Return a SQL expression for the bytes of `text` outside `spans`, which must be sorted."""
    gaps_template = "zip_with(array_prepend(cuts.stop, 0), array_append(cuts.start, length(data)), (low, high) -> {})"
    retained_parts = gaps_template.format(
        "string(substring(data, low + 1, high - low))"
    )
    return let(
        f"binary(concat_ws('', {retained_parts}))",
        data=f"binary(coalesce({text}, ''))",
        cuts=spans,
    )


def _nearest_char_boundary(offset: str, direction: int) -> str:
    """Return a SQL expression for the nearest UTF-8 character boundary in `data` from `offset` in `direction`."""
    is_char_start = "substring(data, edge + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    boundaries = f"filter(sequence({offset}, {offset} + {3 * direction}), edge -> edge >= 0 AND {is_char_start})"
    return f"coalesce(get({boundaries}, 0), {offset})"


def _compute_spans_by_key(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    if not 0 < window <= MIN_BYTES_UPPER_BOUND:
        raise ValueError(f"min_bytes must be from 1 to {MIN_BYTES_UPPER_BOUND}")
    keyed_docs = project(
        docs.filter(f"octet_length(text) >= {window}"), "text", key=DOCUMENT_KEY
    )
    return materialise_with_cleanup(
        docs.sparkSession,
        lambda: _merge_spans(
            _find_repeated_spans(keyed_docs, window, max(block_bytes // window, 4))
        ),
    )


def _find_repeated_spans(
    keyed_docs: DataFrame, window: int, chunks_per_block: int
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `stop`) that together cover all repeated bytes."""
    layout_col = apply_text_udf(
        keyed_docs,
        partial(_chunk_text, window=window),
        f"places {_CHUNK_POSITIONS_SCHEMA}, echoes {_SPANS_SCHEMA}",
    )
    chunk_layouts = materialise(
        keyed_docs.select("key", layout_col.alias("layout")).select("key", "layout.*")
    )
    candidates = _with_block_counts(
        project(chunk_layouts, "key", "inline(places)"), chunks_per_block
    )
    positions_by_key = materialise(
        summarise(
            candidates,
            ["key"],
            places="collect_set(struct(bucket, blocks, start, stop, lead))",
        )
    )
    chunk_expr = "struct(p.bucket, p.blocks, p.start, p.lead, substring(data, p.start + 1, p.stop - p.start) AS bytes)"
    chunk_array_expr = let(f"transform(places, p -> {chunk_expr})", data="binary(text)")
    chunks = materialise(
        project(
            follow(keyed_docs, positions_by_key, ["key"]),
            "key",
            f"inline({chunk_array_expr})",
        )
    )

    span_dfs = [project(chunk_layouts, "key", "inline(echoes)")]
    num_offsets = count_anchor_offsets(window)
    while True:
        salted_chunks = with_columns(
            chunks, block="pmod(xxhash64(bucket, blocks, key, start), blocks)"
        )
        span_dfs.append(materialise(_find_repeats_in_blocks(salted_chunks, window)))
        if (skewed_chunks := salted_chunks.filter("blocks > 1")).isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        distinct_chunks = top_k_per_key(
            skewed_chunks, ["bucket", "block", "lead", "bytes"], "key, start", 1
        )
        num_offsets = -(-num_offsets // FAN_OUT)
        chunks = materialise(
            _with_block_counts(
                materialise(
                    _split_by_anchor_offset(distinct_chunks, window, num_offsets)
                ),
                chunks_per_block,
            )
        )


def _chunk_text(
    text: bytes, window: int
) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Return the positions of a text's distinct chunks and the merged spans of chunks duplicated within it.

    Periodic text has an anchor in every period. Identical chunks are deduplicated here, so only the first
    occurrence is passed downstream.
    """
    core_length = window - count_anchor_offsets(window) + 1
    positions = []
    first_starts = {}
    duplicate_stops = {}
    for start, anchor, stop in iter_anchored_chunks(text, window):
        first_start = first_starts.setdefault(text[start:stop], start)
        if first_start == start:
            positions.append(
                (
                    xxh3_64_intdigest(text[anchor : anchor + core_length]) >> 1,
                    start,
                    stop,
                    anchor - start,
                )
            )
        else:
            duplicate_stops[first_start], duplicate_stops[start] = (
                first_start + stop - start,
                stop,
            )
    merged_spans = []
    for start, stop in sorted(duplicate_stops.items()):
        merged_spans.append(
            (
                (
                    merged_spans.pop()[0]
                    if merged_spans and start <= merged_spans[-1][1]
                    else start
                ),
                stop,
            )
        )
    return positions, merged_spans


def _with_block_counts(chunks: DataFrame, chunks_per_block: int) -> DataFrame:
    """Drop chunks in singleton buckets and add `blocks`, the number of blocks each remaining bucket needs."""
    bucket_sizes = summarise(chunks, ["bucket"], size="count(*)").filter("size > 1")
    return follow(
        chunks,
        project(bucket_sizes, "bucket", blocks=f"ceil(size / {chunks_per_block})"),
        ["bucket"],
    )


def _find_repeats_in_blocks(chunks: DataFrame, window: int) -> DataFrame:
    """Return the span of each chunk that is repeated within its block."""

    def find_spans(table: pa.Table, group_bounds: np.ndarray) -> pa.Table:
        chunk_bytes = texts_to_bytes(table["bytes"])
        anchor_offsets = table["lead"].to_numpy()
        chunk_bounds = np.cumsum([0, *map(len, chunk_bytes)])
        left_extents, right_extents = compute_repeat_extents(
            np.frombuffer(b"".join(chunk_bytes), np.uint8),
            chunk_bounds,
            anchor_offsets,
            group_bounds,
            window,
        )
        anchors = table["start"].to_numpy() + anchor_offsets
        spans = {
            "start": (anchors - left_extents).astype(np.int32),
            "stop": (anchors + right_extents).astype(np.int32),
        }
        return pa.table({"key": table["key"], **spans}).filter(right_extents > 0)

    output_schema = (
        f"key {chunks.schema['key'].dataType.simpleString()}, start INT, stop INT"
    )
    return map_groups(
        chunks.drop("blocks"), ["bucket", "block"], find_spans, output_schema
    )


def _split_by_anchor_offset(
    chunks: DataFrame, window: int, num_offsets: int
) -> DataFrame:
    """Split each chunk by binning its windows on their start offset from the anchor, `num_offsets` offsets per bin."""
    min_offset = f"lead + {window} - length(bytes)"
    binned = with_columns(
        chunks,
        lot=f"explode(sequence(int(({min_offset}) DIV {num_offsets}), int(lead DIV {num_offsets})))",
    )
    anchored = with_columns(binned, anchor=f"lead - lot * {num_offsets}")
    return project(
        with_columns(anchored, skipped=f"greatest(anchor - {num_offsets - 1}, 0)"),
        "key",
        bucket=f"xxhash64(substring(bytes, anchor + 1, {window - num_offsets + 1}))",
        start="start + skipped",
        lead="anchor - skipped",
        bytes=f"substring(bytes, skipped + 1, anchor - skipped + {window})",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted `spans` array per key.

    A key has at most a few spans per chunk, so the number of rows per key is bounded by the length of its text.
    """
    key_window = SeriesWindow(["key"], "start, stop")
    flagged = with_columns(
        spans.distinct(), opens=f"IF(start <= {key_window.before('max(stop)')}, 0, 1)"
    )
    merged = summarise(
        with_columns(flagged, run=key_window.total("opens")),
        ["key", "run"],
        start="min(start)",
        stop="max(stop)",
    )
    return summarise(
        merged, ["key"], spans="sort_array(collect_list(struct(start, stop)))"
    )
