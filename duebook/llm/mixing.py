"""Mix sources to target weights using weighted fair queueing. Uses only built-in Spark functions.

Each source is a queue of documents, reshuffled for each epoch. A document's virtual finish time is
the cumulative word count of its queue, itself included, divided by the source's target. All queues are range-sorted
together by finish time and truncated at the budget, so every prefix of the mix also has the target proportions,
to within one document per source.

Only ids and sizes are queued. Running totals are computed per slice of a queue, so sources can be arbitrarily large.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, monotonically_increasing_id, regexp_extract

from duebook.llm.columns import join_results, pack_rows, split_words
from duebook.llm.tasks import materialise_with_cleanup
from duebook.operators.aggregates import Tally
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow, lookup
from duebook.operators.running import with_row_number, with_running_aggregates
from duebook.operators.series import SeriesWindow
from duebook.sources.scratch import materialise

SLICES_PER_PARTITION = 4

_DOCUMENT_SOURCE_KEY = "struct(doc_id AS id, source, xxhash64(text) AS content)"
# Spark part file names contain the writer task's number and the file's sequence number within that task.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


@dataclass(frozen=True)
class MixBudget:
    """Limits for a mix: `share` times the corpus word count, with each document sampled at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, with sources sorted by code point, nulls last."""
    sources = with_columns(
        docs.select("source").distinct(),
        whole="0",
        unnamed="int(source IS NULL)",
        name="nvl(source, '')",
    )
    numbered = with_row_number(sources, "whole", ["unnamed", "name"], "place")
    return project(
        numbered,
        "source",
        weight=f"array({', '.join(map(str, weight_cycle))})[int((place - 1) % {len(weight_cycle)})]",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Add the sampling plan to each document (`doc_id`, `source`, `text`).

    `weights` has one `weight` per `source`, and the budget is allocated in proportion to it. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. The added columns are
    the document's `size` in words, its `source_size`, the source's `target`, the number of words sampled from the
    document (`taken`), and the word offsets at which its copies start in the mix (`positions`).

    Null is treated as a regular source. Sources without a positive weight and documents without words are never
    sampled. Rows with the same id, source and text are sampled together. Documents are never split, so one that is
    far larger than its source's target blocks that source's queue. Ties in finish time are broken by the random
    shuffle key. Empty input gives empty output. The result depends only on the rows and the `seed`,
    not on row order or partitioning.
    """
    return join_results(
        docs,
        _DOCUMENT_SOURCE_KEY,
        materialise_with_cleanup(
            docs.sparkSession,
            lambda: _compute_sampling_decisions(docs, weights, budget, seed),
        ),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Build the mix described by `plan_mix`: the rows of `docs` in queue order, repeated as often as they are sampled.

    Use `with_positions` to recover this order after writing the mix and reading it back.
    """
    decisions = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _compute_sampling_decisions(docs, weights, budget, seed).filter(
            "taken > 0"
        ),
    )
    sampled = follow(
        pack_rows(docs, key=_DOCUMENT_SOURCE_KEY),
        decisions.select("key", "positions"),
        ["key"],
    )
    return (
        project(sampled, "row", position="explode(positions)")
        .orderBy("position")
        .select("row.*")
    )


def with_positions(mix: DataFrame) -> DataFrame:
    """Add `position`, a numeric array that sorts the rows into their input order or write order.

    Spark reads a directory's files in order of size, not name, so for file-backed rows the sort key is built from
    the task and sequence numbers in the part file name, followed by the row index.
    """
    try:
        file_metadata = mix.metadataColumn("_metadata")
    except AnalysisException:
        return mix.withColumn("position", array(monotonically_increasing_id()))
    part_numbers = (
        regexp_extract(file_metadata["file_name"], _PART_FILE_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return mix.withColumn("position", array(*part_numbers, file_metadata["row_index"]))


def _compute_sampling_decisions(
    docs: DataFrame, weights: DataFrame, budget: MixBudget, seed: int
) -> DataFrame:
    doc_sizes = project(
        docs, key=_DOCUMENT_SOURCE_KEY, size=f"bigint(size({split_words('text')}))"
    )
    entries = summarise(doc_sizes, ["key"], size="max(size)", load="sum(size)")
    entries = materialise(with_columns(entries, queue="struct(key.source AS source)"))
    source_weights = summarise(
        weights, ["struct(source) AS queue"], weight="double(sum(weight))"
    )
    sources = materialise(
        lookup(
            summarise(entries, ["queue"], source_size="sum(load)"),
            source_weights,
            ["queue"],
        )
    )
    word_budget = budget.share * (
        sources.selectExpr("sum(source_size)").first()[0] or 0
    )
    targets = _allocate_source_targets(sources, word_budget, budget.max_epochs)

    queued = _build_sampling_queue(
        entries.filter("load > 0"),
        targets.filter("target > 0"),
        budget.max_epochs,
        seed,
    )
    within_budget = queued.filter(f"mixed <= {int(word_budget)}")
    sampled_positions = summarise(
        within_budget, ["key"], positions="sort_array(collect_list(mixed - load))"
    )
    return project(
        lookup(follow(entries, targets, ["queue"]), sampled_positions, ["key"]),
        "key",
        "size",
        "source_size",
        "target",
        taken="size * coalesce(array_size(positions), 0)",
        positions="coalesce(positions, array())",
    )


def _allocate_source_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across sources by single-pass water-filling.

    Sources saturate in order of capacity per unit weight. For each source, assume all earlier ones are saturated
    and divide the remaining budget by the remaining weight. The maximum of these candidates is the true fill level.
    """
    capacity_expr = f"{max_epochs} * source_size"
    weighted_sources = with_columns(
        sources.filter("weight > 0"),
        whole="0",
        place=f"-{capacity_expr} / weight",
        tie="xxhash64(queue)",
    )
    total_capacity = (
        weighted_sources.selectExpr(f"sum({capacity_expr})").first()[0] or 0
    )
    remaining_aggs = {
        "rest_room": Tally("sum", capacity_expr),
        "rest_weight": Tally("sum", "weight"),
    }
    running_totals = with_running_aggregates(
        weighted_sources, "whole", ["place", "tie"], remaining_aggs
    )
    fill_level = (
        running_totals.selectExpr(
            f"max(({word_budget!r}D - ({total_capacity} - rest_room)) / rest_weight)"
        ).first()[0]
        or 0.0
    )
    return project(
        sources,
        "queue",
        "source_size",
        target=f"IF(weight > 0, least({capacity_expr}, {fill_level!r}D * weight), 0)",
    )


def _build_sampling_queue(
    entries: DataFrame, targets: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Return one row per entry and epoch, with the mix's cumulative word count up to and including it as `mixed`."""
    num_slices = SLICES_PER_PARTITION * int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    epoch_entries = project(
        entries, "key", "queue", "load", epoch=f"explode(sequence(0, {epochs - 1}))"
    )
    with_shuffle_keys = with_columns(
        epoch_entries, draw=f"shiftrightunsigned(xxhash64({seed}, epoch, key), 1)"
    )
    sliced = with_columns(
        with_shuffle_keys,
        slice=f"epoch * {num_slices} + draw DIV {2**63 // num_slices + 1}",
    )
    queue_totals = follow(
        _with_running_total(sliced, ["queue"], "draw, key", "queued"),
        targets,
        ["queue"],
    )
    finish_times = materialise(
        project(queue_totals, "key", "load", "draw", finish="queued / target")
    )
    # Materialise so that all downstream readers see the same range partition boundaries.
    range_partitioned = materialise(
        with_columns(
            finish_times.repartitionByRange("finish", "draw"),
            slice="spark_partition_id()",
        )
    )
    return _with_running_total(range_partitioned, [], "finish, draw, key", "mixed")


def _with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add the running total of `load` per key, ordered by slice and then by `order_by` within each slice."""
    slice_totals = summarise(df, [*keys, "slice"], slice_load="sum(load)")
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    slice_offsets = project(
        slice_totals,
        *keys,
        "slice",
        carried=f"sum(slice_load) OVER ({partition_clause} ORDER BY slice) - slice_load",
    )
    local_total_expr = SeriesWindow([*keys, "slice"], order_by).total("load")
    return project(
        df.join(slice_offsets, [*keys, "slice"]),
        *df.columns,
        **{output_col: f"carried + {local_total_expr}"},
    )
