"""Operators for entity-attribute-value (EAV) tables, which store one row per write.

An object's attribute is its `meta_value` for a `meta_key`, scoped to a collection (`coll_id`) and a
type (`coll_type`). The row with the latest `stamp` wins, even if its value is blank, and ties go to
the greatest value. An attribute with no rows is absent, which is distinct from null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.text import matches_label, label, normalize_labels, literal
from duebook.operators.documents import with_json_objects
from duebook.operators.frames import project, summarise
from duebook.operators.joins import restrict
from duebook.sources.scratch import materialise

ITEM_FIELDS = ("coll_id", "coll_type", "meta_key", "meta_value")
ITEMS_SCHEMA = f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in ITEM_FIELDS)}>>"

# Spark rows must be under 2 GB, and an object's collected item array is larger than its JSON text.
MAX_PACKED_BYTES = 1_000_000_000

# Encode each write as bytes that sort by (stamp, value): 19 digits of microseconds, then '=' and the value if it
# is not null. A struct would also work, but Spark copies every struct in the aggregation buffer for each input row.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_TICK = "INTERVAL '0.000001' SECOND"
_OFFSET = 5 * 10**18
_ENCODE_WRITE_SQL = f"binary(concat_ws('=', string((stamp - {_EPOCH}) DIV {_TICK} + {_OFFSET}), meta_value))"
_DECODE_WRITE_SQL = f"""named_struct(
    'present', {{0}} IS NOT NULL,
    'value', IF(length({{0}}) > 19, string(substring({{0}}, 21)), NULL),
    'stamp', {_EPOCH} + {_TICK} * (bigint(string(substring({{0}}, 1, 19))) - {_OFFSET}))"""


@dataclass(frozen=True)
class AttributeSpec:
    """Identifies an attribute by key, collection and type. A field set to None matches any value."""

    meta_key: str | None
    coll_id: str | None = None
    coll_type: str | None = None

    def labels(self) -> dict[str, str]:
        """Return the normalised label that each specified column must match."""
        return {
            column: normalize_labels(value)[0]
            for column, value in vars(self).items()
            if value is not None
        }


def attributes_from_keys(
    *keys: str, coll_id: str | None = None, coll_type: str | None = None
) -> dict[str, AttributeSpec]:
    """Map each key to an attribute spec in the given collection and type."""
    return {key: AttributeSpec(key, coll_id, coll_type) for key in keys}


def pivot_attributes(
    meta: DataFrame,
    attributes: Mapping[str, AttributeSpec],
    keys: Sequence[str] = ("object_id",),
) -> DataFrame:
    """Pivot to one row per object that has any of the attributes, each as a struct of `present`, `value` and `stamp`.

    Regardless of the number of attributes, this takes one scan and one shuffle of one row per object per task.
    """
    return project(
        _get_latest_writes(meta, attributes, keys),
        *keys,
        **_decode_attributes(attributes),
    )


def _decode_attributes(attributes: Mapping[str, AttributeSpec]) -> dict[str, str]:
    return {name: _DECODE_WRITE_SQL.format(f"`{name}`") for name in attributes}


def _get_latest_writes(
    meta: DataFrame, attributes: Mapping[str, AttributeSpec], keys: Sequence[str]
) -> DataFrame:
    labels_by_attribute = {
        name: attribute.labels() for name, attribute in attributes.items()
    }
    label_exprs = {
        column: label(column)
        for labels in labels_by_attribute.values()
        for column in labels
    }
    matching_rows = meta.filter(_any_attribute_predicate(labels_by_attribute))
    return summarise(
        project(
            matching_rows,
            *keys,
            **label_exprs,
            key_hash=f"hash({label('meta_key')})",
            written=_ENCODE_WRITE_SQL,
        ),
        keys,
        **{
            name: f"max(written) FILTER (WHERE {_attribute_predicate(labels)})"
            for name, labels in labels_by_attribute.items()
        },
    )


def pivot_attribute_values(
    meta: DataFrame,
    attributes: Mapping[str, AttributeSpec],
    keys: Sequence[str] = ("object_id",),
) -> DataFrame:
    """Like `pivot_attributes`, but return plain values, with null for absent attributes."""
    return project(
        pivot_attributes(meta, attributes, keys),
        *keys,
        **{name: f"`{name}`.value" for name in attributes},
    )


def _attribute_predicate(labels: Mapping[str, str]) -> str:
    """Build the predicate for one attribute. It runs per row and attribute, so a cheap integer check comes first."""
    conditions = [f"{column} = {literal(value)}" for column, value in labels.items()]
    if "meta_key" in labels:
        conditions.insert(0, f"key_hash = hash({literal(labels['meta_key'])})")
    return " AND ".join(conditions)


def _any_attribute_predicate(
    labels_by_attribute: Mapping[str, Mapping[str, str]],
) -> str:
    """Build a predicate matching any requested attribute, using one set lookup per collection and type."""
    keys_by_scope: dict[str, list[str | None]] = {}
    for labels in labels_by_attribute.values():
        scope = [
            matches_label(column, value)
            for column, value in labels.items()
            if column != "meta_key"
        ]
        keys_by_scope.setdefault(" AND ".join(scope) or "true", []).append(
            labels.get("meta_key")
        )
    wildcard_predicates = [
        scope for scope, keys in keys_by_scope.items() if None in keys
    ]
    key_predicates = [
        f"{matches_label('meta_key', *keys)} AND {scope}"
        for scope, keys in keys_by_scope.items()
        if None not in keys
    ]
    return " OR ".join(wildcard_predicates + key_predicates)


def pivot_all_objects(
    meta: DataFrame, attributes: Mapping[str, AttributeSpec]
) -> DataFrame:
    """Pivot attributes for every object, adding `row_count`, `first_stamp` and `last_stamp` over all its rows."""
    object_stats = summarise(
        meta,
        ["object_id"],
        row_count="count(*)",
        first_stamp="min(stamp)",
        last_stamp="max(stamp)",
    )
    joined = object_stats.join(
        _get_latest_writes(meta, attributes, ["object_id"]), "object_id", "left"
    )
    return project(joined, *object_stats.columns, **_decode_attributes(attributes))


def filter_by_attributes(
    meta: DataFrame, attributes: Mapping[str, AttributeSpec], condition: str
) -> DataFrame:
    """Return the `object_id` of each object that has any of the attributes and satisfies `condition` on them."""
    return pivot_attributes(meta, attributes).filter(condition).select("object_id")


class ObjectTooLargeError(ValueError):
    """Raised when an object's packed attributes exceed the row size limit."""


def pack_attributes(
    meta: DataFrame, objects: DataFrame, max_bytes: int = MAX_PACKED_BYTES
) -> DataFrame:
    """Pack the rows of each object in `objects` into one JSON array, returning `object_id`, `items`, `item_count`.

    Items are sorted so the output is deterministic. Sizes are checked before any items are collected,
    and `ObjectTooLargeError` is raised if an array would exceed `max_bytes`.
    """
    item_expr = (
        f"to_json(struct({', '.join(ITEM_FIELDS)}), map('ignoreNullFields', 'false'))"
    )
    items = materialise(
        project(restrict(meta, objects, ["object_id"]), "object_id", item=item_expr)
    )
    sizes = summarise(items, ["object_id"], size="sum(octet_length(item) + 1) + 1")
    if oversized := sizes.filter(f"size > {max_bytes}").first():
        raise ObjectTooLargeError(
            f"{oversized.object_id} would take {oversized.size} bytes, and a row may have {max_bytes}"
        )
    return summarise(
        items,
        ["object_id"],
        items="concat('[', array_join(sort_array(collect_list(item)), ','), ']')",
        item_count="count(*)",
    )


def with_parsed_items(archive: DataFrame, payload_col: str) -> DataFrame:
    """Parse the JSON in `payload_col` into `items`. A malformed payload yields null rather than a partial array."""
    return with_json_objects(archive, payload_col, ITEM_FIELDS, "items")


def unpack_attributes(archive: DataFrame, key_col: str, items_col: str) -> DataFrame:
    """Explode the JSON arrays in `items_col`, as written by `pack_attributes`, into one attribute row per item."""
    return archive.selectExpr(
        f"{key_col} AS object_id",
        f"inline(from_json({items_col}, '{ITEMS_SCHEMA}', map('mode', 'FAILFAST')))",
    )
