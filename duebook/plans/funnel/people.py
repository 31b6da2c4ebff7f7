"""Distinct person counts and identity resolution across applications and leads."""

from pyspark.sql import DataFrame

from duebook.functions.dates import month_key
from duebook.functions.phones import subscriber_number
from duebook.operators.attributes import pivot_all_objects, attributes_from_keys
from duebook.operators.components import connected_components
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow
from duebook.sources.scratch import materialise

# Log2 of the number of HyperLogLog buckets. This value gives a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def _union_contacts(
    lapp_meta: DataFrame, lead_meta: DataFrame, *keys: str
) -> DataFrame:
    """Pivot applications and leads, each using the attributes of its own collection, and union the results."""
    applications, leads = (
        with_columns(
            pivot_all_objects(meta, attributes_from_keys(*keys, coll_id=object_type)),
            object_type=f"'{object_type}'",
        )
        for object_type, meta in (("lapp", lapp_meta), ("lead", lead_meta))
    )
    return applications.unionByName(leads)


def estimate_distinct_people(lapp_meta: DataFrame, lead_meta: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of mobile numbers, by month of first contact."""
    contacts = project(
        _union_contacts(lapp_meta, lead_meta, "mobile_number"),
        obs_month=month_key("first_stamp"),
        person=subscriber_number("mobile_number.value"),
    ).filter("person IS NOT NULL")
    monthly_sketches = summarise(
        contacts,
        ["obs_month"],
        contacts="count(*)",
        sketch=f"hll_sketch_agg(person, {_HLL_LG_CONFIG_K})",
    )
    return project(
        monthly_sketches,
        "obs_month",
        "contacts",
        people="hll_sketch_estimate(sketch)",
        # An unpartitioned window is safe here because there is only one sketch per month.
        people_to_date="hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY obs_month ROWS UNBOUNDED PRECEDING))",
    )


def build_identity_groups(lapp_meta: DataFrame, lead_meta: DataFrame) -> DataFrame:
    """Group applications and leads into connected components by shared phone, email or tax number.

    Nodes that share an identifier are linked to the one with the smallest ID rather than pairwise, so the
    number of edges grows linearly with the number of rows.
    """
    identifiers = {
        "phone": subscriber_number("mobile_number.value"),
        "email": "nullif(lower(trim(personal_email.value)), '')",
        "tax_number": "nullif(lower(trim(pan_card.value)), '')",
    }
    contacts = _union_contacts(
        lapp_meta, lead_meta, "mobile_number", "personal_email", "pan_card"
    )
    nodes = materialise(
        project(
            contacts,
            "object_type",
            "object_id",
            node="concat(object_type, ':', object_id)",
            **identifiers,
        )
    )

    node_identifiers = nodes.unpivot("node", list(identifiers), "kind", "value").filter(
        "value IS NOT NULL"
    )
    shared_identifiers = summarise(
        node_identifiers, ["kind", "value"], hub="min(node)", holders="count(*)"
    ).filter("holders > 1")
    edges = project(
        follow(node_identifiers, shared_identifiers, ["kind", "value"], salted=True),
        a="node",
        b="hub",
    )
    components = materialise(connected_components(edges))

    component_stats = summarise(
        components, ["component"], lowest="min(node)", size="count(*)"
    )
    return project(
        nodes.join(
            follow(components, component_stats, ["component"], salted=True),
            "node",
            "left",
        ),
        "object_type",
        "object_id",
        group_id="coalesce(lowest, node)",
        group_size="coalesce(size, 1)",
    )
