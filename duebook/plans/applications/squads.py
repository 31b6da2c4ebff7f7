"""Rules for routing applications to delivery squads."""

from pyspark.sql import DataFrame

from duebook.functions.text import first_match, matches_label, is_blank, label
from duebook.operators.attributes import (
    AttributeSpec,
    pivot_attribute_values,
    pivot_all_objects,
    attributes_from_keys,
)
from duebook.operators.frames import with_columns, project
from duebook.operators.joins import lookup

TOPUP_STATUSES = ("appraisal-topup", "topup-uncalled")

# Schemes assigned to this squad fall back to routing by the applicant's city.
DEFAULT_SQUAD = "digital"


def squad_for_status(status: str) -> str:
    """Return a SQL expression that maps an application status to its squad, or null if none applies."""
    return f"IF({matches_label(status, *TOPUP_STATUSES)}, 'topup', NULL)"


def get_scheme_squads(lookup_meta: DataFrame) -> DataFrame:
    """Return a lookup from scheme `object_id` to squad (`by_scheme`), excluding blank and default squads."""
    schemes = pivot_attribute_values(
        lookup_meta, {"by_scheme": AttributeSpec("squad", coll_type="scheme")}
    )
    return schemes.filter(
        f"NOT {is_blank('by_scheme')} AND NOT {matches_label('by_scheme', DEFAULT_SQUAD)}"
    )


def get_city_squads(lookup_meta: DataFrame) -> DataFrame:
    """Return a lookup from normalised `city` label to squad (`by_city`), excluding blank squads."""
    attribute_specs = {"by_city": AttributeSpec("squad", "loan_city", "term")}
    cities = pivot_attribute_values(
        with_columns(lookup_meta, city=label("object_id")), attribute_specs, ["city"]
    )
    return cities.filter(f"NOT {is_blank('by_city')}")


def route_to_squads(lapp_meta: DataFrame, lookup_meta: DataFrame) -> DataFrame:
    """Assign each application a squad by type, falling back to scheme and then city, and record which rule matched."""
    applications = pivot_all_objects(
        lapp_meta,
        attributes_from_keys(
            "lapp_status", "req_scheme_id", "loan_city", coll_id="lapp"
        ),
    )
    routed = with_columns(applications, by_type=squad_for_status("lapp_status.value"))
    routed = lookup(
        routed, get_scheme_squads(lookup_meta), {"object_id": "req_scheme_id.value"}
    )
    routed = lookup(
        routed, get_city_squads(lookup_meta), {"city": label("loan_city.value")}
    )
    return project(
        routed,
        lapp_id="object_id",
        squad="coalesce(by_type, by_scheme, by_city, '')",
        squad_source=first_match(
            {rule: f"by_{rule} IS NOT NULL" for rule in ("type", "scheme", "city")},
            "none",
        ),
    )
