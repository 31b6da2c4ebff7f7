"""Reconcile the ledger with the loan terms, and check the referential integrity of the terms."""

from functools import reduce

from pyspark.sql import DataFrame

from duebook.functions.numbers import leading_decimal, from_cents
from duebook.functions.text import matches_label, null_if_blank
from duebook.operators.aggregates import Tally, aggregate_by_key
from duebook.operators.attributes import (
    AttributeSpec,
    pivot_attribute_values,
    attributes_from_keys,
)
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import missing_from
from duebook.plans.loans.legs import is_loan, prepare_loan_legs, net_debit
from duebook.sources.scratch import materialise

# Maps each reference kind to the attribute that holds its foreign key.
_FOREIGN_KEYS = {"application": "lapp_id", "scheme": "scheme_id", "mandate": "nach_id"}

_RECONCILIATION_CHECKS = {
    "no_terms": "has_terms IS NULL",
    "no_legs": "legs IS NULL",
    "sanction": f"terms_sanction <> {from_cents('sanctioned')}",
    "account": "lan_id <> lowest_account OR lan_id <> highest_account",
    **{kind: f"broken_{kind}" for kind in _FOREIGN_KEYS},
}


def reconcile_loans(
    entries: DataFrame,
    sublan: DataFrame,
    sublan_collection: DataFrame,
    lookup_meta: DataFrame,
    lapp_meta: DataFrame,
) -> DataFrame:
    """Return each loan that has legs or terms, with both sanction amounts and its comma-separated `problems`."""
    measures = {
        "legs": Tally("sum", "1"),
        "sanctioned": net_debit(account="Loan Sanction"),
    }
    ledger_totals = summarise(
        aggregate_by_key(prepare_loan_legs(entries), ["sublan_id", "lan_id"], measures),
        ["sublan_id"],
        **{name: f"sum({name})" for name in measures},
        lowest_account="min(lan_id)",
        highest_account="max(lan_id)",
    )
    terms = materialise(_extract_loan_terms(sublan))
    broken_references = _find_broken_references(
        terms, sublan_collection, lookup_meta, lapp_meta
    )
    problem_exprs = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in _RECONCILIATION_CHECKS.items()
    )
    return project(
        ledger_totals.join(
            terms.join(broken_references, "sublan_id", "left"), "sublan_id", "full"
        ),
        "sublan_id",
        legs="coalesce(legs, 0)",
        ledger_sanction=from_cents("coalesce(sanctioned, 0)"),
        terms_sanction="terms_sanction",
        problems=f"concat_ws(',', {problem_exprs})",
    )


def _extract_loan_terms(sublan: DataFrame) -> DataFrame:
    attributes = attributes_from_keys(
        "sanction_amount", "lan_id", *_FOREIGN_KEYS.values(), coll_id="sublan"
    )
    return project(
        pivot_attribute_values(
            sublan, attributes | {"any_term": AttributeSpec(None, "sublan")}
        ).filter(is_loan("object_id")),
        sublan_id="object_id",
        has_terms="true",
        terms_sanction=leading_decimal("sanction_amount"),
        lan_id=null_if_blank("lan_id"),
        **{kind: null_if_blank(attribute) for kind, attribute in _FOREIGN_KEYS.items()},
    )


def _find_broken_references(
    terms: DataFrame,
    sublan_collection: DataFrame,
    lookup_meta: DataFrame,
    lapp_meta: DataFrame,
) -> DataFrame:
    """Flag loans with unmatched foreign keys, checking all reference kinds in a single anti-join.

    The join is salted to handle skew, as many loans may reference the same scheme.
    """
    schemes = lookup_meta.filter(matches_label("coll_type", "scheme"))
    targets = (
        project(lapp_meta, "object_id", kind="'application'", owner="''"),
        project(schemes, "object_id", kind="'scheme'", owner="''"),
        project(sublan_collection, "object_id", kind="'mandate'", owner="reference_id"),
    )
    foreign_keys = terms.unpivot(
        "sublan_id", list(_FOREIGN_KEYS), "kind", "object_id"
    ).filter("object_id IS NOT NULL")
    references = with_columns(foreign_keys, owner="IF(kind = 'mandate', sublan_id, '')")
    valid_keys = reduce(DataFrame.unionByName, targets).distinct()
    unmatched = missing_from(references, valid_keys, valid_keys.columns, salted=True)
    return summarise(
        unmatched,
        ["sublan_id"],
        **{f"broken_{kind}": f"max(kind = '{kind}')" for kind in _FOREIGN_KEYS},
    )
