"""Loan terms, built from the key/value table `sublan` and the objects it references.

A *product* loan embeds its product as JSON. An older *scheme* loan references a shared scheme and
stores the same terms under different keys. A single pivot extracts the attributes of both kinds,
and the `with_` functions then join the referenced objects.
"""

from pyspark.sql import DataFrame

from duebook.functions.dates import (
    day_key,
    format_long_date,
    try_add_months,
    parse_long_date,
    year_first_date,
)
from duebook.functions.numbers import leading_decimal, leading_integer
from duebook.functions.text import is_blank
from duebook.operators.attributes import (
    AttributeSpec,
    pivot_attribute_values,
    pivot_attributes,
    attributes_from_keys,
)
from duebook.operators.documents import with_json_fields
from duebook.operators.frames import with_columns, project
from duebook.operators.joins import lookup
from duebook.operators.scope import FULL_SCOPE, Scope

# Source table -> lookup key column, in the argument order of `build_all_terms`.
SOURCE_KEYS = {
    "sublan": "object_id",
    "sublan_collection": "reference_id",
    "lookup_meta": "object_id",
    "lapp_meta": "object_id",
}

LOAN_KIND_EXPR = "IF(is_product, 'product', 'scheme')"

# Terms common to both kinds of loan: (collection type, key) for a product loan, then for a scheme loan.
_SHARED_TERMS = {
    "loan_product": (("core", "product_id"), ("sublan", "scheme_id")),
    "lapp_id": (("core", "lapp_id"), ("sublan", "lapp_id")),
    "nbfc": (("core", "nbfc"), ("sublan", "nbfc")),
    "virtual_account": (("core", "virtual_account"), ("sublan", "virtual_account")),
    "tenure": (("loan_details", "loan_tenure"), ("sublan", "tenure")),
    "interest_rate": (("loan_details", "interest_rate"), ("sublan", "interest_rate")),
    "sanction_amount": (
        ("loan_details", "sanction_amount"),
        ("sublan", "sanction_amount"),
    ),
    "setup_date": (("loan_details", "setup_date"), ("sublan", "setup_date")),
    "advance_instalments": (
        ("loan_details", "advance_instalments"),
        ("sublan", "advance_instalments"),
    ),
}

_ATTRIBUTES = {
    **{
        f"{kind}_{term}": AttributeSpec(key, "sublan", coll_type)
        for term, sources in _SHARED_TERMS.items()
        for kind, (coll_type, key) in zip(("product", "scheme"), sources, strict=True)
    },
    **attributes_from_keys(
        "product_json", "loan_end_date", coll_id="sublan", coll_type="loan_details"
    ),
    **attributes_from_keys("lan_id", "nach_max_amount", coll_id="sublan"),
    **attributes_from_keys("nach_id", "agreement_id", "ops_process_id"),
    "any_term": AttributeSpec(None, "sublan"),
    "any_advance_instalments": AttributeSpec("advance_instalments", "sublan"),
    "dealer_code": AttributeSpec("dealer_code", "sublan", "dealer"),
    "dealer_discount": AttributeSpec("dealer_discount", "sublan", "sublan"),
    "emi_end_date": AttributeSpec("emi_end_date", "txn", "txn"),
}

# Descriptive term -> (JSON path for a product loan, source column for a scheme loan).
_DESCRIPTION_SOURCES = {
    "loan_product_label": ("base.label", "scheme_label"),
    "loan_end_use": ("base.end_use", "decided_end_use"),
    "bureau_account_type": ("bureau.account_type", "scheme_account_type"),
    "sublan_instalment_method": (
        "instalment.instalment_method",
        "scheme_instalment_method",
    ),
    "disbursal_beneficiary": ("disbursal.beneficiary", "scheme_beneficiary"),
    "sublan_dealer_code": ("dealer.type", "dealer_code"),
}

_SCHEME_ATTRIBUTES = {
    "scheme_label": AttributeSpec("scheme_label", "scheme", "scheme"),
    "scheme_account_type": AttributeSpec("bureau_account_type", "scheme", "scheme"),
    "product_category": AttributeSpec("product_category", "scheme", "scheme"),
    "scheme_instalment_method": AttributeSpec("default", "instalment_method", "scheme"),
    "scheme_beneficiary": AttributeSpec("default", "disbursal_beneficiary", "scheme"),
}

_APPLICATION_ATTRIBUTES = {
    "applicant_id": AttributeSpec("customer_id", "lapp"),
    "decided_end_use": AttributeSpec("decision_end_use", "lapp"),
    "loan_city_label": AttributeSpec("loan_city_label", "lapp"),
    "hypothecation": AttributeSpec("debt_hypothecation", "lapp"),
}

_MANDATE_ATTRIBUTES = attributes_from_keys(
    "nach_status", "nach_umrn", "nach_mandate_id", "nach_process", "nach_frequency"
)
_AGREEMENT_ATTRIBUTES = attributes_from_keys(
    "agreement_process", "agreement_created_date", coll_type="agreement"
)

_TYPED_TERMS = (
    "loan_product",
    "lapp_id",
    "customer_id",
    "nbfc",
    "sublan_virtual_account",
    "sublan_loan_tenure",
    "sublan_loan_interest_rate",
    "sublan_loan_amount",
    "sublan_setup_date",
    "sublan_advance_instalments",
)
_MANDATE_TERMS = (
    *_MANDATE_ATTRIBUTES,
    "nach_max_amount",
    *_AGREEMENT_ATTRIBUTES,
    "dealer_code",
    "dealer_discount",
    "loan_advance_instalments",
)

PUBLISHED_TERMS = (
    *_TYPED_TERMS,
    *_DESCRIPTION_SOURCES,
    "product_category",
    "loan_city_label",
    "hypothecation",
    *_MANDATE_TERMS,
)

_PRODUCT_JSON_PATHS = {name: path for name, (path, _) in _DESCRIPTION_SOURCES.items()}
_SCHEME_COLUMNS = {name: column for name, (_, column) in _DESCRIPTION_SOURCES.items()}


def _parse_count(attribute: str) -> str:
    value = f"{attribute}.value"
    return f"IF({attribute}.present AND {is_blank(value)}, 0, {leading_integer(value)})"


def extract_base_terms(sublan: DataFrame) -> DataFrame:
    """Pivot `sublan` to one row per loan with its own typed terms and foreign keys.

    `has_terms` is false for an object with no attributes in the `sublan` collection.
    """
    is_product = "product_loan_product.present"
    loans = with_columns(
        pivot_attributes(sublan, _ATTRIBUTES),
        is_product=is_product,
        **{
            term: f"IF({is_product}, product_{term}, scheme_{term})"
            for term in _SHARED_TERMS
        },
    )
    return project(
        loans,
        "is_product",
        "emi_end_date",
        sublan_id="object_id",
        has_terms="any_term.present",
        loan_product="loan_product.value",
        lapp_id="lapp_id.value",
        nbfc="nbfc.value",
        sublan_virtual_account="virtual_account.value",
        sublan_loan_tenure=leading_integer("tenure.value"),
        sublan_loan_interest_rate=leading_decimal("interest_rate.value"),
        sublan_loan_amount=leading_decimal("sanction_amount.value"),
        sublan_setup_date=year_first_date("setup_date.value"),
        sublan_advance_instalments=_parse_count("advance_instalments"),
        loan_advance_instalments=_parse_count("any_advance_instalments"),
        nach_max_amount=leading_decimal("nach_max_amount.value"),
        dealer_code="dealer_code.value",
        dealer_discount=leading_decimal("dealer_discount.value"),
        stated_end_date="loan_end_date.value",
        product_json="IF(is_product, product_json.value, NULL)",
        account_id="IF(is_product, lan_id.value, NULL)",
        scheme_id="IF(is_product, NULL, loan_product.value)",
        mandate_id="IF(any_term.present, nach_id.value, NULL)",
        agreement_id="IF(any_term.present, IF(agreement_id.present, agreement_id, ops_process_id).value, NULL)",
    )


def with_account_holder(loans: DataFrame, sublan: DataFrame) -> DataFrame:
    """Add `holder_id`, the customer of a product loan's parent account."""
    accounts = pivot_attribute_values(
        sublan, {"holder_id": AttributeSpec("customer_id", "lan")}
    )
    return lookup(loans, accounts, {"object_id": "account_id"})


def with_application(loans: DataFrame, lapp_meta: DataFrame) -> DataFrame:
    """Join the applicant, end use, city and hypothecation from the loan's application."""
    return lookup(
        loans,
        pivot_attribute_values(lapp_meta, _APPLICATION_ATTRIBUTES),
        {"object_id": "lapp_id"},
    )


def with_scheme(loans: DataFrame, lookup_meta: DataFrame) -> DataFrame:
    """Join the scheme-level terms to each scheme loan."""
    return lookup(
        loans,
        pivot_attribute_values(lookup_meta, _SCHEME_ATTRIBUTES),
        {"object_id": "scheme_id"},
    )


def with_customer(
    loans: DataFrame, sublan: DataFrame, lapp_meta: DataFrame
) -> DataFrame:
    """Add the application columns and `customer_id`: the account holder, or the applicant for a scheme loan."""
    joined = with_application(with_account_holder(loans, sublan), lapp_meta)
    return with_columns(joined, customer_id="IF(is_product, holder_id, applicant_id)")


def with_mandate_and_agreement(
    loans: DataFrame, sublan_collection: DataFrame
) -> DataFrame:
    """Join the mandate and agreement that the loan references, provided their `reference_id` matches the loan."""
    for attributes, join_key in (
        (_MANDATE_ATTRIBUTES, "mandate_id"),
        (_AGREEMENT_ATTRIBUTES, "agreement_id"),
    ):
        pivoted = pivot_attribute_values(
            sublan_collection, attributes, keys=["reference_id", "object_id"]
        )
        loans = lookup(
            loans, pivoted, {"reference_id": "sublan_id", "object_id": join_key}
        )
    return loans


def build_product_terms(sublan: DataFrame) -> DataFrame:
    """Return the terms of product loans."""
    loans = with_json_fields(
        extract_base_terms(sublan).filter("is_product"),
        "product_json",
        _PRODUCT_JSON_PATHS,
    )
    loans = with_columns(with_account_holder(loans, sublan), customer_id="holder_id")
    return loans.select("sublan_id", *_TYPED_TERMS, *_PRODUCT_JSON_PATHS)


def build_scheme_terms(
    sublan: DataFrame, lookup_meta: DataFrame, lapp_meta: DataFrame
) -> DataFrame:
    """Return the terms of scheme loans."""
    loans = with_scheme(
        extract_base_terms(sublan).filter("has_terms AND NOT is_product"), lookup_meta
    )
    loans = with_columns(with_application(loans, lapp_meta), customer_id="applicant_id")
    return project(
        loans,
        "sublan_id",
        *_TYPED_TERMS,
        **_SCHEME_COLUMNS,
        product_category="product_category",
    )


def build_mandate_terms(sublan: DataFrame, sublan_collection: DataFrame) -> DataFrame:
    """Return the mandate, agreement and dealer terms of all loans."""
    loans = with_mandate_and_agreement(
        extract_base_terms(sublan).filter("has_terms"), sublan_collection
    )
    return loans.select("sublan_id", *_MANDATE_TERMS)


def with_planned_end(loans: DataFrame) -> DataFrame:
    """Add `planned_end` (setup date plus tenure) and the end date stated in the loan's terms."""
    loans_with_planned_end = with_columns(
        loans, planned_end=try_add_months("sublan_setup_date", "sublan_loan_tenure")
    )
    end_date_expr = f"coalesce({parse_long_date('emi_end_date.value')}, planned_end)"
    loans_with_scheme_end = with_columns(
        loans_with_planned_end,
        scheme_end=f"IF(NOT is_product AND emi_end_date.present, {end_date_expr}, NULL)",
    )
    return with_columns(
        loans_with_scheme_end,
        sublan_loan_end_date=f"IF(is_product, stated_end_date, {day_key('scheme_end')})",
        sublan_loan_end_date_label=format_long_date("scheme_end"),
    )


def build_all_terms(
    sublan: DataFrame,
    sublan_collection: DataFrame,
    lookup_meta: DataFrame,
    lapp_meta: DataFrame,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return one row per in-scope product or scheme loan, with all terms and all referenced objects joined."""
    loan_attributes = scope.narrow(sublan, "object_id")
    sublan_collection = scope.narrow(sublan_collection, "reference_id")
    sublan = scope.linked(loan_attributes, "lan_id").narrow(sublan, "object_id")
    lapp_meta = scope.linked(loan_attributes, "lapp_id").narrow(lapp_meta, "object_id")

    loans = with_planned_end(extract_base_terms(loan_attributes))
    # Extract the product fields before the joins to avoid shuffling the raw JSON.
    loans = with_json_fields(
        loans,
        "product_json",
        {f"product_{name}": path for name, path in _PRODUCT_JSON_PATHS.items()},
    )
    loans = with_mandate_and_agreement(
        with_scheme(loans, lookup_meta), sublan_collection
    )
    return with_columns(
        with_customer(loans, sublan, lapp_meta),
        **{
            name: f"IF(is_product, product_{name}, {column})"
            for name, column in _SCHEME_COLUMNS.items()
        },
    )
