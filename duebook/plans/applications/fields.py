"""Specs and parsers for the columns derived from application attributes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import mixed_time, years_between, year_first_date
from duebook.functions.numbers import (
    parse_bounded_int,
    leading_decimal,
    leading_integer,
)
from duebook.functions.text import matches_label, is_blank, null_if_blank
from duebook.operators.attributes import (
    pivot_all_objects,
    filter_by_attributes,
    attributes_from_keys,
)
from duebook.operators.frames import project

# Ages outside this range are treated as data entry errors.
MIN_AGE, MAX_AGE = 21, 99

_IS_ARCHIVED = f"coalesce({matches_label('is_archived.value', 'yes')}, false)"


@dataclass(frozen=True)
class FieldSpec:
    """Spec for deriving a column from the pivoted attribute `key`, which defaults to the column name."""

    read: Callable[[str], str]
    key: str | None = None


def _truncate(value: str, max_length: int | None) -> str:
    return value if max_length is None else f"left({value}, {max_length})"


def parsed_field(parser: Callable[[str], str], key: str | None = None) -> FieldSpec:
    """Define a field that applies `parser` to the attribute value."""
    return FieldSpec(lambda attr: parser(f"{attr}.value"), key)


def raw_field(key: str | None = None) -> FieldSpec:
    """Define a field that returns the attribute value unchanged."""
    return parsed_field(lambda value: value, key)


def text(max_length: int | None = None, key: str | None = None) -> FieldSpec:
    """Define a text field truncated to `max_length`: '' for a null value, null only if the attribute is absent."""
    return FieldSpec(
        lambda attr: f"IF({attr}.present, coalesce({_truncate(f'{attr}.value', max_length)}, ''), NULL)",
        key,
    )


def non_blank_field(max_length: int | None = None, key: str | None = None) -> FieldSpec:
    """Define a text field truncated to `max_length`, with blank values converted to null."""
    return parsed_field(
        lambda value: null_if_blank(value, _truncate(value, max_length)), key
    )


def flag_field(predicate: Callable[[str], str], key: str | None = None) -> FieldSpec:
    """Define a flag that is 1 if the value satisfies `predicate`, 0 otherwise, and null if the attribute is absent."""
    return FieldSpec(
        lambda attr: f"IF({attr}.present, IF({predicate(f'{attr}.value')}, 1, 0), NULL)",
        key,
    )


TEXT_FIELDS = {
    "channel_code": text(50),
    "referral_code": text(50, "rcode"),
    "requested_scheme": text(50, "req_scheme_id"),
    "req_product_id": text(100),
    "loan_city": text(),
    "utm_source": text(50),
    "utm_medium": text(50),
    "utm_source_medium": text(50),
    "utm_referrer": text(),
    "utm_campaign": text(50),
    "utm_campaign_id": text(100),
    "current_stage": text(50, "lapp_stage"),
    "current_status": parsed_field(
        lambda value: f"coalesce({value}, '')", "lapp_status"
    ),
    "nbfc": text(100),
    "educational_qualification": text(50),
    "employer_name": text(255),
    "employment_year": text(50),
    "gender": text(50),
    "marital_status": text(50),
    "job_type": text(50),
    "squad": non_blank_field(100, "delivery_squad"),
    "lead_id": non_blank_field(100),
    "utm_device": text(10),
    "utm_mobile_os": text(10),
    "utm_term": text(),
    "gclid": text(),
    "customer_id": text(50),
    "dob": non_blank_field(),
    "employment_duration": text(),
    "emi_outflow": text(),
    "rent_outflow": text(),
    "utm_ad": non_blank_field(200),
    "utm_adset": non_blank_field(200),
    "utm_ad_id": text(),
    "utm_time": text(),
    "relationship_manager": non_blank_field(),
    "utm_origin": non_blank_field(),
    "utm_origin_flow": non_blank_field(),
    "job_subtype": non_blank_field(),
    "end_use": non_blank_field(),
    "doc_combo": non_blank_field(),
    "kyc_method": non_blank_field(),
    "no_offers_reason": non_blank_field(),
    "no_offers_id": non_blank_field(),
    "equifax_score": non_blank_field(),
    "equifax_writeoff": non_blank_field(),
    "equifax_overdue": non_blank_field(),
    "equifax_temp_rejection": non_blank_field(),
    "equifax_temp_reason": non_blank_field(),
    "mapp_id": text(50),
    "credit_score": non_blank_field(),
    "non_financial_credit_score": non_blank_field(),
    "preferred_agreement_method": text(),
    "lt_generic_fail": text(),
}


def build_typed_fields(as_of: date) -> dict[str, FieldSpec]:
    """Build the field specs for amounts, scores, dates and flags. Out-of-range numbers are replaced with 0."""

    def parse_age(dob: str) -> str:
        years = years_between(year_first_date(dob), as_of)
        return null_if_blank(
            dob, f"IF({years} BETWEEN {MIN_AGE} AND {MAX_AGE}, {years}, 0)"
        )

    return {
        "req_amount": parsed_field(
            lambda value: leading_decimal(value, "DECIMAL(11,0)")
        ),
        "fixed_income": parsed_field(
            lambda value: leading_decimal(_truncate(value, 6), "DECIMAL(8,0)")
        ),
        "requested_tenure": parsed_field(
            lambda value: parse_bounded_int(value, 240), "req_tenure"
        ),
        "cibil_score": parsed_field(
            lambda value: parse_bounded_int(_truncate(value, 3), 999)
        ),
        "crif_score": parsed_field(lambda value: parse_bounded_int(value, 999)),
        "age": parsed_field(parse_age, "dob"),
        "lapp_datetime": parsed_field(mixed_time),
        "bank_statement_read": flag_field(
            lambda value: matches_label(value, "full"), "read_bank_statement"
        ),
        "auto_approval": flag_field(lambda value: matches_label(value, "yes")),
        "auto_reject": flag_field(
            lambda value: f"NOT {is_blank(value)}", "auto_rejection_rule"
        ),
        "auto_reject_reason": text(key="auto_rejection_rule"),
        "kyc_completed_dt": FieldSpec(
            lambda attr: f"IF({matches_label(f'{attr}.value', 'yes')}, {attr}.stamp, NULL)",
            "kyc_verified",
        ),
    }


def _parse_zipcode(value: str) -> str:
    return null_if_blank(
        value, f"IF(length({value}) <= 6, greatest({leading_integer(value)}, 0), 0)"
    )


PERSONAL_FIELDS = {
    "full_name": text(),
    "personal_email": text(),
    "mobile_number": text(15),
    "pan_card": non_blank_field(10),
    "home_addr_line1": text(),
    "home_addr_line2": text(),
    "home_city": text(),
    "home_zipcode": parsed_field(_parse_zipcode),
    "office_addr_line1": text(),
    "office_addr_line2": text(),
    "office_city": text(),
    "office_zipcode": parsed_field(_parse_zipcode),
    "office_landline_no": text(),
    "official_email": text(),
    "company_mca_id": text(255),
    "ip": text(),
    "salary_account_no": text(20),
    "salary_bank_name": text(),
    "ecs_cust_name": text(),
    "ecs_bank": text(),
    "ecs_bank_acc_no": non_blank_field(),
    "ecs_ifsc_code": non_blank_field(20),
    "business_name": non_blank_field(),
    "business_address": text(),
    "business_addr_line1": text(),
    "business_addr_line2": text(),
    "business_city": text(),
    "business_zipcode": parsed_field(_parse_zipcode),
    "business_monthly_sales": text(),
    "business_monthly_gp": text(),
    "business_monthly_np": text(),
    "fathers_name": non_blank_field(),
    "mothers_maiden_name": non_blank_field(),
    "aadhar_uid": non_blank_field(),
    "permanent_address1": non_blank_field(key="permanent_addr_line1"),
    "permanent_address2": non_blank_field(key="permanent_addr_line2"),
    "permanent_city": non_blank_field(),
    "permanent_zipcode": non_blank_field(),
}


def get_live_applications(
    lapp_meta: DataFrame, fields: Mapping[str, FieldSpec], **extra_columns: str
) -> DataFrame:
    """Return `lapp_id`, `fields` and any `extra_columns` from `pivot_all_objects`, one row per non-archived application."""
    attribute_keys = {name: field.key or name for name, field in fields.items()}
    applications = pivot_all_objects(
        lapp_meta,
        attributes_from_keys(*attribute_keys.values(), "is_archived", coll_id="lapp"),
    )
    return project(
        applications.filter(f"NOT {_IS_ARCHIVED}"),
        lapp_id="object_id",
        **{name: field.read(attribute_keys[name]) for name, field in fields.items()},
        **extra_columns,
    )


def get_archived_application_ids(lapp_meta: DataFrame) -> DataFrame:
    """Return the `object_id` of every archived application."""
    return filter_by_attributes(
        lapp_meta, attributes_from_keys("is_archived", coll_id="lapp"), _IS_ARCHIVED
    )
