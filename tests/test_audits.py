"""Hand-computed test cases for the event history and reconciliation jobs."""

from duebook.plans.applications import jobs as applications
from duebook.plans.funnel.jobs import applicant_identity_groups
from duebook.plans.ledger import jobs as ledger
from duebook.plans.loans.jobs import loan_terms
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    make_change_queue_rows,
    parse_date,
    make_event,
    make_leg,
    parse_datetime,
    make_receipt_legs,
    rows,
)


def test_edit_trail_uses_only_earlier_values_and_adjacent_stages(spark, extract):
    edits = [
        ("01", "amount", None),
        ("01", "amount", "5"),
        ("02", "Amount ", "5"),
        ("03", "amount", None),
    ]
    edits.append(("04", "amount", None))
    extract.add(
        lapp_meta=[
            make_attribute_rows("A", "lapp", stamp=f"2021-01-{day}", **{key: value})[0]
            for day, key, value in edits
        ],
        process_turnaround=[
            make_event("A", "2021-01-02", "first logged"),
            make_event("A", "2021-01-02", "last logged"),
            make_event("A", "2021-01-03", "a comment", "lapp_comment"),
            make_event("A", None, "undated"),
            make_event("A", "2021-01-04"),
        ],
    )
    columns = (
        "day(stamp)",
        "previous_value",
        "edit",
        "stage",
        "day(stage_dt)",
        "next_stage",
        "day(next_stage_dt)",
    )
    assert rows(applications.application_edit_trail(spark, extract.path), *columns) == [
        *[(1, None, "new", None, None, "first logged", 2)] * 2,
        (2, "5", "same", "last logged", 2, None, 4),
        (3, "5", "changed", "last logged", 2, None, 4),
        (4, None, "same", None, 4, None, None),
    ]


def test_bounce_recovery_counts_receipts_in_every_matching_window(spark, extract):
    def make_bounce_leg(entry_set_id: str, entry_date: str, amount: int) -> dict:
        return make_leg(
            "L",
            entry_date,
            "Loan Account Returns",
            debit=amount,
            entry_set="Bounce",
            entry_set_id=entry_set_id,
        )

    payments = {
        "2021-02-20": 1,
        "2021-03-01": 2,
        "2021-03-08": 4,
        "2021-03-09": 8,
        "2021-05-30": 16,
        "2022-01-01": 32,
    }
    bounces = [
        make_bounce_leg("a", "2021-03-01", 100),
        make_bounce_leg("b", "2021-03-01", 20),
        make_bounce_leg("b", "2021-04-01", 5),
    ]
    statuses = [
        make_leg("L", entry_date, status, head="Loan Status")
        for entry_date, status in (("2021-02-01", "Open"), ("2021-01-01", "Held"))
    ]
    receipts = [
        row
        for entry_date, amount in payments.items()
        for row in make_receipt_legs("L", entry_date, amount)
    ]
    extract.add(
        loan_entries=[
            *bounces,
            make_bounce_leg("c", "2021-12-31", 1),
            *statuses,
            *receipts,
        ]
    )
    assert rows(ledger.bounce_recovery(spark, extract.path).drop("sublan_id")) == [
        (
            "a",
            parse_date("2021-03-01"),
            100,
            125,
            "Held",
            parse_date("2021-02-20"),
            parse_date("2021-03-01"),
            6,
            14,
            30,
        ),
        (
            "b",
            parse_date("2021-03-01"),
            25,
            125,
            "Held",
            parse_date("2021-02-20"),
            parse_date("2021-03-01"),
            6,
            14,
            30,
        ),
        (
            "c",
            parse_date("2021-12-31"),
            1,
            126,
            "Held",
            parse_date("2021-05-30"),
            None,
            0,
            0,
            0,
        ),
    ]


def test_reconciliation_reports_every_mismatch_between_ledger_and_terms(spark, extract):
    def make_sanction_leg(loan_id: str, amount: int, lan_id: str = "K") -> dict:
        return make_leg(
            loan_id, "2021-01-01", "Loan Sanction", debit=amount, lan_id=lan_id
        )

    foreign_keys = {"lan_id": "K", "lapp_id": "A", "scheme_id": "S", "nach_id": "N"}
    extract.add(
        loan_entries=[
            make_sanction_leg(loan_id, 50)
            for loan_id in ("sound", "wrong", "bare", "LAN")
        ]
        + [make_sanction_leg("wrong", 1, "k")],
        sublan=[
            *make_attribute_rows(
                "sound", "sublan", sanction_amount="50 lakh", **foreign_keys
            ),
            *make_attribute_rows(
                "wrong",
                "sublan",
                sanction_amount="50",
                **foreign_keys | {"lapp_id": "a", "scheme_id": "city"},
            ),
            *make_attribute_rows(
                "unused",
                "sublan",
                sanction_amount="9",
                **dict.fromkeys(foreign_keys, " "),
            ),
        ],
        lapp_meta=make_application_rows("A"),
        lookup_meta=make_attribute_rows("S", "scheme", "Scheme ", squad="")
        + make_attribute_rows("city", "loan_city", "term", squad=""),
        sublan_collection=[
            row | {"reference_id": "sound"}
            for row in make_attribute_rows("N", "", "nach", nach_status="on")
        ],
    )
    assert rows(ledger.loan_source_reconciliation(spark, extract.path)) == [
        ("bare", 1, 50, None, "no_terms"),
        ("sound", 1, 50, 50, ""),
        ("unused", 0, 0, 9, "no_legs"),
        ("wrong", 2, 51, 50, "sanction,account,application,scheme,mandate"),
    ]


def test_product_and_scheme_loan_terms_share_a_schema(spark, extract):
    extract.add(
        sublan=[
            *make_attribute_rows(
                "new", "sublan", "core", product_id="P", lan_id="K", lapp_id="A"
            ),
            *make_attribute_rows(
                "new",
                "sublan",
                "loan_details",
                loan_tenure="6",
                product_json='{"base": {"label": "Line"}}',
            ),
            *make_attribute_rows(
                "old",
                "sublan",
                "sublan",
                scheme_id="S",
                lapp_id="A",
                tenure="12 months",
            ),
            *make_attribute_rows("K", "lan", customer_id="holder"),
        ],
        lookup_meta=make_attribute_rows(
            "S", "scheme", "scheme", scheme_label="Classic"
        ),
        lapp_meta=make_application_rows(
            "A", customer_id="applicant", loan_city_label="North"
        ),
    )
    columns = (
        "sublan_id",
        "loan_product",
        "loan_product_label",
        "sublan_loan_tenure",
        "customer_id",
        "loan_city_label",
    )
    assert rows(loan_terms(spark, extract.path), *columns) == [
        ("new", "P", "Line", 6, "holder", "North"),
        ("old", "S", "Classic", 12, "applicant", "North"),
    ]


def test_duplicate_bureau_pulls_are_charged_once(spark, extract):
    pulls = [
        ("A", "02", "cibil"),
        ("A", "01", "CIBIL "),
        (None, "03", "crif"),
        ("A", "04", "cibil_trace"),
    ]
    extract.add(
        process_turnaround=[
            make_event(lapp_id, f"2021-01-{day}", kind=kind, process_id="P")
            for lapp_id, day, kind in pulls
        ]
    )
    assert rows(
        applications.bureau_pulls(spark, extract.path),
        "lapp_id",
        "vendor",
        "process_dt",
        "cost",
    ) == [
        (None, "crif", parse_datetime("2021-01-03"), 22),
        ("A", "cibil", parse_datetime("2021-01-02"), 49),
    ]


def test_ledger_statement_lists_each_leg_of_queued_loans_once(spark, extract):
    extract.add(
        loan_entries=[
            make_leg(loan_id, "2021-01-01", "Fee ", debit=7)
            for loan_id in ("L", "L", "l", "other", "LAN")
        ],
        data_changes=make_change_queue_rows("sublan", "L", "L", "LAN", "unknown")
        + make_change_queue_rows("lapp", "other"),
    )
    assert (
        rows(
            ledger.ledger_statement(spark, extract.path),
            "sublan_id",
            "account",
            "debit",
        )
        == [("L", "Fee ", 7)] * 2
    )


def test_date_keys_shift_across_month_and_year_boundaries(spark, extract):
    dates = [
        "2020-02-14",
        "2021-11-30 23:59:59",
        "20211201",
        "20211231",
        "20210230",
        None,
    ]
    extract.add(
        lapp_meta=[
            row
            for index, lapp_date in enumerate(dates)
            for row in make_application_rows(str(index), lapp_date=lapp_date)
        ]
    )
    assert [
        row[2:] for row in rows(applications.shift_date_keys(spark, extract.path))
    ] == [
        ("20200229", False),
        ("20211215", False),
        ("20211216", True),
        ("20220115", True),
        *[(None, False)] * 2,
    ]


def test_identity_groups_link_shared_identifiers_transitively(spark, extract):
    extract.add(
        lapp_meta=[
            *make_application_rows("A", mobile_number="+919000000000"),
            *make_application_rows(
                "B", mobile_number="9000000000", personal_email=" Someone@example.test"
            ),
            *make_application_rows("C", mobile_number="123", pan_card=""),
        ],
        lead_meta=make_attribute_rows(
            "A",
            "lead",
            personal_email="someone@example.test",
            mobile_number="123",
            pan_card="",
        ),
    )
    assert rows(applicant_identity_groups(spark, extract.path)) == [
        ("lapp", "A", "lapp:A", 3),
        ("lapp", "B", "lapp:A", 3),
        ("lapp", "C", "lapp:C", 1),
        ("lead", "A", "lapp:A", 3),
    ]
