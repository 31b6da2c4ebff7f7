"""Test jobs on small inputs against manually calculated results."""

from decimal import Decimal

from duebook.plans.applications import jobs as applications
from duebook.plans.ledger import jobs as ledger
from duebook.plans.loans import jobs as loans
from duebook.sources.warehouse import Warehouse
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    parse_date,
    make_instalment_legs,
    make_leg,
    parse_datetime,
    make_receipt_legs,
    rows,
)


def test_restructuring_pack_includes_only_selected_loans(spark, extract, output_dir):
    for loan_id in ("late", "closed"):
        instalment_legs = make_instalment_legs(
            loan_id, "2021-08-01", 90, 10
        ) + make_instalment_legs(loan_id, "2021-09-01", 90, 10)
        extract.add(
            loan_entries=[
                row | {"due_date": row["entry_date"]} for row in instalment_legs
            ]
        )
    extract.add(
        loan_entries=[
            make_leg("late", "2021-07-01", "Loan Account Principal", debit=1000),
            *make_receipt_legs("late", "2021-09-05", 130),
            make_leg("late", "2022-02-01", "Loan Account Excess", credit=5),
            make_leg("closed", "2022-01-15", "Closed"),
            *make_instalment_legs("at the limit", "2021-10-02", 90, 10),
        ]
    )
    pack_df = ledger.restructuring_pack(spark, extract.path, output_dir)
    assert rows(pack_df) == [
        ("late", 121, 820, 70, 0, 5, 885, 130, 1, 70, parse_date("2021-09-01"))
    ]
    statement_df = Warehouse(spark, extract.path, output_dir).read(
        "pack_daily_balance_statement"
    )
    assert rows(statement_df) == rows(
        ledger.daily_balance_statement(spark, extract.path, loans=["late"])
    )

    loan_filter = {"loans": ["at the limit", "unknown"]}
    assert rows(
        ledger.restructuring_pack(spark, extract.path, **loan_filter),
        "dpd_days",
        "net_owed",
    ) == [(90, 10)]
    assert rows(
        ledger.instalments_left(spark, extract.path, **loan_filter), "left_amount"
    ) == [(100,)]
    assert rows(
        ledger.repayment_summary(spark, extract.path, **loan_filter), "gross_left"
    ) == [(100,)]


def test_schedule_is_parsed_only_from_valid_json(spark, extract):
    # The malformed JSON documents are deliberate, synthetic test cases.
    expected_tenures = {
        '{"tenure": 12}]': None,
        '{"tenure": 12}] junk': None,
        '{"tenure": 12, "x": 1, "x": 2}': 12,
        '{"tenure": 1e2}': 1,
        '{"tenure": "1e2"}': 1,
    }
    extract.add(
        loan_entries=[
            make_leg(raw_json, "2021-12-01", "Current Meta", current_meta=raw_json)
            for raw_json in expected_tenures
        ]
    )
    assert (
        dict(rows(loans.schedule_asof(spark, extract.path), "sublan_id", "loan_tenure"))
        == expected_tenures
    )


def test_product_terms_cast_typed_columns_and_preserve_strings(spark, extract):
    loan_details = {
        "loan_tenure": "12 months",
        "interest_rate": "14.255",
        "sanction_amount": "1,500",
        "setup_date": "20210131",
        "advance_instalments": " ",
        "product_json": '{"base": {"label": 10.0, "end_use": ["car"]}, "dealer": {"type": "Shop "}}',
    }
    extract.add(
        sublan=make_attribute_rows(
            "A", "sublan", "core", product_id="", lan_id="account"
        )
        + make_attribute_rows("A", "sublan", "loan_details", **loan_details)
        + make_attribute_rows("account", "lan", customer_id="C1")
    )
    (terms,) = loans.product_loan_terms(spark, extract.path).collect()
    assert terms[:4] == ("A", "", None, "C1")
    assert terms[6:11] == (12, Decimal("14.26"), 1, parse_date("2021-01-31"), 0)
    assert (terms.loan_product_label, terms.loan_end_use, terms.sublan_dealer_code) == (
        "10.0",
        None,
        "Shop ",
    )


def test_aggregates_charges_and_income_by_month(spark, extract):
    extract.add(
        loan_entries=[
            make_leg(
                "A",
                "2021-10-05",
                "Loan Account Processing Fees",
                debit=100,
                entry_set="Processing Fees",
            ),
            make_leg(
                "A",
                "2021-10-05",
                "Loan Account Processing Fees",
                debit=18,
                entry_set="GST Processing Fees",
            ),
            make_leg(
                "A", "2021-10-05", "Processing Fees", credit=100, head="Fee Income"
            ),
            make_leg(
                "A", "2021-10-05", "Insurance Fees", credit=200, head="Fee Income"
            ),
            make_leg("A", "2021-10-20", "Penalty Interest", credit=7),
            make_leg(
                "A",
                "2021-11-02",
                "Loan Account Processing Fees",
                credit=118,
                entry_set="Receipt",
            ),
            make_leg(
                "A",
                "2021-12-20",
                "Loan Account Late Payment Fees",
                debit=50,
                entry_set="Late Payment Fees",
            ),
            *make_instalment_legs("A", "2021-12-01", 90, 10),
        ]
    )
    charges_df = loans.monthly_charges(spark, extract.path)
    assert rows(
        charges_df,
        "obs_month",
        "processing_fees",
        "cum_processing_fees",
        "penalty_dues",
        "cum_penalty_dues",
    ) == [
        ("202110", 118, 118, 0, 7),
        ("202111", 0, 118, 0, 7),
        ("202112", 0, 118, 50, 57),
    ]
    income_df = loans.monthly_income(spark, extract.path)
    assert rows(
        income_df,
        "obs_month",
        "fees_income_pf",
        "fees_income_insurance",
        "interest_income_monthly_interest",
    ) == [
        ("202110", 100, 30, 0),
        ("202111", 0, 30, 0),
        ("202112", 0, 30, 10),
    ]
    bounce_metrics_df = loans.bounce_metrics_point_in_time(spark, extract.path)
    assert rows(bounce_metrics_df, "obs_month", "first_bounce_month") == [
        ("202110", None),
        ("202111", None),
        ("202112", "202112"),
    ]


def test_end_date_uses_schedule_for_product_loans_and_terms_otherwise(spark, extract):
    terms = {"loan_tenure": "1", "setup_date": "20210131", "loan_end_date": "as agreed"}
    extract.add(
        loan_entries=[
            make_leg("product", "2021-11-10", "Loan Sanction"),
            make_leg(
                "product",
                "2021-12-10",
                "Current Meta",
                current_meta='{"end_date": "20220705"}',
            ),
            *(
                make_leg(loan_id, "2021-12-10", "Loan Sanction")
                for loan_id in ("spelt", "unknown")
            ),
        ],
        sublan=make_attribute_rows("product", "sublan", "core", product_id="P1")
        + make_attribute_rows("product", "sublan", "loan_details", **terms)
        + make_attribute_rows("spelt", "sublan", "core", lan_id="account")
        + make_attribute_rows("spelt", "txn", "txn", emi_end_date="5 mARCH,2022"),
    )
    assert rows(loans.loan_end_dates(spark, extract.path)) == [
        (
            "product",
            "202111",
            parse_date("2021-02-28"),
            "28 February, 2021",
            "as agreed",
            None,
        ),
        (
            "product",
            "202112",
            parse_date("2022-07-05"),
            "05 July, 2022",
            "as agreed",
            None,
        ),
        ("spelt", "202112", None, None, "20220305", "05 March, 2022"),
        ("unknown", "202112", None, None, None, None),
    ]


def test_milestones_exclude_legs_dated_after_month_end(spark, extract):
    extract.add(
        loan_entries=[
            *make_instalment_legs("A", "2021-12-01", 90, 10),
            make_leg("A", "2021-11-20", "Loan Disbursed", credit=500),
            make_leg("A", "2021-11-02", "Loan Disbursed", credit=500),
            make_leg("A", "2021-10-30", "loan sanction "),
            *make_receipt_legs("A", "2021-11-25", 40),
            make_leg("A", "2021-12-05", "Collection Account", credit=40, head="Bank"),
        ]
    )
    assert rows(loans.loan_milestones(spark, extract.path)) == [
        ("A", "202110", "20211030", None, None, None, None),
        ("A", "202111", "20211030", "20211102", parse_date("2021-11-25"), None, None),
        (
            "A",
            "202112",
            "20211030",
            "20211102",
            parse_date("2021-11-25"),
            parse_date("2021-12-01"),
            "202112",
        ),
    ]


def test_last_debit_outcome_uses_first_posted_outcome_of_max_transaction_id_per_month(
    spark, extract
):
    def make_debit_leg(entry_date: str, transaction_id: str, **columns) -> dict:
        return make_leg(
            "A",
            entry_date,
            "Presented",
            txn_set="NACH Update",
            txn_set_id=transaction_id,
            **columns
        )

    extract.add(
        loan_entries=[
            make_debit_leg("2021-09-05", "T9"),
            make_debit_leg("2021-09-20", "T10", head="Bank"),
            make_leg(
                "A",
                "2021-10-02",
                "Loan Account Returns",
                txn_set_id="T9",
                entry_set="Bounce",
            ),
            make_leg(
                "A", "2021-09-06", "Collection Account", txn_set_id="T9", head="Bank"
            ),
            make_debit_leg("2021-11-05", "T11", head="NACH"),
            make_debit_leg("2021-12-05", "T12"),
        ]
    )
    assert rows(loans.last_debit_outcome(spark, extract.path)) == [
        ("A", "202109", "Bounce", parse_date("2021-10-02")),
        ("A", "202110", None, None),
        ("A", "202111", "success", parse_date("2021-11-05")),
        ("A", "202112", None, None),
    ]


def test_agreement_lookup_falls_back_to_process_id_only_without_agreement_id(
    spark, extract
):
    def make_collection_rows(
        loan_id: str, object_id: str, coll_type: str, **attributes
    ) -> list[dict]:
        return [
            row | {"reference_id": loan_id}
            for row in make_attribute_rows(object_id, "", coll_type, **attributes)
        ]

    extract.add(
        sublan=make_attribute_rows(
            "A",
            "sublan",
            nach_id="N",
            ops_process_id="P",
            nach_max_amount="2500.50 INR",
        )
        + make_attribute_rows(
            "B",
            "sublan",
            nach_id="N",
            ops_process_id="Q",
            agreement_id="lost",
            advance_instalments="",
        ),
        sublan_collection=make_collection_rows("A", "N", "nach", nach_status="Active ")
        + make_collection_rows("A", "P", "agreement", agreement_process="signed")
        + make_collection_rows("B", "Q", "agreement", agreement_process="signed"),
    )
    columns = (
        "sublan_id",
        "nach_status",
        "nach_max_amount",
        "agreement_process",
        "loan_advance_instalments",
    )
    assert rows(loans.mandate_and_agreement(spark, extract.path), *columns) == [
        ("A", "Active ", Decimal("2500.50"), "signed", None),
        ("B", None, None, None, 0),
    ]


def test_assigns_squad_by_type_then_scheme_then_city(spark, extract):
    extract.add(
        lapp_meta=make_application_rows(
            "A", lapp_status="Topup-Uncalled ", req_scheme_id="S1"
        )
        + make_application_rows("B", req_scheme_id="S1", loan_city="pune")
        + make_application_rows("C", req_scheme_id="S2", loan_city="PUNE ")
        + make_application_rows("D", req_scheme_id="s1", loan_city="agra"),
        lookup_meta=make_attribute_rows("S1", "scheme", "scheme", squad="Retail ")
        + make_attribute_rows("S2", "scheme", "scheme", squad="Digital")
        + make_attribute_rows(
            "Pune", "loan_city", "term", stamp="2020-01-01", squad="zone 1"
        )
        + make_attribute_rows("Pune", "loan_city", "term", squad="west")
        + make_attribute_rows("agra", "loan_city", "term", squad=" "),
    )
    assert rows(applications.assign_squads(spark, extract.path)) == [
        ("A", "topup", "type"),
        ("B", "Retail ", "scheme"),
        ("C", "west", "city"),
        ("D", "", "none"),
    ]


def test_verification_steps_use_lowest_active_loan_id_per_account(spark, extract):
    processes_by_loan = {
        "L1": ("closed", "P1"),
        "L2": ("active", " "),
        "L3": ("Active ", "P3"),
        "L4": ("active", "P4"),
    }
    extract.add(
        lapp_meta=make_application_rows("A", lan_id="account")
        + make_application_rows("B")
        + make_application_rows("C", is_archived="Yes"),
        sublan=[
            row
            for loan_id, (status, process_id) in processes_by_loan.items()
            for row in make_attribute_rows(
                loan_id,
                "sublan",
                lan_id="account",
                ops_process=status,
                ops_process_id=process_id,
            )
        ],
        sublan_collection=make_attribute_rows(
            "P3", "", "bv", bv_created_date="2021-03-04 05:06:07", bv_closed_date="soon"
        )
        + make_attribute_rows(
            "P3", "", "cpv_resi", cpv_resi_vendor="v" * 101, bv_vendor="misfiled"
        )
        + make_attribute_rows("P4", "", "bv", bv_vendor="another"),
    )
    assert rows(applications.verification_steps(spark, extract.path)) == [
        (
            "A",
            "account",
            "P3",
            parse_datetime("2021-03-04 05:06:07"),
            *[None] * 7,
            "v" * 100,
        ),
        ("B", "", "", *[None] * 9),
    ]


def test_sums_bureau_balances_by_debt_category(spark, extract):
    accounts = [
        ("A", "housing loan ", "100.25"),
        ("A", "Microfinance – Housing Loan", "1,500"),
        ("A", "Microfinance - Housing Loan", "7"),
        ("A", "", "-2"),
        ("A", None, "1000"),
        ("A", "Credit Card", " "),
        ("B", "Kisan Credit Card", "NA"),
        (None, "Credit Card", "5"),
    ]
    columns = ("lapp_id", "acct_type", "current_bal")
    extract.add(
        credit_accounts=[
            dict(zip(columns, account, strict=True)) for account in accounts
        ]
    )
    assert rows(applications.bureau_exposure(spark, extract.path)) == [
        ("A", Decimal("101.25"), None, 5),
        ("B", None, 0, None),
    ]


def test_instalment_interest_excludes_months_without_billed_instalment(spark, extract):
    extract.add(
        loan_entries=[
            *make_instalment_legs("A", "2021-10-05", 90, 10),
            make_leg(
                "A",
                "2021-11-05",
                "Days Interest",
                credit=9,
                head="Interest Income",
                entry_set="Instalment",
            ),
            *make_instalment_legs("A", "2021-12-05", 92, 8),
            make_leg(
                "A",
                "2021-12-06",
                "Loan Account Monthly Instalment",
                debit=25,
                entry_set="advance emi ",
            ),
        ]
    )
    assert rows(loans.monthly_instalments(spark, extract.path)) == [
        ("A", "202110", 100, 10, 90, None, 100, 10, 90),
        ("A", "202111", 0, 0, 0, 100, 100, 10, 90),
        ("A", "202112", 125, 8, 92, 0, 225, 18, 182),
    ]


def test_scheme_loan_terms_join_scheme_and_application_attributes(spark, extract):
    extract.add(
        sublan=make_attribute_rows(
            "A",
            "sublan",
            "sublan",
            scheme_id="S1",
            lapp_id="P1",
            tenure="NA",
            setup_date="2021-02-30",
        )
        + make_attribute_rows("A", "sublan", "dealer", dealer_code="D7")
        + make_attribute_rows(
            "lost",
            "sublan",
            "sublan",
            scheme_id="unknown",
            lapp_id="unknown",
            tenure="6.9 months",
        )
        + make_attribute_rows("product", "sublan", "core", product_id=""),
        lookup_meta=make_attribute_rows("S1", "scheme", "scheme", scheme_label="Sofa")
        + make_attribute_rows("S1", "instalment_method", "scheme", default="flat")
        + make_attribute_rows(
            "S1", "disbursal_beneficiary", "scheme", default="dealer"
        ),
        lapp_meta=make_application_rows(
            "P1", customer_id="C1", decision_end_use="home"
        ),
    )
    loan_columns = (
        "sublan_id",
        "loan_product",
        "sublan_loan_tenure",
        "sublan_setup_date",
        "sublan_dealer_code",
    )
    joined_columns = (
        "loan_product_label",
        "sublan_instalment_method",
        "disbursal_beneficiary",
        "customer_id",
        "loan_end_use",
    )
    assert rows(
        loans.scheme_loan_terms(spark, extract.path), *loan_columns, *joined_columns
    ) == [
        ("A", "S1", 0, None, "D7", "Sofa", "flat", "dealer", "C1", "home"),
        ("lost", "unknown", 6, None, None, None, None, None, None, None),
    ]
