"""Tests for the portfolio, funnel and ledger reports against hand-calculated results.

The `book` fixture has three loans, all disbursed in September, with instalments of 90 principal and 10 interest.
Their month-end days past due (DPD), after applying the two-day grace period, are:

    loan     Sep  Oct  Nov  Dec
    late       0   26   56   87   never pays
    cured      0   26    0    0   pays October's instalment on 3 November, a day after the grace period
    closed     0    0    0        pays October's instalment on 2 November and closes on the 20th
"""

from decimal import Decimal

import pytest

from duebook.plans.applications import jobs as applications
from duebook.plans.funnel import jobs as funnel
from duebook.plans.ledger import jobs as ledger
from duebook.plans.loans import jobs as loans
from duebook.plans.portfolio import jobs as portfolio
from tests.building import (
    Extract,
    make_application_rows,
    make_attribute_rows,
    parse_date,
    make_event,
    make_instalment_legs,
    make_leg,
    parse_datetime,
    make_receipt_legs,
    rows,
)


def make_disbursal_legs(loan_id: str, entry_date: str, amount: int) -> list[dict]:
    return [
        make_leg(loan_id, entry_date, "Loan Sanction", debit=amount),
        make_leg(loan_id, entry_date, "Loan Disbursed", credit=amount),
        make_leg(loan_id, entry_date, "Loan Account Principal", debit=amount),
    ]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> str:
    entries = [
        *make_disbursal_legs("late", "2021-09-10", 1000),
        *(
            row
            for month in (10, 11, 12)
            for row in make_instalment_legs("late", f"2021-{month}-05", 90, 10)
        ),
        make_leg("late", "2021-10-07", "Loan Account Returns", entry_set="Bounce"),
        *make_disbursal_legs("cured", "2021-09-15", 600),
        *make_instalment_legs("cured", "2021-10-05", 90, 10),
        *make_receipt_legs("cured", "2021-11-03", 100),
        *make_disbursal_legs("closed", "2021-09-20", 400),
        make_leg(
            "closed", "2021-09-20", "Processing Fees", credit=8, head="Fee Income"
        ),
        make_leg(
            "closed", "2021-09-20", "Insurance Fees", credit=20, head="Fee Income"
        ),
        *make_instalment_legs("closed", "2021-10-05", 90, 10),
        *make_receipt_legs("closed", "2021-11-02", 100),
        make_leg("closed", "2021-11-20", "Closed", head="Loan Status"),
    ]
    terms = [
        *make_attribute_rows(
            "late", "sublan", "core", product_id="Car", nbfc="North ", lan_id="first"
        ),
        *make_attribute_rows(
            "cured", "sublan", "core", product_id="CAR", nbfc="north", lan_id="first"
        ),
        *make_attribute_rows(
            "closed", "sublan", "core", product_id="Car", lan_id="second"
        ),
        *make_attribute_rows("first", "lan", customer_id="C1"),
        *make_attribute_rows("second", "lan", customer_id="C2"),
    ]
    return (
        Extract(tmp_path_factory.mktemp("book"))
        .add(loan_entries=entries, sublan=terms)
        .path
    )


def test_portfolio_delinquency_groups_by_bucket_and_movement(spark, book):
    assert rows(portfolio.portfolio_delinquency(spark, book)) == [
        ("202109", "Regular", "stable", 3, 2000, 0, 0, 0),
        ("202110", "1-30", "flow", 2, 1420, 200, 180, 20),
        ("202110", "Regular", "stable", 1, 310, 0, 0, 0),
        ("202111", "31-60", "flow", 1, 820, 200, 180, 20),
        ("202111", "Regular", "normalize", 1, 510, 0, 0, 0),
        ("202111", "Regular", "stable", 1, 310, 0, 0, 0),
        ("202112", "61-90", "flow", 1, 730, 300, 270, 30),
        ("202112", "Regular", "stable", 1, 510, 0, 0, 0),
    ]


def test_roll_rates_are_weighted_by_previous_month_principal(spark, book):
    assert rows(portfolio.roll_rate_matrix(spark, book)) == [
        (
            "202110",
            "Regular",
            "1-30",
            2,
            1600,
            pytest.approx(2 / 3),
            pytest.approx(0.8),
        ),
        (
            "202110",
            "Regular",
            "Regular",
            1,
            400,
            pytest.approx(1 / 3),
            pytest.approx(0.2),
        ),
        ("202111", "1-30", "31-60", 1, 910, 0.5, pytest.approx(910 / 1420)),
        ("202111", "1-30", "Regular", 1, 510, 0.5, pytest.approx(510 / 1420)),
        ("202111", "Regular", "Regular", 1, 310, 1, 1),
        ("202112", "31-60", "61-90", 1, 820, 1, 1),
        ("202112", "Regular", "Regular", 1, 510, 1, 1),
    ]


def test_roll_rate_projection_applies_transition_probabilities_monthly(spark, book):
    # Of five transitions from Regular, two stayed, two became delinquent and one closed. None were observed from 61-90.
    projected = {
        (horizon, state): count
        for horizon, state, count in rows(portfolio.roll_rate_projection(spark, book))
    }
    assert len(projected) == 169
    monthly_counts = [
        {"Regular": 1, "61-90": 1},
        {"Regular": 0.4, "1-30": 0.4, "61-90": 1, "Closed": 0.2},
        {"Regular": 0.36, "1-30": 0.16, "31-60": 0.2, "61-90": 1, "Closed": 0.28},
    ]
    expected = {
        (horizon, state): count
        for horizon, counts in enumerate(monthly_counts)
        for state, count in counts.items()
    }
    assert {
        key: count for key, count in projected.items() if count and key[0] < 3
    } == pytest.approx(expected)


def test_vintage_cohort_includes_closed_loans(spark, book):
    assert rows(portfolio.vintage_curves(spark, book)) == [
        ("202109", 0, 3, 0, 0, 0, 0),
        ("202109", 1, 3, 0, 0, 0, 0),
        ("202109", 2, 3, 1, 0, pytest.approx(1 / 3), 0),
        ("202109", 3, 3, 1, 0, pytest.approx(1 / 3), 0),
    ]


def test_delinquency_spell_ends_day_before_payment(spark, book):
    assert rows(portfolio.delinquency_spells(spark, book)) == [
        (
            "closed",
            1,
            parse_date("2021-10-05"),
            parse_date("2021-11-01"),
            28,
            100,
            27,
            True,
        ),
        (
            "cured",
            1,
            parse_date("2021-10-05"),
            parse_date("2021-11-02"),
            29,
            100,
            28,
            True,
        ),
        (
            "late",
            1,
            parse_date("2021-10-05"),
            parse_date("2021-12-31"),
            88,
            300,
            87,
            False,
        ),
    ]


def test_collection_efficiency_is_measured_against_arrears_and_new_billing(spark, book):
    assert rows(portfolio.collection_efficiency(spark, book)) == [
        ("202109", 0, 0, 0, 0, 0, None),
        ("202110", 3, 1, 0, 300, 0, 0),
        ("202111", 1, 0, 300, 100, 200, 0.5),
        ("202112", 1, 0, 200, 100, 0, 0),
    ]


def test_exposure_counts_open_loans_only(spark, book):
    assert rows(portfolio.customer_exposure(spark, book)) == [
        ("C1", 2, 2, 1600, 1240, 300, 87, "late"),
        ("C2", 1, 0, 0, 0, 0, None, None),
    ]


def test_top_overdue_loans_are_ranked_by_amount_then_dpd_then_id(spark, extract):
    instalments = {
        "big": ("12-20", 190),
        "old": ("11-01", 90),
        "tie 1": ("12-01", 90),
        "tie 2": ("12-01", 90),
    }
    for loan_id, (month_day, principal) in (
        instalments | {"not yet late": ("12-31", 990)}
    ).items():
        extract.add(
            loan_entries=make_instalment_legs(
                loan_id, f"2021-{month_day}", principal, 10
            )
        )
    assert rows(portfolio.top_overdue_loans(spark, extract.path, per_city=3)) == [
        ("", 1, "big", 200, 11, None),
        ("", 2, "old", 100, 60, None),
        ("", 3, "tie 1", 100, 30, None),
    ]


def test_yield_is_annualised_interest_over_opening_principal(spark, book):
    assert rows(portfolio.income_by_product(spark, book)) == [
        ("202109", "", "car", 1, 0, 400, 0, 8, None),
        ("202109", "north", "car", 2, 0, 1600, 0, 0, None),
        ("202110", "", "car", 1, 400, 0, 10, 0, pytest.approx(0.3)),
        ("202110", "north", "car", 2, 1600, 0, 20, 0, pytest.approx(0.15)),
        ("202111", "", "car", 1, 310, 0, 0, 0, 0),
        ("202111", "north", "car", 2, 1420, 0, 10, 0, pytest.approx(120 / 1420)),
        ("202112", "north", "car", 2, 1330, 0, 10, 0, pytest.approx(120 / 1330)),
    ]


def test_balances_carry_forward_into_months_without_entries(spark, book):
    assert rows(
        loans.monthly_balances(spark, book)
        .filter("sublan_id = 'cured'")
        .drop("sublan_id")
    ) == [
        ("202109", 600, 600, 600, 0, 0, 0, 0, 0, 0),
        ("202110", 600, 0, 600, 0, 0, 0, 0, 0, 600),
        ("202111", 600, 0, 600, 0, 0, 100, 100, 0, 510),
        ("202112", 600, 0, 600, 0, 0, 0, 100, 0, 510),
    ]


def test_dealer_failure_rate_excludes_pending_debits(spark, extract):
    def make_drawdown_legs(
        loan_id: str, drawdown_id: str, dealer: str, *outcomes: str
    ) -> list[dict]:
        id_fields = {"subgroup": drawdown_id, "txn_set_id": drawdown_id}
        disbursal_fields = id_fields | {
            "txn_set": "Drawdown",
            "entry_set": "Beneficiary Disbursal",
        }
        return [
            make_leg(
                loan_id, "2021-10-31", "Open Drawdown", head="Drawdown", **id_fields
            ),
            make_leg(
                loan_id,
                "2021-11-01",
                "Loan Account Principal",
                debit=100,
                **disbursal_fields,
            ),
            make_leg(
                loan_id,
                "2021-11-01",
                dealer,
                credit=97,
                head="Dealer",
                **disbursal_fields,
            ),
            make_leg(
                loan_id,
                "2021-11-01",
                "Dealer Interest",
                credit=3,
                head="Interest Income",
                **disbursal_fields,
            ),
            *(
                make_leg(
                    loan_id,
                    "2021-12-01",
                    "Debit",
                    txn_set="NACH Update",
                    entry_set=outcome,
                    **id_fields,
                )
                for outcome in outcomes
            ),
        ]

    extract.add(
        loan_entries=[
            *make_drawdown_legs("A", "D1", "Shop", "Receipt", "Bounce"),
            *make_drawdown_legs("A", "D2", "SHOP ", "Bounce"),
            *make_drawdown_legs("B", "D3", "shop", "Drawdown NACH Not Presented"),
            *make_drawdown_legs("B", "D4", "Shop"),
            *make_drawdown_legs("B", "D5", "Stall"),
        ]
    )
    assert rows(portfolio.dealer_performance(spark, extract.path)) == [
        ("shop", "202111", 4, 2, 400, 12, 1, 2, pytest.approx(2 / 3)),
        ("stall", "202111", 1, 1, 100, 3, 0, 0, None),
    ]


def test_funnel_counts_steps_independently_from_first_logged_event(spark, extract):
    extract.add(
        lapp_meta=[
            *make_application_rows("skips", utm_source="Web "),
            *make_application_rows("refused", utm_source="web"),
            *make_application_rows("idle"),
            *make_application_rows("archived", is_archived="Yes"),
            *make_application_rows("no events", utm_source="web"),
        ],
        process_turnaround=[
            make_event("skips", "2021-03-31", kind="lapp_comment"),
            make_event("skips", "2021-04-02", "disbursed", process_status="Active"),
            make_event(
                "refused",
                "2021-03-02",
                "incomplete-application",
                process_status="form-completed",
            ),
            make_event("refused", "2021-03-09", "Credit-Appraisal"),
            make_event("refused", "2021-03-04", "credit-appraisal"),
            make_event("refused", None, "credit-decision"),
            make_event("refused", "2021-03-10", "credit-decision"),
            make_event("refused", "2021-03-11", "rejected", updated_by="clerk"),
            *(
                make_event(lapp_id, "2021-04-01", kind="cibil")
                for lapp_id in ("idle", "archived", "unknown")
            ),
        ],
    )
    assert rows(funnel.funnel_conversion(spark, extract.path)) == [
        ("202103", "web", 2, 1, 1, 0, 1, 1, 0.5),
        ("202104", "", 1, 0, 0, 0, 0, 0, 0),
    ]
    rejected_df = applications.funnel_milestones(spark, extract.path).filter(
        "lapp_id = 'refused'"
    )
    assert rows(
        rejected_df,
        "first_activity_dt",
        "orig_login_dt",
        "decision_init_dt",
        "rejected_by",
    ) == [(parse_datetime("2021-03-02"), parse_datetime("2021-03-09"), None, "clerk")]


def test_lead_with_multiple_loans_counts_as_funded_once(spark, extract):
    leads = {
        "funded": ("20210305", "Ads"),
        "applied": ("2021-03-31", "ads "),
        "cold": ("05-03-2021", None),
    }
    lead_by_application = {
        "A1": "funded",
        "A2": "funded",
        "A3": "applied",
        "A4": "unknown",
    }
    disbursals = {
        "A1": ("2021-04-01", 500),
        "A2": ("2021-12-31", 70),
        "A3": ("2022-01-01", 9),
        "A4": ("2021-04-01", 9),
    }
    for lead_id, (lead_date, source) in leads.items():
        extract.add(
            lead_meta=make_attribute_rows(
                lead_id, "lead", lead_date=lead_date, utm_source=source
            )
        )
    for lapp_id, lead_id in lead_by_application.items():
        extract.add(
            lapp_meta=make_application_rows(lapp_id, lead_id=lead_id),
            sublan=make_attribute_rows(
                f"loan of {lapp_id}", "sublan", "core", lapp_id=lapp_id
            ),
            loan_entries=make_disbursal_legs(
                f"loan of {lapp_id}", *disbursals[lapp_id]
            ),
        )
    assert rows(funnel.lead_conversion(spark, extract.path)) == [
        ("", "", 1, 0, 0, 0, 0),
        ("202103", "ads", 2, 2, 3, 1, 570),
    ]


def test_bureau_pull_from_same_vendor_within_720_hours_counts_as_repeat(spark, extract):
    pulls = [
        ("A", "2021-03-02 12:00:00", "CIBIL", "P1"),
        ("A", "2021-05-01 00:00:00", "cibil", "P1"),
        ("A", "2021-04-01 12:00:00", "cibil", "P2"),
        ("A", "2021-05-01 12:00:01", "cibil", "P3"),
        ("A", "2021-04-02 00:00:00", "crif", "P4"),
        ("", "2021-04-03 00:00:00", "crif", "P5"),
        ("", "2021-04-04 00:00:00", "crif", "P6"),
        ("A", None, "crif", "P7"),
        ("A", "2021-04-05 00:00:00", "crif_trace", "P8"),
    ]
    extract.add(
        process_turnaround=[
            make_event(lapp_id, pulled_at, kind=vendor, process_id=pull_id)
            for lapp_id, pulled_at, vendor, pull_id in pulls
        ]
    )
    assert rows(funnel.bureau_spend(spark, extract.path)) == [
        ("202103", "cibil", 1, 0, 0, 49),
        ("202104", "cibil", 1, 0, 1, 49),
        ("202104", "crif", 3, 2, 0, 66),
        ("202105", "cibil", 1, 0, 0, 49),
    ]


def test_trial_balance_includes_all_legs_through_as_of_date(spark, extract):
    extract.add(
        loan_entries=[
            make_leg("A", "2021-10-05", "Cash", debit="70.25", head="Bank"),
            make_leg("LAN", "2021-10-31", "CASH ", debit=30, head="bank"),
            make_leg("A", "2021-12-31", "Cash", credit=120, head="Bank"),
            make_leg("A", "2022-01-01", "Cash", debit=999, head="Bank"),
            make_leg("A", "2021-12-01", "Cash", credit=5, head="Other"),
        ]
    )
    assert rows(ledger.ledger_trial_balance(spark, extract.path)) == [
        ("bank", "cash", "202110", 2, Decimal("100.25"), 0, Decimal("100.25")),
        ("bank", "cash", "202111", 0, 0, 0, Decimal("100.25")),
        ("bank", "cash", "202112", 1, 0, 120, Decimal("-19.75")),
        ("other", "cash", "202112", 1, 0, 5, -5),
    ]


def test_backdated_leg_restates_months_ended_before_posting(spark, extract):
    principal_account = "Loan Account Principal"
    extract.add(
        loan_entries=[
            make_leg(
                "A",
                "2021-09-10",
                principal_account,
                debit=1000,
                entry_timestamp=parse_datetime("2021-09-30 23:59:59"),
            ),
            make_leg(
                "A",
                "2021-10-28",
                principal_account,
                credit=90,
                entry_timestamp=parse_datetime("2021-12-01"),
            ),
            make_leg(
                "A",
                "2021-11-30",
                "Cash",
                debit=100,
                head="Bank",
                entry_timestamp=parse_datetime("2021-12-02"),
            ),
        ]
    )
    assert rows(ledger.backdated_restatements(spark, extract.path)) == [
        ("A", "202110", 1000, 910, 0, 0),
        ("A", "202111", 1000, 910, 0, 100),
    ]


def test_daily_statement_has_four_running_balances_per_posting_date(spark, extract):
    extract.add(
        loan_entries=[
            make_leg("A", "2021-12-30", "Loan Account Principal", debit=500),
            make_leg("A", "2022-01-02", "Loan Account Excess", credit=7),
            make_leg("A", "2022-01-02", "loan account dues ", credit=3),
            make_leg("LAN", "2021-12-30", "Loan Account Principal", debit=9),
        ]
    )
    summary_df = ledger.daily_balance_statement(spark, extract.path).filter(
        "posted_by = 'ZZZZ'"
    )
    assert rows(summary_df, "id", "account", "debit", "credit") == [
        (999999999_0_20211230, "Principal Summary", 500, 0),
        (999999999_0_20220102, "Principal Summary", 500, 0),
        (999999999_1_20211230, "Instalment Dues Summary", 0, 0),
        (999999999_1_20220102, "Instalment Dues Summary", 0, 0),
        (999999999_2_20211230, "Dues Summary", 0, 0),
        (999999999_2_20220102, "Dues Summary", -3, 0),
        (999999999_3_20211230, "Excess Summary", 0, 0),
        (999999999_3_20220102, "Excess Summary", 0, 7),
    ]


def test_text_fields_distinguish_missing_null_and_blank_values(spark, extract):
    extract.add(
        lapp_meta=[
            *make_application_rows(
                "A",
                rcode="old",
                gender=None,
                utm_ad=" ",
                utm_device="téléphone mobile",
                utm_term=" ",
            ),
            *make_attribute_rows("A", "lapp", stamp="2021-06-01", RCODE="new"),
            *make_attribute_rows("A", "co_applicant", job_type="salaried"),
            *make_application_rows("archived", is_archived="yes "),
        ]
    )
    columns = (
        "lapp_id",
        "referral_code",
        "gender",
        "utm_ad",
        "utm_device",
        "utm_term",
        "job_type",
        "current_status",
    )
    assert rows(
        applications.application_text_fields(spark, extract.path), *columns
    ) == [("A", "new", "", None, "téléphone ", " ", None, "")]
