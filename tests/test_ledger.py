import pytest
from duebook.plans.drawdowns.jobs import drawdown_dataset, drawdown_register
from duebook.plans.ledger import jobs, repayments
from duebook.plans.portfolio.earnings import compute_realised_yields
from duebook.sources.warehouse import Warehouse
from tests.building import (
    parse_date,
    make_df,
    make_instalment_legs,
    make_leg,
    make_receipt_legs,
    rows,
)


def test_receipts_settle_instalments_in_posting_order(spark):
    ledger = [
        row
        for month in (1, 2, 3)
        for row in make_instalment_legs("A", f"2021-0{month}-05", 90, 10)
    ]
    ledger += make_receipt_legs("A", "2021-01-01", 60) + make_receipt_legs(
        "A", "2021-01-08", 90
    )
    ledger += make_instalment_legs("unpaid", "2021-01-05", 90, 10)
    entries_df = make_df(
        spark,
        "loan_entries",
        [*ledger, make_leg("unbilled", "2021-01-01", "Loan Sanction")],
    )
    legs_df = repayments.get_repayment_legs(entries_df)

    unpaid_df = repayments.find_unpaid_instalments(
        repayments.compute_instalment_totals(legs_df), legs_df
    )
    assert rows(unpaid_df, "sublan_id", "left_amount") == [
        ("A", 50),
        ("A", 100),
        ("unpaid", 100),
    ]
    assert rows(repayments.summarise_repayments(entries_df, legs_df)) == [
        ("A", 150, 100, 50, 2, 200),
        ("unbilled", 0, 0, 0, 0, 0),
        ("unpaid", 0, 0, 0, 1, 100),
    ]
    settled_df = repayments.settle_instalments(legs_df).filter("receipt_id IS NOT NULL")
    assert rows(settled_df, "entry_date", "days_late") == [
        (parse_date("2021-01-05"), 3)
    ]


def test_validation_quarantines_legs_of_invalid_entry_sets(spark, extract, output_dir):
    def make_entry_set(entry_set_id: str) -> list[dict]:
        return [
            row | {"entry_set_id": entry_set_id}
            for row in make_receipt_legs("A", "2021-01-01", 10)
        ]

    extract.add(
        loan_entries=make_entry_set("sound")
        + make_entry_set("twice")
        + make_entry_set("twice")
        + make_entry_set("short")[:1]
    )
    report_df = jobs.ledger_validation(spark, extract.path, output_dir)
    assert rows(report_df, "entry_set_id", "problem", "repeated_legs") == [
        ("short", "unbalanced", 0),
        ("twice", "repeated", 2),
    ]
    quarantined_df = Warehouse(spark, extract.path, output_dir).read("ledger_review")
    assert rows(quarantined_df, "problem") == [("repeated",)] * 4 + [("unbalanced",)]


def test_month_calendar_has_no_duplicates_after_rerun(spark, extract, output_dir):
    jobs.month_calendar(
        spark,
        extract.add(loan_entries=make_receipt_legs("A", "2021-01-31", 1)).path,
        output_dir,
    )
    calendar_df = jobs.month_calendar(
        spark,
        extract.add(loan_entries=make_receipt_legs("A", "2021-03-01", 1)).path,
        output_dir,
    )
    assert rows(calendar_df, "obs_month") == [("202101",), ("202102",), ("202103",)]


def make_open_drawdown_leg(loan_id: str, drawdown_id: str) -> dict:
    return make_leg(
        loan_id,
        "2021-01-01",
        "Open Drawdown",
        credit=500,
        head="Drawdown",
        subgroup=drawdown_id,
    )


def test_dry_run_does_not_publish(spark, extract, output_dir):
    extract.add(
        loan_entries=[
            make_open_drawdown_leg("A", "D1"),
            make_open_drawdown_leg("B", "D2"),
        ]
    )
    preview_df = drawdown_dataset(
        spark, extract.path, output_dir, loans=["A"], dry_run=True
    )
    assert rows(preview_df, "drawdown_id") == [("D1",)]
    with pytest.raises(LookupError):
        Warehouse(spark, extract.path, output_dir).read("drawdown_dataset")


def test_realised_yield_requires_all_outflows_before_inflows(spark):
    def make_closed_loan_legs(loan_id: str, cash_flows: dict[str, int]) -> list[dict]:
        bank_legs = [
            make_leg(
                loan_id,
                entry_date,
                "Current Account",
                max(amount, 0),
                max(-amount, 0),
                head="Bank",
            )
            for entry_date, amount in cash_flows.items()
        ]
        return [*bank_legs, make_leg(loan_id, max(cash_flows), "Closed")]

    ledger = [
        *make_closed_loan_legs(
            "a tenth", {"2021-01-01": -1000, "2022-01-01": 100, "2023-01-01": 1100}
        ),
        *make_closed_loan_legs(
            "redrawn", {"2021-01-01": -1000, "2021-02-01": 1100, "2021-03-01": -5}
        ),
        *make_closed_loan_legs("written off", {"2021-01-01": -1000, "2021-02-01": 1}),
    ]
    assert rows(compute_realised_yields(make_df(spark, "loan_entries", ledger))) == [
        ("a tenth", 1000, 1200, pytest.approx(1.1, rel=1e-12)),
        ("redrawn", 1005, 1100, None),
        ("written off", 1000, 1, None),
    ]
