"""Tests of the closed-form dues calculations against hand-computed cases and a day-by-day simulation."""

from dataclasses import dataclass
from datetime import date, timedelta
from random import Random

import pytest

from duebook.plans.loans import delinquency
from duebook.plans.loans.daily import build_daily_observations
from duebook.plans.loans.timeline import build_monthly_table
from tests.building import (
    parse_date,
    make_df,
    make_instalment_legs,
    make_leg,
    make_receipt_legs,
    rows,
)

AS_OF = parse_date("2021-05-31")


def make_moratorium_leg(loan_id: str, entry_date: str) -> dict:
    return make_leg(
        loan_id,
        entry_date,
        "Deferred Interest",
        head="Interest Income",
        subgroup="moratorium",
    )


def penalty(loan_id: str, entry_date: str, amount: int) -> list[dict]:
    return [
        make_leg(loan_id, entry_date, "Penalty Interest", credit=amount),
        make_leg(loan_id, entry_date, "Loan Account Dues", debit=amount),
    ]


EXAMPLE_LEGS = [
    *make_instalment_legs("fifo", "2021-01-01", 1400, 200),
    *make_instalment_legs("fifo", "2021-02-01", 600, 100),
    *make_receipt_legs("fifo", "2021-02-10", 1500),
    *make_receipt_legs("fifo", "2021-02-20", 200),
    *penalty("penalised", "2021-01-01", 1000),
    *make_instalment_legs("penalised", "2021-01-01", 8000, 1000),
    *make_receipt_legs("overpaid", "2021-01-01", 50),
    *make_instalment_legs("on holiday", "2021-01-01", 90, 10),
    make_moratorium_leg("on holiday", "2021-02-15"),
    *make_instalment_legs("paid on the 2nd", "2021-01-05", 90, 10),
    *make_receipt_legs("paid on the 2nd", "2021-02-02", 100),
    *make_instalment_legs("paid on the 3rd", "2021-01-05", 90, 10),
    *make_receipt_legs("paid on the 3rd", "2021-02-03", 100),
    make_leg("rolling", "2021-01-01", "Loan Account Principal", debit=1000),
    *make_instalment_legs("rolling", "2021-02-18", 90, 10),
    *make_instalment_legs("rolling", "2021-04-20", 90, 10),
    *make_receipt_legs("rolling", "2021-04-25", 100),
    *make_receipt_legs("rolling", "2021-05-10", 100),
]


@pytest.fixture(scope="module")
def on(spark):
    daily_rows = build_daily_observations(
        make_df(spark, "loan_entries", EXAMPLE_LEGS), AS_OF
    ).collect()
    rows_by_key = {(row.sublan_id, row.obs_date.isoformat()): row for row in daily_rows}
    return lambda loan_id, obs_date, *columns: tuple(
        rows_by_key[loan_id, obs_date][name] for name in columns
    )


@pytest.fixture(scope="module")
def months(spark):
    sections = [
        delinquency.MONTH_END,
        delinquency.ASSET_QUALITY,
        delinquency.DELINQUENCY,
        delinquency.RELEVANT_PRINCIPAL,
    ]
    monthly_rows = sorted(
        build_monthly_table(
            make_df(spark, "loan_entries", EXAMPLE_LEGS), AS_OF, sections
        ).collect()
    )
    return lambda loan_id, column: [
        row[column] for row in monthly_rows if row.sublan_id == loan_id
    ]


@pytest.mark.parametrize(
    ("when", "principal", "interest", "since", "days"),
    [
        ("2021-01-01", 1400, 200, "2021-01-01", 0),
        ("2021-01-31", 1400, 200, "2021-01-01", 30),
        ("2021-02-01", 2000, 300, "2021-01-01", 31),
        ("2021-02-10", 600, 200, "2021-01-01", 40),
        ("2021-02-20", 500, 100, "2021-02-01", 19),
    ],
)
def test_payments_are_allocated_fifo_with_principal_first(
    on, when, principal, interest, since, days
):
    columns = (
        "closing_instalment_principal",
        "closing_instalment_interest",
        "dpd_start",
        "dpd_days",
    )
    assert on("fifo", when, *columns) == (principal, interest, parse_date(since), days)


def test_penalty_dues_take_priority_and_absorb_overpayments(on):
    columns = ("closing_penalty_dues", "closing_instalment", "closing_primary_dues")
    assert on("penalised", "2021-01-01", *columns) == (1000, 9000, 0)
    assert on("overpaid", "2021-03-01", *columns) == (-50, 0, 0)


def test_moratorium_pauses_days_past_due(on):
    obs_dates = ("2021-01-31", "2021-02-28", "2021-03-01")
    assert [on("on holiday", obs_date, "dpd_days") for obs_date in obs_dates] == [
        (30,),
        (30,),
        (31,),
    ]


def test_grace_period_ends_after_second_day_of_month(months):
    assert (
        months("paid on the 2nd", "eom_dpd_days")[0]
        == months("paid on the 3rd", "eom_dpd_days")[0]
        == 26
    )
    assert (
        months("paid on the 2nd", "dpd_days")[0],
        months("paid on the 3rd", "dpd_days")[0],
    ) == (0, 26)


def test_dpd_buckets_movements_and_asset_quality(months):
    assert months("rolling", "dpd") == ["Regular", "1-30", "31-60", "1-30", "Regular"]
    assert months("rolling", "dpd_movement") == [
        "stable",
        "flow",
        "flow",
        "Roll Back",
        "normalize",
    ]
    assert months("penalised", "loan_quality") == [
        "Standard",
        "SMA1",
        "SMA2",
        "SubStandard",
        "SubStandard",
    ]


def test_relevant_principal_is_balance_at_last_fully_paid_instalment(months):
    assert months("rolling", "relevant_principal") == [1000, 1000, 1000, 910, 820]


@dataclass(frozen=True)
class DailyPostings:
    """Net amounts posted on a single day. The amounts need not be consistent with each other."""

    billed: int = 0
    principal: int = 0
    interest: int = 0
    charged: int = 0
    waived: int = 0
    other_dues: int = 0
    settles_holiday: bool = False

    def legs(self, loan_id: str, entry_date: date) -> list[dict]:
        def make_net_leg(account: str, net_debit: int, **columns) -> dict:
            return make_leg(
                loan_id,
                entry_date.isoformat(),
                account,
                max(net_debit, 0),
                max(-net_debit, 0),
                **columns,
            )

        return [
            make_net_leg(
                "Loan Account Monthly Instalment", self.billed, entry_set="Instalment"
            ),
            make_net_leg(
                "Loan Account Principal", -self.principal, entry_set="Instalment"
            ),
            make_net_leg(
                "Interest",
                -self.interest,
                entry_set="Instalment",
                head="Interest Income",
            ),
            make_net_leg("Penalty Interest", -self.charged),
            make_net_leg("Penalty Waiver", self.waived, entry_set="Receipt"),
            make_net_leg(
                "Loan Account Dues",
                self.other_dues,
                txn_set="EOM Moratorium" if self.settles_holiday else "Other",
            ),
        ]


def simulate_daily_dues(
    postings: dict[date, DailyPostings], moratorium_months: set[int]
):
    """Yield the expected dues for each day, using a naive day-by-day implementation of the rules."""
    total_dues = penalty_dues = eom_adjustment = overdue = 0
    billed_lots, non_moratorium_dates = [], []
    for obs_date in (
        min(postings) + timedelta(offset)
        for offset in range((AS_OF - min(postings)).days + 1)
    ):
        posted = postings.get(obs_date, DailyPostings())
        deferred = (
            posted.billed
            if obs_date.month in moratorium_months and posted.billed > 0
            else 0
        )
        if posted.billed != deferred:
            billed_lots += [
                (obs_date, component, getattr(posted, component))
                for component in ("principal", "interest")
                if getattr(posted, component) > 0
            ]
        if obs_date.month not in moratorium_months:
            non_moratorium_dates.append(obs_date)

        total_dues += posted.billed + posted.other_dues
        penalty_dues = min(penalty_dues + posted.charged - posted.waived, total_dues)
        eom_adjustment = min(
            0 if posted.settles_holiday else eom_adjustment + deferred,
            total_dues - penalty_dues,
        )
        instalment_dues = min(
            overdue + posted.billed - deferred,
            total_dues - penalty_dues - eom_adjustment,
        )
        overdue = max(instalment_dues, 0) if billed_lots else 0

        allocation, remaining, dpd_start = (
            {"principal": 0, "interest": 0},
            overdue,
            None,
        )
        for billed_date, component, amount in reversed(billed_lots):
            if remaining > 0:
                allocation[component] += min(remaining, amount)
                remaining, dpd_start = remaining - amount, billed_date
        if remaining > 0:
            dpd_start, component, _ = billed_lots[-1]
            allocation[component] += remaining
        dpd_days = (
            sum(day > dpd_start for day in non_moratorium_dates) if dpd_start else 0
        )
        yield obs_date, penalty_dues, eom_adjustment, total_dues - penalty_dues - eom_adjustment - instalment_dues, *allocation.values(), dpd_start, dpd_days


def test_random_loans_with_reversals_match_daily_simulation(spark):
    rng, legs, expected = Random(7), [], []
    for loan_id in (f"L{index:03d}" for index in range(250)):
        entry_dates = [
            parse_date("2021-02-20") + timedelta(offset)
            for offset in rng.sample(range(100), rng.choice([2, 10, 30]))
        ]
        postings = {
            entry_date: DailyPostings(
                billed=rng.choice([0, 100, 100, 100, 60, -100, -250]),
                principal=rng.choice([0, 80, 80, 100, 150, -80]),
                interest=rng.choice([0, 20, 20, -20]),
                charged=rng.choice([0, 0, 0, 30, -30]),
                waived=rng.choice([0, 0, 0, 30]),
                other_dues=rng.choice([0, 0, 30, 200, -20, -100, -100]),
                settles_holiday=rng.random() < 0.1,
            )
            for entry_date in entry_dates
        }
        moratorium_dates = rng.sample(entry_dates, rng.choice([0, 0, 1, 2]))
        legs += [
            row
            for entry_date, posted in postings.items()
            for row in posted.legs(loan_id, entry_date)
        ]
        legs += [
            make_moratorium_leg(loan_id, entry_date.isoformat())
            for entry_date in moratorium_dates
        ]
        expected += [
            (loan_id, *values)
            for values in simulate_daily_dues(
                postings, {entry_date.month for entry_date in moratorium_dates}
            )
        ]

    components = (
        "penalty_dues",
        "eom_adjustment",
        "primary_dues",
        "instalment_principal",
        "instalment_interest",
    )
    actual_df = build_daily_observations(make_df(spark, "loan_entries", legs), AS_OF)
    columns = (
        "sublan_id",
        "obs_date",
        *(f"closing_{component}" for component in components),
        "dpd_start",
        "dpd_days",
    )
    assert rows(actual_df, *columns) == expected
