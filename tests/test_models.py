"""Tests that the models beat their baselines on holdout data, have no target leakage, and can be reloaded."""

import pandas as pd
import pytest

from duebook.plain_sql import load_sql
from duebook.plans.risk import features, jobs
from duebook.sources.extract import read_table
from tests.building import make_application_rows, make_df, make_leg, rows
from tests.comparing import run_sql


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = (labels == 1).sum()
    num_negatives = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def make_nach_debit_leg(entry_date: str, entry_set: str) -> dict:
    return make_leg(
        "A",
        entry_date,
        "Loan Account Dues",
        debit=10,
        txn_set="NACH Update",
        entry_set=entry_set,
    )


def test_bounce_risk_model_beats_historical_bounce_rate_baseline(
    spark, data_dir, output_dir
):
    input_dir = str(data_dir / "sf0.1")
    join_keys = ["sublan_id", "obs_month"]
    scored_df = jobs.bounce_risk_model(spark, input_dir, output_dir)

    history_pdf = (
        features.build_debit_examples(read_table(spark, input_dir, "loan_entries"))
        .drop("features")
        .toPandas()
        .sort_values(join_keys)
    )
    bounced_by_loan = history_pdf.groupby("sublan_id").bounced
    history_pdf["share"] = (
        (bounced_by_loan.cumsum() - history_pdf.bounced) / bounced_by_loan.cumcount()
    ).fillna(0)
    holdout_pdf = scored_df.toPandas().merge(history_pdf, on=[*join_keys, "bounced"])

    assert len(holdout_pdf) == history_pdf.obs_month.between("202107", "202112").sum()
    assert compute_roc_auc(holdout_pdf.bounced, holdout_pdf.risk) > compute_roc_auc(
        holdout_pdf.bounced, holdout_pdf.share
    )
    assert holdout_pdf.risk.mean() == pytest.approx(
        holdout_pdf.bounced.mean(), abs=0.05
    )
    assert rows(
        jobs.bounce_risk_model(spark, input_dir, output_dir, refit=False)
    ) == rows(scored_df)


def test_bounce_features_do_not_leak_current_or_future_months(spark):
    base_legs = [
        make_nach_debit_leg("2021-01-05", "Bounce"),
        make_nach_debit_leg("2021-02-05", "Receipt"),
        make_nach_debit_leg("2021-03-05", "Receipt"),
    ]
    extra_bounces = [
        make_nach_debit_leg("2021-03-01", "Bounce"),
        make_nach_debit_leg("2021-04-05", "Bounce"),
    ]
    before, after = (
        features.build_debit_examples(make_df(spark, "loan_entries", ledger))
        .where("obs_month = '202103'")
        .first()
        for ledger in (base_legs, base_legs + extra_bounces)
    )
    assert (before.bounced, after.bounced) == (0, 1)
    assert before.features == after.features


def test_approval_model_beats_credit_score_baseline(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    applications_pdf = run_sql(
        input_dir, load_sql("application_typed_fields")
    ).to_pandas()
    holdout_pdf = (
        jobs.approval_model(spark, input_dir)
        .toPandas()
        .merge(applications_pdf, on="lapp_id")
    )

    assert len(holdout_pdf) == (applications_pdf.lapp_datetime >= "2021-07-01").sum()
    assert holdout_pdf.chance.between(0, 1).all()
    labelled_pdf = holdout_pdf.dropna(subset="outcome")
    baseline_auc = compute_roc_auc(
        labelled_pdf.outcome, labelled_pdf.cibil_score.fillna(0)
    )
    assert compute_roc_auc(labelled_pdf.outcome, labelled_pdf.chance) > baseline_auc


def test_approval_probability_is_one_half_without_training_data(
    spark, extract, output_dir
):
    extract.add(
        lapp_meta=make_application_rows(
            "new", lapp_datetime="20210701", lapp_stage="disbursed", req_amount="-5"
        )
    )
    with pytest.raises(LookupError):
        jobs.approval_model(spark, extract.path, output_dir, refit=False)
    assert rows(jobs.approval_model(spark, extract.path, output_dir)) == [
        ("new", 1, pytest.approx(0.5))
    ]
