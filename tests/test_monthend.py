import pytest

from duebook.plans.monthend import jobs, snapshot
from duebook.sources.buckets import register_bucketed_table, write_bucketed
from duebook.sources.warehouse import Warehouse
from tests.building import (
    make_application_rows,
    make_attribute_rows,
    parse_date,
    make_instalment_legs,
    make_leg,
    get_physical_plan,
    make_receipt_legs,
    rows,
)


def test_bureau_submission_is_published_and_reports_run_without_source_extract(
    spark, extract, output_dir
):
    borrowers = {
        "late": {"full_name": "Made Up", "mobile_number": "9000000000"},
        "nameless": {"full_name": " ", "pan_card": "X"},
        "unknown": {"full_name": "Made Up", "mobile_number": "123"},
        "untyped": {"full_name": "Made Up", "pan_card": "X"},
    }
    for loan_id, attributes in borrowers.items():
        product_json = (
            None if loan_id == "untyped" else '{"bureau": {"account_type": 5.10}}'
        )
        extract.add(
            loan_entries=[
                make_leg(loan_id, "2021-10-01", "Loan Disbursed", credit=1000),
                make_leg(loan_id, "2021-10-01", "Loan Account Principal", debit=1000),
            ],
            sublan=make_attribute_rows(
                loan_id,
                "sublan",
                "core",
                product_id="P",
                lapp_id=loan_id,
                nbfc="Partner ",
            )
            + make_attribute_rows(
                loan_id, "sublan", "loan_details", product_json=product_json
            ),
            lapp_meta=make_application_rows(loan_id, **attributes),
        )
    overdue_legs = make_instalment_legs(
        "late", "2021-10-15", 90, 10
    ) + make_receipt_legs("late", "2021-12-10", 30)
    extract.add(
        loan_entries=[
            *overdue_legs,
            make_leg("untyped", "2021-12-05", "Closed"),
            make_leg("unused", "2021-12-01", "Open"),
        ]
    )

    submission_df = jobs.bureau_submission(spark, extract.path, output_dir)
    assert rows(
        submission_df,
        "sublan_id",
        "reported_date",
        "overdue",
        "payment_history",
        "problem",
    ) == [
        ("late", parse_date("2021-12-31"), 70, "060,030,000", None),
        ("nameless", parse_date("2021-12-31"), 0, "000,000,000", "no_name"),
        ("unknown", parse_date("2021-12-31"), 0, "000,000,000", "no_identifier"),
        ("untyped", parse_date("2021-12-05"), 0, "000,000,000", "no_account_type"),
    ]
    warehouse = Warehouse(spark, extract.path, output_dir)
    assert rows(
        warehouse.read("bureau_submission"), "sublan_id", "bureau_account_type"
    ) == [("late", "5.10")]
    assert warehouse.read("bureau_review").count() == 3

    report_df = jobs.month_end_reports(
        spark, "no such extract", output_dir, rebuild=False
    )
    assert rows(report_df.filter("obs_month = '202112'").drop("obs_month")) == [
        ("", "", 1, 0, 0, 0, 0, 0, 0, None, None),
        ("partner", "", 3, 1, 2910, 910, 0, 0, 30, 910 / 2910, 0),
    ]


def test_bucketed_snapshot_tables_join_without_shuffle(
    spark, extract, output_dir, plain_shuffles
):
    cured_legs = make_instalment_legs(
        "cured", "2020-10-15", 90, 10
    ) + make_receipt_legs("cured", "2021-01-10", 100)
    extract.add(
        loan_entries=cured_legs + make_instalment_legs("late", "2021-11-15", 90, 10)
    )
    warehouse = Warehouse(spark, extract.path, output_dir)
    initial_table_count = spark.sql("SHOW TABLES").count()
    with pytest.raises(LookupError, match="No snapshot"):
        snapshot.read_snapshot(warehouse)

    history_df = jobs.loan_track_records(spark, extract.path, output_dir, buckets=3)
    assert rows(history_df) == [
        ("cured", "202112", -90, 0, 15, 3, 3, 77, 0, 12, 100),
        ("late", "202112", -90, 46, 2, 2, 0, 46, 46, 0, 0),
    ]
    assert "Join" in get_physical_plan(
        history_df
    ) and "Exchange" not in get_physical_plan(history_df)
    assert "Exchange" in get_physical_plan(
        snapshot.build_loan_history_summary(
            *map(warehouse.read, snapshot.SNAPSHOT_TABLES)
        )
    )
    assert spark.sql("SHOW TABLES").count() == initial_table_count

    new_session = spark.newSession()
    snapshot_paths = snapshot.get_snapshot_paths(warehouse)
    for table_name, path in zip(("months", "positions"), snapshot_paths, strict=True):
        register_bucketed_table(new_session, path, table_name)
    joined_df = new_session.sql(
        "SELECT /*+ MERGE(months) */ * FROM months JOIN positions USING (sublan_id)"
    )
    assert joined_df.count() == 17 and "Exchange" not in get_physical_plan(joined_df)
    with pytest.raises(FileExistsError):
        write_bucketed(history_df, snapshot_paths[0], "sublan_id", 3)


def test_snapshot_bucket_count_scales_with_row_count(spark, output_dir, monkeypatch):
    monkeypatch.setattr(snapshot, "ROWS_PER_BUCKET", 100)
    warehouse = Warehouse(spark, "no such extract", output_dir)
    with warehouse.release() as release:
        for table_name in snapshot.SNAPSHOT_TABLES:
            release.overwrite(
                table_name,
                spark.range(450).selectExpr(
                    "string(id) AS sublan_id", "'202112' AS obs_month"
                ),
            )
    snapshot.take_snapshot(warehouse)
    assert [
        (len(df.inputFiles()), df.count()) for df in snapshot.read_snapshot(warehouse)
    ] == [(5, 450)] * 2
