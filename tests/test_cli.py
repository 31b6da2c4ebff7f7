import pytest

from duebook import cli
from duebook.plans.loans.legs import NARROW_DUES
from tests.building import parse_date, make_leg, rows


def test_cli_options_match_job_parameters():
    command = (
        "loan_dataset in --output-dir out --as-of 2021-06-30 --loans A B --rules narrow"
    )
    args = cli.build_parser().parse_args(command.split())
    assert (args.output_dir, args.as_of) == ("out", parse_date("2021-06-30"))
    assert (args.loans, args.rules) == (["A", "B"], NARROW_DUES)
    assert (
        cli.build_parser()
        .parse_args(["approval_model", "in", "--output-dir", "out", "--no-refit"])
        .refit
        is False
    )


@pytest.mark.parametrize("job", ["loan_dataset"])
def test_jobs_using_published_tables_require_output_dir(job):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "in"])


def test_help_lists_jobs():
    assert "nightly_run" in cli.build_parser().format_help()


def test_save_option_writes_result_to_parquet(spark, extract, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    extract.add(loan_entries=[make_leg("A", "2021-01-15", "Loan Sanction")])
    cli.main(
        ["loan_months", extract.path, "--as-of", "2021-02-10", "--save", output_dir]
    )
    assert rows(spark.read.parquet(output_dir), "obs_end") == [
        (parse_date("2021-01-31"),),
        (parse_date("2021-02-10"),),
    ]
