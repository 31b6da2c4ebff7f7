"""Command-line interface: `python -m duebook JOB INPUT_DIR [options]`. Options are derived from job signatures."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from duebook.catalog import JOBS
from duebook.operators.scope import Keys
from duebook.plans.loans.legs import NARROW_DUES, STANDARD_DUES, DuesRules
from duebook.session import build_session
from duebook.sources.scratch import removing_steps

_RULE_SETS = {"standard": STANDARD_DUES, "narrow": NARROW_DUES}

_HELP = {
    "output_dir": "the folder of the published tables",
    "as_of": "the last day to observe (default: %(default)s)",
    "now": "the time of the run (default: %(default)s)",
    "rules": "which dues rules to apply: standard (default) or narrow",
    "cutoff": "the latest date that counts as old",
    "limit": "handle only this many objects, oldest first",
    "files_per_batch": "read at most this many new files per batch",
    "keys_per_batch": "rebuild at most this many loans or applications per batch, oldest first",
    "start": "the start of the span to run (default: %(default)s)",
    "end": "the end of the span, not included (default: %(default)s)",
    "shards": "the number of shards per table, a power of two (default: by the table's size)",
    "buckets": "the number of buckets (default: by the tables' size, at least one per shuffle partition)",
    "query": "a Spark SQL query",
    "high_water": "the last change id to claim",
}


def _parse_rule_set(name: str) -> DuesRules:
    if name not in _RULE_SETS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_RULE_SETS)}")
    return _RULE_SETS[name]


_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DuesRules: _parse_rule_set,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation == Keys:
        option_kwargs = {"nargs": "+", "metavar": "ID"}
    else:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        option_kwargs = {"type": _CONVERTERS[value_type]}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        # Always require `output_dir`: the user could not locate tables published to an auto-generated directory.
        required=parameter.name == "output_dir" or parameter.default is parameter.empty,
        help=_HELP.get(
            parameter.name,
            None if parameter.default is None else "default: %(default)s",
        ),
        **option_kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Run a lending analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input_dir", help="the folder with the source tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to a new Parquet folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    save_path = args.pop("save")
    spark = build_session()
    with removing_steps(spark):
        result_df = job(spark, **args)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show()
