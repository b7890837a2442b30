"""Command-line interface: `python -m rxtally <job> ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rxtally.catalog import catalog
from rxtally.plans.jobs.loading import sweep_bookings
from rxtally.plans.jobs.nightly import run_from_landing
from rxtally.session import build_session
from rxtally.sinks.versions import Versions
from rxtally.sinks.workbooks import write_as_workbook

Jobs = Mapping[str, Callable[..., DataFrame]]

# argparse options for each job parameter, keyed by parameter name.
_ARGUMENTS = {
    "data_dir": {"help": "folder with the input tables"},
    "booking_landing": {"help": "folder with the cabinets' workbooks"},
    "register_landing": {"help": "folder with the units' workbooks"},
    "manifest_path": {"help": "JSON file that lists departments and units"},
    "out_dir": {"help": "folder for the job's tables, workbooks and progress"},
    "today": {
        "type": date.fromisoformat,
        "help": "run date, YYYY-MM-DD (default: the real date)",
    },
    "since": {"type": date.fromisoformat, "help": "first run date to replay"},
    "redo": {
        "action": "store_true",
        "help": "replace run dates that are already stored",
    },
    "merged_registers": {
        "action": "store_true",
        "help": "registers are <department>.xlsx files",
    },
    "every": {"help": 'keep running, with a batch per interval such as "1 minute"'},
    "batches": {"type": int, "help": "number of batches to load in"},
    "horizon_days": {"type": int, "help": "number of days to forecast"},
    "rows_per_sheet": {
        "type": int,
        "help": "data rows after which a further workbook starts",
    },
    "tokenizer_dir": {
        "help": "folder with the vocabulary files (default: $TOKENIZER_DIR)"
    },
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="rxtally", description="Run one job or query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    landing_jobs = {job.__name__: job for job in (run_from_landing, sweep_bookings)}
    for name, job in sorted((jobs or landing_jobs | catalog()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job, then save or show its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, parquet_dir, xlsx_dir, num_rows = map(
        args.pop, ("job", "parquet", "xlsx", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rxtally").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if parquet_dir:
        result_df.write.parquet(parquet_dir)
    elif xlsx_dir:
        with Versions(result_df.sparkSession, xlsx_dir).publish() as folder:
            write_as_workbook(result_df, folder, job.__name__)
    else:
        result_df.orderBy(result_df.columns).show(num_rows, truncate=False)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default = date.today() if name == "today" else parameter.default
        if default is parameter.empty:
            parser.add_argument(name, **_ARGUMENTS[name])
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **_ARGUMENTS[name]
            )
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write the result as a new table"
    )
    output.add_argument(
        "--xlsx", metavar="FOLDER", help="publish the result as a workbook"
    )
    output.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="print the result"
    )
    parser.set_defaults(job=job)
