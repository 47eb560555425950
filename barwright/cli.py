"""Run one of the ready-made jobs over a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from barwright.queries.catalog import JOBS
from barwright.queries.inputs import BAR_TABLE_SETTING
from barwright.session import build_session, setting


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("data_dir", help="the folder that holds <table>.parquet")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        if name in JOBS:
            command.add_argument(
                "--bars", help="read this loaded table in place of stock_bars"
            )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            command.add_argument(
                flag, default=param.default, help="default: %(default)s"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job specified in ``argv`` and write or print its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    spark = build_session()
    bar_table = options.pop("bars", None) or spark.conf.get(BAR_TABLE_SETTING, "")
    with setting(spark, BAR_TABLE_SETTING, bar_table):
        result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(num_rows, truncate=False)
