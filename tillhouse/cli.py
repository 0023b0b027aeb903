"""Command-line interface for running jobs, or reports against previously loaded tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    categories,
    customers,
    estimates,
    products,
    promotions,
    revenue,
)
from tillhouse.learning import (
    demand,
    recommender,
    repeat_purchase,
    review_rating,
    segments,
)
from tillhouse.migration import compat
from tillhouse.operational import jobs as operational_jobs
from tillhouse.plans import end_to_end, restart_drill, retry
from tillhouse.plans import operational as operational_plan
from tillhouse.plans import warehouse as warehouse_plan
from tillhouse.quality import catalog, feed_checks, load_review, matching
from tillhouse.reports import jobs as report_jobs
from tillhouse.reports import operational as operational_reports
from tillhouse.reports import warehouse as warehouse_reports
from tillhouse.session import create_session
from tillhouse.sources.database import Database
from tillhouse.staging import csv_jobs
from tillhouse.streaming import replay
from tillhouse.warehouse import jobs as warehouse_jobs
from tillhouse.warehouse.extract import Warehouse

_JOB_MODULES = (
    *(end_to_end, operational_plan, warehouse_plan, restart_drill, retry),
    *(csv_jobs, operational_jobs, warehouse_jobs, report_jobs, compat),
    *(feed_checks, matching, catalog, load_review, replay),
    *(revenue, products, categories, customers, promotions, baskets, estimates),
    *(recommender, review_rating, repeat_purchase, segments, demand),
)

# A job is any public function with the signature `(spark, source, ...) -> DataFrame`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    and typing.get_type_hints(function)["return"] is DataFrame
}

_WAREHOUSE_REPORTS = {
    **warehouse_reports.REPORTS,
    warehouse_reports.PERFORMANCE_VIEW: warehouse_reports.performance_rows,
}
_ARG_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


def run_stored_report(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a report against the existing warehouse or operational tables in a folder, without running a load."""
    warehouse = Warehouse(spark, folder)
    db = Database(spark, folder)
    if warehouse.exists("fact_sales"):
        return _WAREHOUSE_REPORTS[name](warehouse)
    if db.exists("orders") and name in operational_reports.REPORTS:
        return operational_reports.REPORTS[name](db)
    raise FileNotFoundError(f"{folder} holds no tables that can answer {name}")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result_df = command(create_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_subcommand(
        name: str, function: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.set_defaults(command=function)
        return subparser

    report_parser = add_subcommand("report", run_stored_report)
    report_parser.add_argument("name", choices=_WAREHOUSE_REPORTS)
    report_parser.add_argument("folder", help="a warehouse or operational folder")

    for name, job in JOBS.items():
        job_parser = add_subcommand(name, job)
        type_hints = typing.get_type_hints(job)
        job_parser.add_argument(
            "source", help="the folder with the snapshot and the feeds"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = type_hints[param.name]
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help=(
                    "default: a new scratch folder"
                    if param.name == "target"
                    else "default: %(default)s"
                ),
                **(
                    {"action": "store_true"}
                    if param_type is bool
                    else {"type": _ARG_CONVERTERS.get(param_type, str)}
                ),
            )
    return parser
