"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.catalog import sql
from strongroom.ingest.load import SourceStore, load_named_files
from strongroom.model.sources import ENTITY_TABLES
from strongroom.plans.calendar import EXPORT_TIME
from strongroom.plans.registry import JOBS, Job
from strongroom.session import build_session
from strongroom.sources.exports import read_exports
from strongroom.streaming.broker import archive_and_load
from strongroom.vault.store import Vault

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def load_csv(spark: SparkSession, out_dir: str, files: list[str]) -> DataFrame:
    """Load CSV files, given as TABLE=PATH, into the source tables. Each file is all-or-nothing."""
    pairs = [(path, table) for table, path in (file.split("=", 1) for file in files)]
    return load_named_files(SourceStore(spark, out_dir), pairs)


def follow_broker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    kafka_servers: str,
    export_time: datetime = EXPORT_TIME,
    every: str | None = None,
) -> DataFrame:
    """Bootstrap the vault from exports, then stream from Kafka into the vault and raw archive."""
    exports = read_exports(spark, data_dir, ENTITY_TABLES)
    return archive_and_load(
        Vault(spark, out_dir), kafka_servers, exports, export_time, every
    )


class _ErrorTrackingHandler(logging.StreamHandler):
    """Log handler that prints records and tracks non-fatal errors, such as a rejected mart."""

    saw_error = False

    def emit(self, record: logging.LogRecord) -> None:
        self.saw_error |= record.levelno >= logging.ERROR
        super().emit(record)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            nargs = "+" if parameter.annotation == list[str] else None
            subparser.add_argument(option, required=True, nargs=nargs)
        elif parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        else:
            parse = _PARSERS.get(parameter.annotation, str)
            subparser.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument("--save", help="write the result to this new Parquet folder")
    subparser.set_defaults(job=job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strongroom", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (sql, load_csv, follow_broker, *JOBS.values()):
        summary = job.__doc__.splitlines()[0]
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=job.__doc__),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and preview or save its result. Return exit code 1 if it logged an error."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logger = logging.getLogger(__package__)
    handler = _ErrorTrackingHandler()
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        result = job(build_session(), **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(40, truncate=40)
    finally:
        logger.removeHandler(handler)
    return int(handler.saw_error)
