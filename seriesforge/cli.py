"""Command-line interface for schedulers: one subcommand per job, exit status 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesforge.plans import (
    backtests,
    bootstrap,
    csv_chain,
    daily_cycle,
    dashboard,
    experiments,
    explanations,
    feature_table,
    features,
    forecast,
    hourly,
    ingest,
    preprocessing,
    profiling,
    serving,
    training,
)
from seriesforge.session import get_session
from seriesforge.storage.commits import CommitLog
from seriesforge.storage.outputs import publish
from seriesforge.streaming.alerts import HazardAlerts
from seriesforge.streaming.job import StreamJob
from seriesforge.streaming.polls import (
    FeatureTableUpdates,
    IncrementalFeatures,
    LiveIngest,
    LiveStatus,
)
from seriesforge.streaming.predictions import ForecastRefresh, PollScoring
from seriesforge.streaming.readings import HourlyMeans, ReadingUpserts, ResponseJoin

_log = logging.getLogger(__name__)

_JOB_MODULES = (
    bootstrap,
    daily_cycle,
    csv_chain,
    ingest,
    preprocessing,
    profiling,
    features,
    feature_table,
    hourly,
    training,
    experiments,
    backtests,
    serving,
    explanations,
    forecast,
    dashboard,
)
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_live_ingest": LiveIngest,
    "stream_incremental_features": IncrementalFeatures,
    "stream_feature_table": FeatureTableUpdates,
    "stream_live_status": LiveStatus,
    "stream_hazard_alerts": HazardAlerts,
    "stream_reading_upserts": ReadingUpserts,
    "stream_hourly_means": HourlyMeans,
    "stream_response_join": ResponseJoin,
    "stream_scoring": PollScoring,
    "stream_forecast_refresh": ForecastRefresh,
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` that take a ``data_dir`` or ``source`` parameter."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and {"data_dir", "source"} & inspect.signature(func).parameters.keys()
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    runner = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seriesforge").setLevel(logging.INFO)
    try:
        runner(spark or get_session(f"seriesforge {job_name}"), **options)
    except Exception:
        _log.exception("%s failed", job_name)
        return 1
    return 0


def _run_batch(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    save: str | None,
    **options: object,
) -> None:
    result_df = job(spark, **options)
    if save is None:
        result_df.show(truncate=False)
    else:
        publish(result_df, save)


def _run_stream(
    job: type[StreamJob], spark: SparkSession, interval: str | None, **options: object
) -> None:
    job(spark, **options).start(interval).awaitTermination()


def _print_unused(spark: SparkSession, folder: str) -> None:
    for path in CommitLog(spark, folder).unused_folders():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    now = datetime.now(UTC).replace(tzinfo=None)
    job_options = {
        "run_date": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today",
        },
        "as_of": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "UTC; default: now",
        },
        "source": {"required": True, "help": "folder of CSV files"},
        "output": {"required": True, "help": "folder that the job writes"},
        "warehouse": {
            "required": True,
            "help": "folder of feature table, registry and outputs",
        },
    }

    def add_command(
        name: str, job: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        if "data_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--data", dest="data_dir", required=True, help="landed tables"
            )
        subparser.set_defaults(run=partial(runner, job))
        return subparser

    for name, job in discover_batch_jobs().items():
        subparser = add_command(name, job, _run_batch)
        subparser.add_argument(
            "--save", help="publish the result here instead of showing its start"
        )
        for option, settings in job_options.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option.replace('_', '-')}", **settings)

    for name, job in STREAM_JOBS.items():
        subparser = add_command(name, job, _run_stream)
        subparser.add_argument(
            "--warehouse",
            dest="folder",
            required=True,
            help="folder of the table and checkpoint",
        )
        subparser.add_argument(
            "--interval", help='such as "1 minute"; default: stop once caught up'
        )
        subparser.add_argument("--files-per-batch", type=int)

    subparser = subparsers.add_parser(
        "unused_data", help="List data folders that may be expired."
    )
    subparser.add_argument(
        "folder", help="an output's folder, or that of a table version"
    )
    subparser.set_defaults(run=_print_unused)
    return parser
