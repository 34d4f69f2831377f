"""Command-line interface: ``logwake <job> --option ...``. A job's options are its keyword-only parameters."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from logwake.jobs import addresses, batch, loading, maintenance, privacy
from logwake.options import OptionError, validate_locations
from logwake.plans.catalog import all_plans
from logwake.session import create_spark_session
from logwake.sources.tables import replace_table
from logwake.streaming import (
    ingest,
    late_deliveries,
    late_traffic,
    monitors,
    quotas,
    recovery,
    traffic,
    users,
)
from logwake.streaming.progress import ProgressLogger
from logwake.streaming.runner import StreamRunner, await_all

# Read secrets from the environment, since command-line arguments are visible to other users on the host.
SECRET_VARIABLE = "LOGWAKE_SECRET"

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def run_plan(
    spark: SparkSession, *, name: str, data_dir: str, table: str | None = None
) -> DataFrame | None:
    """Run a named plan, such as a report or a model, on a data directory and show or save its result."""
    plans = all_plans()
    if name not in plans:
        raise OptionError(
            f"there is no plan {name!r}; the plans are {', '.join(sorted(plans))}"
        )
    options = _get_secret_options(plans[name])
    if table is None:
        return plans[name](spark, data_dir, **options)
    validate_locations(data_dir=data_dir, table=table)
    replace_table(plans[name](spark, data_dir, **options), table)
    return None


JOBS = (
    batch.archive_and_filter,
    batch.user_traffic,
    batch.minute_traffic,
    batch.minute_traffic_sql,
    batch.archive_lines,
    batch.load_logs,
    batch.all_batch_outputs,
    batch.check_log_files,
    loading.load_new_files,
    loading.merge_logs,
    loading.update_user_totals,
    addresses.update_address_history,
    loading.backfill_minutes,
    loading.recover_dead_letters,
    loading.republish,
    maintenance.compact_logs,
    maintenance.expire_logs,
    privacy.export_for_analysts,
    privacy.sample_users,
    privacy.erase_closed_accounts,
    traffic.live_traffic,
    traffic.live_traffic_sql,
    late_traffic.late_traffic,
    late_traffic.pane_history,
    late_deliveries.route_deliveries,
    ingest.land_topic,
    ingest.parse_topic,
    ingest.collect_dead_letters,
    ingest.audit_topic,
    monitors.distinct_traffic,
    monitors.error_rate,
    monitors.top_paths,
    monitors.hourly_users,
    monitors.dead_letter_rate,
    monitors.processing_lag,
    users.live_user_traffic,
    users.new_users,
    users.live_sessions,
    quotas.quota_alerts,
    recovery.error_recovery,
    run_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job to completion. Streaming jobs run until stopped unless ``--available-now`` is set."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logwake").setLevel(logging.INFO)
    try:
        _run_job(options.pop("job"), options)
    except OptionError as error:
        parser.error(str(error))


def _run_job(job: Callable, options: dict[str, object]) -> None:
    parameters = inspect.signature(job).parameters
    options |= _get_secret_options(job)
    if "runner" in parameters:
        runner_options = {
            name: options.pop(name)
            for name in inspect.signature(StreamRunner).parameters
        }
        options["runner"] = StreamRunner(**runner_options)

    with _spark_session(f"logwake {_to_kebab_case(job.__name__)}") as spark:
        result = job(spark, **options)
        if "runner" in parameters:
            await_all(result)
        elif result is not None:
            result.show(truncate=60)


def _get_secret_options(func: Callable) -> dict[str, str]:
    """Read the ``secret`` option from the environment if the job or plan takes one. Any default is ignored."""
    if "secret" not in inspect.signature(func).parameters:
        return {}
    if not os.environ.get(SECRET_VARIABLE):
        raise OptionError(f"set the environment variable {SECRET_VARIABLE}")
    return {"secret": os.environ[SECRET_VARIABLE]}


@contextmanager
def _spark_session(app_name: str) -> Iterator[SparkSession]:
    """Yield the active session, or create one that logs streaming progress and is stopped on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
    else:
        with create_spark_session(app_name) as spark:
            spark.streams.addListener(ProgressLogger())
            yield spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logwake", description="Analytics for web-server logs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        _add_options(
            subparser,
            (
                p
                for p in parameters.values()
                if p.kind is p.KEYWORD_ONLY and p.name != "secret"
            ),
        )
        if "runner" in parameters:
            _add_options(subparser, inspect.signature(StreamRunner).parameters.values())
            subparser.epilog = inspect.getdoc(StreamRunner)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        flag = f"--{_to_kebab_case(parameter.name)}"
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        converter = _CONVERTERS.get(param_type, param_type)
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
