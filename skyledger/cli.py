"""Command line: one subcommand per job. The exit status is 1 if a quality check fails."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    archive,
    daily_load,
    dashboard,
    fetch,
    ingest,
    legacy,
    models,
    replica,
    withdrawal,
)
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import MODELS, RAW
from skyledger.session import build_session
from skyledger.sources.database import SqlDatabase
from skyledger.sources.files import Folder
from skyledger.sources.inputs import Inputs
from skyledger.sources.service import ForecastService, RecordedService
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import forecasts, monitors, responses

_MAX_DISPLAY_ROWS = 40

_LOCATION_ARGS = {
    "inputs": "folder of input tables",
    "warehouse": "folder of the tables that the jobs keep",
    "replica": "folder of the readers' replica",
    "database": "JDBC address of the readers' SQL database",
    "landing": "folder of saved answers",
    "output": "new folder for the result as Parquet; without it the first rows are shown",
}

_PAYLOAD_STREAMS = {
    "history": forecasts.append_history,
    "current-forecast": forecasts.track_current_forecast,
    "best-daily": forecasts.track_best_daily,
    "quality": monitors.monitor_quality,
    "demand-alerts": monitors.raise_demand_alerts,
}


class Context:
    """A command's arguments, and the places that they name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        given = vars(args)
        self.inputs = Inputs(spark, args.inputs) if given.get("inputs") else None
        self.warehouse = (
            Warehouse(spark, args.warehouse) if given.get("warehouse") else None
        )
        self.replica = Warehouse(spark, args.replica) if given.get("replica") else None
        self.database = (
            SqlDatabase(spark, args.database) if given.get("database") else None
        )

    def adopt(self) -> Warehouse:
        """The warehouse, after it has taken over the raw table among the inputs, if there is one."""
        if self.inputs and Folder(self.spark, self.inputs.folder).exists(
            f"{RAW}.parquet"
        ):
            ingest.adopt(self.inputs.payloads, self.warehouse)
        return self.warehouse

    def relations(self, rebuild: bool = False) -> dict[str, DataFrame]:
        """The raw table and its models. These are brought up to date first, so that nothing stale goes out."""
        return models.catch_up(self.adopt(), rebuild)[0]


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=40)


def _ingest(job: Context) -> None:
    """Append the logged runs that are complete to the raw table, and show those that are not."""
    ingest.ingest(
        job.inputs.registries, job.inputs.runs, job.inputs.responses, job.adopt()
    )
    _show(job.warehouse.read(ingest.FAILED_RUNS))


def _fetch(job: Context) -> None:
    """Call the forecast service for every registered city and ingest the answers."""
    if job.args.replay:
        service = RecordedService(job.inputs.recordings, job.args.timeout)
    else:
        service = ForecastService(job.args.url, job.args.timeout, job.args.tasks)
    _show(
        fetch.fetch_and_ingest(
            job.inputs.registries, service, job.adopt(), job.args.retry_delay
        )
    )


def _live_load(job: Context) -> bool:
    """Fetch today's forecasts from the service, then model, test and publish them."""
    _fetch(job)
    _, report = daily_load.build_test_and_publish(
        job.warehouse, "live load", job.replica, job.database
    )
    _show(report.checks)
    return report.passed


def _load_files(job: Context) -> None:
    """Load a landing folder of saved answers, setting failed and corrupt ones aside."""
    responses.load_landing_folder(job.args.landing, job.warehouse, job.args.interval)


def _build_models(job: Context) -> None:
    """Build the four models afresh from the raw table."""
    job.relations(rebuild=True)


def _test(job: Context) -> bool:
    """Run the 18 checks on the stored models."""
    report = models.run_checks(
        job.warehouse.expose(MODELS), job.warehouse, occasion="on demand"
    )
    _show(report.checks)
    return report.passed


def _publish(job: Context) -> bool:
    """Test the raw table's models, and refresh the replica only if they pass."""
    report = replica.publish_if_sound(
        job.relations(), job.warehouse, job.replica, occasion="publish"
    )
    _show(report.checks)
    return report.passed


def _withdraw(job: Context) -> bool:
    """Take the payloads with null or repeated hours out of the models, test these, and publish them if they pass."""
    relations = job.relations() | withdrawal.remove_invalid_payloads(job.warehouse)
    _show(job.warehouse.read(models.WITHDRAWN))
    return replica.publish_if_sound(
        relations, job.warehouse, job.replica, occasion="after withdrawal"
    ).passed


def _refresh_replica(job: Context) -> None:
    """Copy the raw table and its models to the replica, without testing them."""
    replica.refresh_replica(job.relations(), job.replica)
    if job.args.catalog_database:
        replica.register_in_catalog(job.replica, job.args.catalog_database)


def _sync_database(job: Context) -> None:
    """Copy the raw table and its models to a SQL database."""
    for name, size in replica.sync_database(job.relations(), job.database).items():
        print(f"{name}: {size} rows")


def _daily_load(job: Context) -> bool:
    """Ingest, model, test and publish every open run date."""
    log = daily_load.run_daily_load(job.inputs, job.adopt(), job.replica, job.database)
    latest_first = log.orderBy("run_date", ascending=False)
    _show(latest_first)
    return all(latest.failed_checks == 0 for latest in latest_first.take(1))


def _dashboard(job: Context) -> None:
    """Store every dashboard panel for all requests: from the replica if one is given, else from the raw table."""
    labels = job.inputs.labels
    requests = job.inputs.requests
    if job.replica:
        _show(
            dashboard.refresh_from_replica(job.replica, labels, requests, job.warehouse)
        )
    else:
        _show(
            dashboard.refresh_dashboard(
                job.adopt().read(RAW), labels, requests, job.warehouse
            )
        )


def _migrate(job: Context) -> None:
    """Turn the legacy tables' zoneless times into instants, and show the databases that fail."""
    legacy.migrate_timestamps(job.inputs.legacy_payloads, job.warehouse)
    _show(job.warehouse.read(legacy.FAILED_MIGRATIONS))


def _backfill(job: Context) -> None:
    """Import the sound legacy payloads into the raw table."""
    legacy.backfill(job.inputs.legacy_payloads, job.adopt())


def _archive(job: Context) -> None:
    """Split the raw table into live and superseded payloads."""
    _show(
        archive.archive_superseded(job.adopt().read(RAW), job.warehouse)
        .groupBy("tier")
        .count()
    )


def _stream(job: Context) -> None:
    """Run a streaming job until it has caught up or, with an interval, until it is stopped."""
    inputs = job.inputs
    name = job.args.name
    interval = job.args.interval
    if not (inputs or name in _PAYLOAD_STREAMS):
        raise SystemExit(f"The stream {name} needs --inputs.")
    table = RAW if name in _PAYLOAD_STREAMS else "api_responses"
    rows = inputs.stream(table, job.args.files_per_batch) if inputs else job.warehouse
    if name in ("run-commit", "models"):
        responses.commit_runs(
            rows, inputs, job.adopt(), interval, with_models=name == "models"
        )
    elif name == "service-health":
        responses.monitor_service(rows, job.warehouse, interval)
    else:
        _PAYLOAD_STREAMS[name](rows, job.warehouse, interval)


def _sql(job: Context) -> None:
    """Answer SQL over the stored models. It may use :start, :end and :cities."""
    job.warehouse.expose(MODELS)
    args = job.args
    _write_or_show(
        models.run_sql(
            job.spark, args.text, start=args.start, end=args.end, cities=args.cities
        ),
        args.output,
    )


def _query(job: Context) -> None:
    """Run one of the ready-made queries."""
    _write_or_show(QUERIES[job.args.name](job.spark, job.args.inputs), job.args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Context], bool | None],
        *needed: str,
        optional: Sequence[str] = (),
    ):
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        for name in (*needed, *optional):
            sub.add_argument(
                f"--{name}", required=name in needed, help=_LOCATION_ARGS[name]
            )
        return sub

    for run in (_ingest, _migrate, _backfill):
        command(run, "inputs", "warehouse")
    command(_dashboard, "inputs", "warehouse", optional=["replica"])
    command(_withdraw, "warehouse", optional=["inputs", "replica"])
    for run in (_build_models, _archive):
        command(run, "warehouse", optional=["inputs"])
    command(_daily_load, "inputs", "warehouse", optional=["replica", "database"])
    command(_test, "warehouse")
    command(_publish, "warehouse", "replica", optional=["inputs"])
    command(_sync_database, "warehouse", "database", optional=["inputs"])

    sub = command(_refresh_replica, "warehouse", "replica", optional=["inputs"])
    sub.add_argument(
        "--catalog-database",
        help="also point views in this catalog database at the copies",
    )

    live_load = command(
        _live_load, "inputs", "warehouse", optional=["replica", "database"]
    )
    for sub in (live_load, command(_fetch, "inputs", "warehouse")):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--url", help="address of the forecast service")
        source.add_argument(
            "--replay",
            action="store_true",
            help="answer from the recordings among the inputs",
        )
        sub.add_argument(
            "--timeout",
            type=float,
            default=ForecastService.timeout_seconds,
            help="seconds per call",
        )
        sub.add_argument(
            "--tasks",
            type=int,
            default=ForecastService.tasks,
            help="tasks that call at the same time",
        )
        sub.add_argument(
            "--retry-delay",
            type=float,
            default=fetch.RETRY_DELAY_SECONDS,
            help="seconds before a retry",
        )

    stream = command(_stream, "warehouse", optional=["inputs"])
    stream.add_argument(
        "name", choices=[*_PAYLOAD_STREAMS, "run-commit", "models", "service-health"]
    )
    stream.add_argument("--files-per-batch", type=int)
    for sub in (stream, command(_load_files, "landing", "warehouse")):
        sub.add_argument(
            "--interval",
            help="keep running and look for new files this often, such as '1 minute'",
        )

    sub = command(_sql, "warehouse", optional=["output"])
    sub.add_argument("text")
    sub.add_argument("--start", type=datetime.date.fromisoformat)
    sub.add_argument("--end", type=datetime.date.fromisoformat)
    sub.add_argument("--cities", nargs="*")

    sub = command(_query, "inputs", optional=["output"])
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    passed = args.run(Context(build_session(args.master), args))
    return 1 if passed is False else 0
