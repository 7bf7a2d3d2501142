"""Command-line interface: run a job on a data directory, or a pipeline stage with custom input and output paths."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline import schemas
from wakeline.functions.destinations import first_leg, last_leg
from wakeline.operators.enrichment import ReloadingEnricher, Rules
from wakeline.plans import upkeep
from wakeline.plans.catalog import JOBS
from wakeline.session import build_session
from wakeline.sources import files
from wakeline.sources.stores import NUM_SHIP_BUCKETS
from wakeline.sources.streams import stream_files
from wakeline.sources.tables import DataFolder
from wakeline.sources.topics import open_topic
from wakeline.streaming import stages
from wakeline.streaming.expiry import STATE_TTL_HOURS
from wakeline.streaming.job import CheckpointMismatch, all_or_none
from wakeline.streaming.system import TrackingPipeline

_FORMATS = ("parquet", "orc", "delta")
# Job parameters that refer to values in the data. No default suits every dataset, so they are required.
_REQUIRED_JOB_PARAMETERS = {
    "vessel_history": ["imo"],
    "search_vessels": ["texts"],
    "forecast_port_traffic": ["first_day", "last_day"],
    "infer_status": ["cutoff"],
    "predict_arrival": ["cutoff"],
    "predict_next_port": ["cutoff"],
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    try:
        options.action(build_session(f"wakeline {options.command}"), options)
    except CheckpointMismatch as error:
        raise SystemExit(f"wakeline: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that run over a data folder.")

    def add_command(
        name: str,
        action: Callable,
        *parents: argparse.ArgumentParser,
        **path_options: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for option_name, help_text in path_options.items():
            subparser.add_argument(
                f"--{option_name.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    job_subparsers = subparsers.add_parser(
        "run", help="Run one job over a data folder."
    ).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=stages.POLL_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="keep running at this interval (%(const)s if no number follows) instead of stopping when caught up",
    )
    snapshot_args = argparse.ArgumentParser(add_help=False)
    snapshot_args.add_argument(
        "--snapshots", required=True, help="Parquet table of polls"
    )
    snapshot_args.add_argument(
        "--raw-responses",
        action="store_true",
        help="the snapshots are JSON files, one per poll",
    )
    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument(
        "--format", choices=_FORMATS, default="parquet", help="of bronze and silver"
    )
    enrichment_args = argparse.ArgumentParser(add_help=False)
    enrichment_args.add_argument(
        "--location-codes",
        required=True,
        help="the published .csv file, or a table made from it",
    )
    enrichment_args.add_argument(
        "--ports",
        required=True,
        help="the published .json file, or a table made from it",
    )
    enrichment_args.add_argument(
        "--box-degrees",
        type=float,
        default=Rules.box_degrees,
        help="how far a port may be",
    )
    enrichment_args.add_argument(
        "--ship-buckets",
        type=int,
        default=NUM_SHIP_BUCKETS,
        help="folders per batch of silver",
    )
    enrichment_args.add_argument(
        "--last-leg",
        action="store_true",
        help="resolve B of a route 'A > B' instead of A",
    )
    enrichment_args.add_argument(
        "--stationary-only",
        action="store_true",
        help="name a port only for ships at anchor or moored",
    )

    topic_help = "kafka://host:port/name, or a folder"
    checkpoint_help = "folder that records how far this stage has come"
    add_command(
        "publish",
        _publish,
        snapshot_args,
        trigger_args,
        topic=topic_help,
        failed_polls="table to write",
        checkpoint=checkpoint_help,
    )
    add_command(
        "ingest",
        _ingest,
        storage_args,
        trigger_args,
        topic=topic_help,
        bronze="table to write",
        checkpoint=checkpoint_help,
    )
    table_options = {"bronze": "table to follow", "silver": "table to write"}
    enrich_parser = add_command(
        "enrich",
        _enrich,
        enrichment_args,
        storage_args,
        trigger_args,
        **table_options,
        checkpoint=checkpoint_help,
    )
    enrich_parser.add_argument(
        "--closest-only",
        action="store_true",
        help="keep per batch each ship's report closest to a port",
    )
    enrich_parser.add_argument(
        "--memory-hours",
        type=float,
        default=STATE_TTL_HOURS,
        help="how long --closest-only keeps a batch in its state",
    )
    system_parser = add_command(
        "system",
        _system,
        snapshot_args,
        enrichment_args,
        storage_args,
        trigger_args,
        folder="for all tables and checkpoints",
    )
    system_parser.add_argument(
        "--topic", help=f"{topic_help}; by default one in --folder"
    )
    add_command(
        "import-codes",
        _import_codes,
        source="the published .csv file",
        table="table to write",
    )
    add_command(
        "import-ports",
        _import_ports,
        source="the published .json file",
        table="table to write",
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the data directory, inferring its type from the default value."""
    parser.set_defaults(action=_run)
    parser.add_argument("--data", required=True, help="folder with the tables")
    parser.add_argument(
        "--history",
        help="a silver table to read in place of the folder's position_history",
    )
    parser.add_argument(
        "--history-format", choices=_FORMATS, default="parquet", help="of that table"
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    converters = {datetime: _utc_time, date: date.fromisoformat, int: int, float: float}
    for name, default in _get_job_parameters(job).items():
        nargs_kwargs = {"nargs": "+"} if isinstance(default, tuple) else {}
        is_required = name in _REQUIRED_JOB_PARAMETERS.get(job.__name__, ())
        option_kwargs = (
            {"required": True}
            if is_required
            else {"default": default, "help": "default: %(default)s"}
        )
        converter = int if name == "imo" else converters.get(type(default), str)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converter,
            **option_kwargs,
            **nargs_kwargs,
        )


def _get_job_parameters(job: Callable) -> dict[str, object]:
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    path_overrides = {"position_history": options.history} if options.history else {}
    catalog = DataFolder(options.data, path_overrides, options.history_format)
    result_df = job(
        spark,
        catalog,
        **{name: getattr(options, name) for name in _get_job_parameters(job)},
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish landed snapshots as one message per ship, and record failed polls."""
    snapshots_df = _read_snapshot_stream(spark, options)
    jobs = {
        "publish": stages.Publisher(spark, open_topic(options.topic)),
        "failed_polls": stages.build_poll_audit_job(spark, options.failed_polls),
    }
    with all_or_none() as queries:
        for name, job in jobs.items():
            queries.append(
                job.start(snapshots_df, f"{options.checkpoint}/{name}", options.every)
            )
    _await_queries(queries)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append every raw message from a topic to the bronze table."""
    job = stages.build_bronze_ingest_job(spark, options.bronze, options.format)
    _await_queries(
        [
            job.start(
                open_topic(options.topic).subscribe(spark),
                options.checkpoint,
                options.every,
            )
        ]
    )


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream from the bronze table and append enriched positions to the silver table."""
    enricher = _enricher(spark, options, on_globe=not options.closest_only)
    bronze_df = stream_files(
        spark, options.bronze, schemas.BRONZE_SCHEMA, options.format
    )
    if not options.closest_only:
        job = stages.build_silver_by_ship_job(
            spark, options.silver, enricher, options.format, options.ship_buckets
        )
        _await_queries([job.start(bronze_df, options.checkpoint, options.every)])
        return
    candidates_path = f"{options.checkpoint}/candidates"
    job_chain = stages.build_reloading_approach_chain(
        spark,
        options.silver,
        candidates_path,
        enricher,
        options.format,
        options.memory_hours,
    )
    if options.every is None:
        job_chain.catch_up(bronze_df, options.checkpoint)
    else:
        _await_queries(job_chain.start(bronze_df, options.checkpoint, options.every))


def _system(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all pipeline stages, from landed snapshots to the map export."""
    topic = options.topic and open_topic(options.topic)
    enricher = _enricher(spark, options)
    pipeline = TrackingPipeline(
        spark, options.folder, enricher, topic, options.format, options.ship_buckets
    )
    if options.every is None:
        pipeline.catch_up(_read_snapshot_stream(spark, options))
        print(pipeline.map.fleet.current())
    else:
        _await_queries(
            pipeline.start(_read_snapshot_stream(spark, options), options.every)
        )


def _import_codes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the published location codes into a lookup table with one name per code."""
    upkeep.import_location_codes(spark, options.source, options.table)


def _import_ports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the published port list into a port table."""
    upkeep.import_ports(spark, options.source, options.table)


def _read_snapshot_stream(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.raw_responses:
        return files.read_responses(spark, options.snapshots, streaming=True)
    return stream_files(spark, options.snapshots, schemas.SNAPSHOT_SCHEMA)


def _enricher(
    spark: SparkSession, options: argparse.Namespace, on_globe: bool = True
) -> ReloadingEnricher:
    return ReloadingEnricher(
        lambda: upkeep.load_location_codes(spark, options.location_codes),
        lambda: upkeep.load_ports(spark, options.ports),
        Rules(
            options.box_degrees,
            on_globe,
            last_leg if options.last_leg else first_leg,
            options.stationary_only,
        ),
    )


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while pending := [
            query for query in queries if query.isActive or query.exception()
        ]:
            queries = [query for query in pending if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]
