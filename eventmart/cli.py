"""The command line: ``eventmart COMMAND --help`` describes each command."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from inspect import signature

from pyspark.sql import SparkSession

from eventmart.functions.scrub import DEFAULT_PROJECT_ROOT
from eventmart.jobs import discover_jobs
from eventmart.models.classifiers import load_model, with_probability
from eventmart.operators.cleaning import clean_incidents
from eventmart.operators.worksheets import SELECTED_TYPES
from eventmart.plans.batch import ALL_STEPS, STEPS_WITHOUT_SWEEP, RunSettings, run_batch
from eventmart.plans.dashboards import build_published_sheets
from eventmart.plans.marts import republish_marts
from eventmart.plans.merge import TARGET_FILE_BYTES, compact_store, upsert_into_store
from eventmart.plans.timing import PARTITIONS_PER_WORKER, run_profiler
from eventmart.session import build_session
from eventmart.sources.endpoint import DEFAULT_PAGE_ROWS, DEFAULT_ROW_LIMIT
from eventmart.sources.raw import FORMATS, Source, open_source
from eventmart.sources.tables import read_families
from eventmart.sources.workspace import Outputs, tune_shuffle_partitions
from eventmart.streaming import queries
from eventmart.streaming.feed import read_feed_stream

MAX_DISPLAY_ROWS = 100


def run(spark: SparkSession, args: Namespace) -> None:
    """Turn raw records into the store, the marts and the models, and publish the exports."""
    source = replace(
        _build_local_source(args),
        url=args.url,
        row_limit=args.row_limit,
        page_rows=args.page_rows,
        allow_built_in=args.built_in,
        built_in_may_replace=args.built_in_may_replace,
    )
    settings = RunSettings(
        source=source,
        output_dir=args.output,
        families_path=args.families,
        max_rows=args.max_rows,
        snapshot_rows=args.snapshot_rows,
        sample_fraction=args.sample_fraction,
        partitions_per_worker=args.partitions_per_worker,
        history_dir=args.history,
        project_root=args.project_root,
    )
    run_batch(spark, settings, ALL_STEPS if args.sweep else STEPS_WITHOUT_SWEEP)
    print(f"Published to {settings.outputs.stable}")


def profile(spark: SparkSession, args: Namespace) -> None:
    """Time three standard queries against the store and publish the timings."""
    outputs = Outputs(args.output)
    run_profiler(spark, args.store or outputs.store, outputs).show(truncate=False)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of new and corrected records into the store."""
    outputs = Outputs(args.output)
    raw = open_source(spark, _build_local_source(args), outputs)
    upsert_into_store(
        clean_incidents(raw.records, raw.recency),
        outputs.store,
        [raw.recency],
        outputs.actions,
    )
    spark.read.parquet(outputs.actions).groupBy("action").count().show()


def marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the quality and business marts from the store, for example after a merge."""
    republish_marts(spark, Outputs(args.output), read_families(spark, args.families))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the partitions of the store that merges have left with many small files."""
    print(
        f"Compacted {compact_store(spark, Outputs(args.output).store, args.target_bytes)} partitions"
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records and write them with a saved model's chance of an arrest."""
    outputs = Outputs(args.output)
    raw = open_source(spark, _build_local_source(args), outputs)
    scored = with_probability(
        clean_incidents(raw.records, raw.recency), load_model(args.model)
    )
    scored.write.parquet(outputs.path("scored_incidents"), mode="overwrite")


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Show every dashboard sheet, computed from the published exports."""
    for name, sheet in build_published_sheets(
        spark, Outputs(args.output), args.years, args.types
    ).items():
        print(name)
        sheet.show(MAX_DISPLAY_ROWS, truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep one output current as Parquet files of raw records arrive in a folder."""
    feed = read_feed_stream(spark, args.source, args.files_per_batch)
    outputs = Outputs(args.output)
    if args.target == "store":
        query = queries.keep_store_current(feed, outputs, args.interval)
    elif args.target == "business-mart":
        query = queries.keep_business_mart_current(
            feed, read_families(spark, args.families), outputs, args.interval
        )
    elif args.target == "quality":
        query = queries.monitor_quality(feed, outputs, args.interval)
    else:
        query = queries.score_arrivals(feed, args.model, outputs, args.interval)
    query.awaitTermination()


def job(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made job over a folder of tables."""
    options = {"output_dir": args.output} if "output" in args else {}
    result = args.job(spark, args.source, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(MAX_DISPLAY_ROWS)


def build_parser() -> ArgumentParser:
    """The parser of all commands; its result has the chosen function as ``command``."""
    parser = ArgumentParser(
        prog="eventmart", description="Incident analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, has_output: bool = True) -> ArgumentParser:
        chosen = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        chosen.set_defaults(command=command)
        if has_output:
            chosen.add_argument(
                "--output",
                required=True,
                help="the folder of the store, models and exports",
            )
        return chosen

    _add_run_options(add(run))
    add(profile).add_argument(
        "--store", help="a store other than that of the output folder"
    )
    _add_source_options(add(merge))
    _add_families_option(add(marts))
    add(compact).add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a full file",
    )
    _add_source_options(add(score)).add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    _add_dashboard_options(add(dashboards))
    _add_stream_options(add(stream))
    _add_job_options(add(job, has_output=False))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active session, or else in one that is stopped afterwards."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventmart").setLevel(logging.INFO)
    active = SparkSession.getActiveSession()
    session = (
        nullcontext(active)
        if active
        else build_session(f"eventmart-{args.command.__name__}")
    )
    with session as spark, tune_shuffle_partitions(
        spark, getattr(args, "source", None)
    ):
        args.command(spark, args)


def _build_local_source(args: Namespace) -> Source:
    return Source(
        args.source, args.format, allow_built_in=False, column_types=args.column_types
    )


def _add_source_options(
    parser: ArgumentParser, required: bool = True
) -> ArgumentParser:
    parser.add_argument(
        "--source", required=required, help="a file or folder of raw records"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="csv", help="the format of the source"
    )
    parser.add_argument(
        "--column-types",
        help="of further CSV columns, such as 'ward int'; else they are inferred",
    )
    return parser


def _add_families_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--families", help="a Parquet table of primary_type and crime_family"
    )


def _add_run_options(parser: ArgumentParser) -> None:
    def limit(flag: str, variable: str, default: float, meaning: str) -> None:
        described = f"{meaning} (default: ${variable}, else {default})"
        parser.add_argument(
            flag,
            type=type(default),
            default=os.environ.get(variable, default),
            help=described,
        )

    option = _add_source_options(parser, required=False).add_argument
    option(
        "--url",
        help="the CSV endpoint to ask if the source is absent; may hold {limit} and {offset}",
    )
    option(
        "--page-rows",
        type=int,
        default=DEFAULT_PAGE_ROWS,
        help="records per request to the endpoint",
    )
    option(
        "--no-built-in",
        dest="built_in",
        action="store_false",
        help="fail rather than use the built-in rows",
    )
    option(
        "--built-in-may-replace",
        action="store_true",
        help="let the built-in rows replace an existing store",
    )
    limit(
        "--row-limit",
        "ROW_LIMIT",
        DEFAULT_ROW_LIMIT,
        "records to ask of the endpoint, 0 for all",
    )
    limit(
        "--max-rows",
        "INGEST_MAX_ROWS",
        0,
        "ingest only the records received last, 0 for all",
    )
    limit(
        "--snapshot-rows",
        "RAW_SNAPSHOT_ROWS",
        0,
        "keep only the latest incidents in the snapshot, 0 for all",
    )
    limit(
        "--sample-fraction",
        "ML_SAMPLE_FRACTION",
        1.0,
        "the share of incidents for the models",
    )
    _add_families_option(parser)
    option(
        "--history",
        help="a folder of tables to which the run adds its log, timings and scores",
    )
    option(
        "--no-sweep",
        dest="sweep",
        action="store_false",
        help="skip the scaling sweep and keep its last export",
    )
    option(
        "--partitions-per-worker",
        type=int,
        default=PARTITIONS_PER_WORKER,
        help="one step of the scaling sweep",
    )
    option(
        "--project-root",
        default=DEFAULT_PROJECT_ROOT,
        help="the folder that the run log shows as <project>",
    )


def _add_dashboard_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="for quality and top crimes",
    )
    parser.add_argument(
        "--types",
        nargs="+",
        default=SELECTED_TYPES,
        help="the offence types of the crime trend",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox",
        dest="source",
        required=True,
        help="the folder in which the files arrive",
    )
    parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, work off what has arrived and stop",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )
    targets = parser.add_subparsers(dest="target", required=True)
    targets.add_parser("store", help="the current version of each incident")
    _add_families_option(
        targets.add_parser("business-mart", help="the published business mart")
    )
    targets.add_parser(
        "quality", help="bad, invalid and late records per day of receipt"
    )
    targets.add_parser("scores", help="each record's chance of an arrest").add_argument(
        "--model", required=True
    )


def _add_job_options(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in discover_jobs().items():
        summary = function.__doc__.splitlines()[0].replace("%", "%%")
        chosen = names.add_parser(name, help=summary, description=function.__doc__)
        chosen.set_defaults(job=function)
        chosen.add_argument(
            "--tables",
            dest="source",
            required=True,
            help="the folder of the tables NAME.parquet",
        )
        chosen.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if "output_dir" in signature(function).parameters:
            chosen.add_argument(
                "--output", help="the folder for the files that the job writes"
            )
