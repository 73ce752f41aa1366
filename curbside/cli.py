"""Command-line interface for individual jobs, the full platform and warehouse maintenance."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from curbside.jobs import find_jobs
from curbside.operators.scorecard import combine_daily_tables
from curbside.plans.audits.stored import audit_layers
from curbside.plans.flows.platform import Platform
from curbside.plans.ingest.layers import compact_lake
from curbside.plans.ingest.messages import load_event_files
from curbside.plans.ingest.replication import snapshot_tables
from curbside.plans.insights.questions import answer_questions
from curbside.session import build_session
from curbside.settings import AS_OF
from curbside.sources.inputs import read_table
from curbside.sources.jdbc import Database
from curbside.sources.topics import BrokerTopic
from curbside.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50
_OPTIONS = {
    "job": dict(help="the job's name"),
    "question": dict(nargs="+", help="a question on revenue, operations or reviews"),
    "--input": dict(required=True, help="the folder to read"),
    "--warehouse": dict(required=True, help="the folder of the stored layers"),
    "--database": dict(default="curbside", help="where tables and views are published"),
    "--as-of": dict(type=date.fromisoformat, help="the reporting date"),
    "--output": dict(help="where the job keeps its tables, if it stores any"),
    "--save": dict(
        help="a new folder for the whole result, instead of showing its start"
    ),
    "--every": dict(
        metavar="INTERVAL", help="keep a streaming job running, as in '5 minutes'"
    ),
    "--follow": dict(action="store_true", help="keep running once caught up"),
    "--kafka": dict(
        nargs=2, metavar=("SERVERS", "TOPICS"), help="use these topics on Kafka"
    ),
    "--jdbc": dict(required=True, metavar="URL", help="the operational database"),
    "--write-back": dict(
        metavar="URL", help="an operational database for the booked orders"
    ),
    "--cut": dict(
        nargs=2, action="append", default=[], help="a table and its last change so far"
    ),
    "--lake-table": dict(metavar="NAME", help="a catalog table to use as the lake"),
    "--lake-format": dict(help="that table's format; Iceberg by default"),
    "--truck": dict(metavar="ID", help="look at this truck alone"),
    "--start": dict(type=date.fromisoformat, help="look at the days from this one on"),
}


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.database)


def _get_broker_topic(
    spark: SparkSession, arguments: argparse.Namespace
) -> BrokerTopic | None:
    if not arguments.kafka:
        return None
    servers, topic_names = arguments.kafka
    return BrokerTopic(spark, servers, topic_names.split(","))


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(find_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a single job."""
    job = find_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"There is no job called {arguments.job}; `curbside jobs` lists them"
        )
    spark = build_session()
    cli_options = {
        "output_dir": arguments.output,
        "as_of": arguments.as_of,
        "every": arguments.every,
        "truck_id": arguments.truck,
        "start": arguments.start,
        "topic": _get_broker_topic(spark, arguments),
        "database": arguments.write_back and Database(arguments.write_back),
        "lake_table": arguments.lake_table,
        "lake_format": arguments.lake_format,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(spark, arguments.input, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _run_platform(arguments: argparse.Namespace) -> None:
    """Refresh all layers and publish the views."""
    warehouse = _warehouse(arguments)
    platform = Platform(
        warehouse, arguments.input, _get_broker_topic(warehouse.spark, arguments)
    )
    if arguments.follow:
        platform.run_continuously(arguments.as_of)
    else:
        platform.run_once(arguments.as_of or AS_OF)


def _run_audit(arguments: argparse.Namespace) -> None:
    """Reconcile each stored layer with its upstream source and fail on any mismatch."""
    warehouse = _warehouse(arguments)
    platform = Platform(
        warehouse, arguments.input, _get_broker_topic(warehouse.spark, arguments)
    )
    as_of = arguments.as_of or AS_OF
    summary_df, mismatches_df = audit_layers(
        platform, as_of, arguments.truck, arguments.start
    )
    summary_df.show()
    if arguments.save:
        mismatches_df.write.parquet(arguments.save)
    if not mismatches_df.isEmpty():
        mismatches_df.show(_MAX_DISPLAY_ROWS, truncate=False)
        raise SystemExit("Some layers are out of step")


def _run_snapshot(arguments: argparse.Namespace) -> None:
    """Snapshot the operational tables from the source database."""
    warehouse = _warehouse(arguments)
    read_source = partial(Database(arguments.jdbc).read_table, warehouse.spark)
    cdc_cutoffs = {table: int(last_change) for table, last_change in arguments.cut}
    snapshot_tables(warehouse, read_source, cdc_cutoffs).show(truncate=False)


def _load_json_lines(arguments: argparse.Namespace) -> None:
    """Load new JSON Lines event files from a directory."""
    load_event_files(_warehouse(arguments), arguments.input).show(
        _MAX_DISPLAY_ROWS, truncate=120
    )


def _run_compaction(arguments: argparse.Namespace) -> None:
    """Compact the data lake."""
    report_df = compact_lake(_warehouse(arguments))
    report_df.orderBy("event_date", ascending=False).show(_MAX_DISPLAY_ROWS)


def _answer_questions(arguments: argparse.Namespace) -> None:
    """Answer questions from the stored daily tables."""
    spark = build_session()
    questions_df = spark.createDataFrame(
        enumerate(arguments.question, 1), ["question_id", "question"]
    )
    daily_dfs = (
        table.figures.read() for table in Warehouse(spark, arguments.warehouse).dailies
    )
    truck_df = read_table(spark, arguments.input, "truck")
    as_of = arguments.as_of or AS_OF
    answers_df = answer_questions(
        questions_df,
        combine_daily_tables(*daily_dfs, truck_df, as_of, None),
        truck_df,
        as_of,
    )
    answers_df.orderBy("question_id", "place").drop("question").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbside")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    warehouse_flags = ("--warehouse", "--database")
    add_command("jobs", _list_jobs)
    scope_flags = ("--as-of", "--truck", "--start")
    connector_flags = ("--kafka", "--write-back", "--lake-table", "--lake-format")
    add_command(
        "run",
        _run,
        "job",
        "--input",
        "--output",
        *scope_flags,
        "--every",
        *connector_flags,
        "--save",
    )
    add_command(
        "audit",
        _run_audit,
        "--input",
        *warehouse_flags,
        *scope_flags,
        "--kafka",
        "--save",
    )
    add_command(
        "platform",
        _run_platform,
        "--input",
        *warehouse_flags,
        "--as-of",
        "--follow",
        "--kafka",
    )
    add_command("snapshot", _run_snapshot, "--jdbc", "--cut", *warehouse_flags)
    add_command("load-lines", _load_json_lines, "--input", *warehouse_flags)
    add_command("compact", _run_compaction, *warehouse_flags)
    add_command(
        "ask", _answer_questions, "question", "--input", "--warehouse", "--as-of"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
