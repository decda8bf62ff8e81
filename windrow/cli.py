"""The command line: run streaming jobs, look at their results, and run named queries."""

import argparse
import dataclasses
import inspect
import signal
import threading
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow import plans
from windrow.functions.times import SECOND_MS
from windrow.functions.windows import UNLIMITED_GRACE_MS, Windows
from windrow.operators.records import union_all
from windrow.session import build_session
from windrow.sources import kafka
from windrow.sources.tables import stream_topic
from windrow.streaming.app import JOBS, Application, list_obsolete_state_dirs
from windrow.streaming.clocked import FinalFatalCounts
from windrow.streaming.job import COMMIT_INTERVAL_S, Locations


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windrow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    def add_state_args(add_arg):
        add_arg(
            "--app",
            default="windrow",
            help="application name; its state is kept under it",
        )
        add_arg("--state", required=True, help="folder for read positions and stores")

    def add_application_args(add_arg):
        add_state_args(add_arg)
        add_arg(
            "--output",
            required=True,
            help="folder for the output topic and side outputs",
        )
        add_arg(
            "--set",
            nargs="+",
            type=_parse_setting,
            default=[],
            metavar="JOB.NAME=VALUE",
            help="like filter.wanted=ERROR; windows are SIZE[,HOP[,GRACE]] in seconds",
        )

    def add_save_arg(add_arg):
        add_arg(
            "--save",
            metavar="FOLDER",
            help="write all rows as Parquet instead of printing some",
        )

    add_command("list", _list_jobs_and_queries)

    add_arg = add_command("stream", _run_streaming_jobs)
    add_arg(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=[FinalFatalCounts.name],
        metavar="JOB",
    )
    add_arg(
        "--chain",
        action="store_true",
        help="feed each job the output of the one before it",
    )
    add_arg(
        "--input",
        nargs="+",
        required=True,
        help="Parquet paths or kafka://host:port/topic",
    )
    add_application_args(add_arg)
    add_arg(
        "--forward-to",
        metavar="ADDRESS",
        help="also send the output to kafka://host:port/topic",
    )
    add_arg(
        "--grace",
        type=_parse_grace_ms,
        help="seconds that windows wait for late records, or unlimited",
    )
    add_arg(
        "--interval",
        type=float,
        default=COMMIT_INTERVAL_S,
        help="seconds between batches",
    )
    add_arg(
        "--files-per-batch", type=int, help="most input files to take into one batch"
    )
    add_arg(
        "--records-per-batch",
        type=int,
        help="most records of a broker's topic in one batch",
    )
    add_arg(
        "--once",
        action="store_true",
        help="stop when all available input has been read",
    )

    add_arg = add_command("result", _read_job_result)
    add_arg("job", choices=JOBS, metavar="JOB")
    add_application_args(add_arg)
    add_save_arg(add_arg)

    add_state_args(add_command("superseded", _list_superseded_versions))

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=plans.catalog(), metavar="QUERY")
    add_arg(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    add_save_arg(add_arg)
    return parser


def _parse_grace_ms(text: str) -> int:
    return UNLIMITED_GRACE_MS if text == "unlimited" else round(float(text) * SECOND_MS)


def _parse_windows(text: str) -> Windows:
    size_ms, *rest = (round(float(seconds) * SECOND_MS) for seconds in text.split(","))
    return Windows(size_ms, *rest) if rest else Windows.tumbling(size_ms)


def _parse_setting(text: str) -> tuple[str, str, object]:
    """Parse ``JOB.NAME=VALUE``, converting the value to the type the job declares for it."""
    parsers = {
        str: str,
        int: int,
        float: float,
        Windows: _parse_windows,
        Windows | None: _parse_windows,
    }
    parsers[tuple[str, ...]] = lambda items: tuple(items.split(","))
    parsers[tuple[int, ...]] = lambda items: tuple(map(int, items.split(",")))

    key, _, value = text.partition("=")
    job, _, name = key.partition(".")
    fields = dataclasses.fields(JOBS[job]) if job in JOBS else ()
    field_parsers = {
        field.name: parsers[field.type] for field in fields if field.type in parsers
    }
    if name not in field_parsers:
        raise argparse.ArgumentTypeError(
            f"no setting {key}; {job} has {list(field_parsers)}"
        )
    return job, name, field_parsers[name](value)


def _build_application(
    spark: SparkSession,
    options: argparse.Namespace,
    jobs: Sequence[str],
    forward_to: str | None = None,
    grace_ms: int | None = None,
    chained: bool = False,
) -> Application:
    settings = defaultdict(dict)
    for job, name, value in options.set:
        settings[job][name] = value
    locations = Locations(options.output, options.state, forward_to)
    return Application(spark, options.app, jobs, locations, grace_ms, settings, chained)


def _list_jobs_and_queries(_: argparse.Namespace) -> None:
    """List the streaming jobs and the named queries."""
    for title, entries in (("Streaming jobs", JOBS), ("Queries", plans.catalog())):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:28}{inspect.getdoc(entry).splitlines()[0]}")


def _run_streaming_jobs(options: argparse.Namespace) -> None:
    """Run streaming jobs until interrupted, continuing from their saved state."""
    spark = build_session(options.app)
    app = _build_application(
        spark, options, options.jobs, options.forward_to, options.grace, options.chain
    )
    input_dfs = [
        _open_stream(spark, address, app.input_schema, options)
        for address in options.input
    ]
    if any(address.startswith(kafka.SCHEME) for address in options.input):
        # File arrival IDs are not comparable with Kafka ordering, so merge all inputs by timestamp.
        input_dfs = [df.drop("arrival_id") for df in input_dfs]

    shutdown = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        app.run(
            union_all(*input_dfs), None if options.once else options.interval, shutdown
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _open_stream(
    spark: SparkSession, address: str, schema: str, options: argparse.Namespace
) -> DataFrame:
    if address.startswith(kafka.SCHEME):
        return kafka.KafkaTopic.at(address).stream(
            spark, schema, options.records_per_batch
        )
    return stream_topic(spark, address, schema, options.files_per_batch)


def _read_job_result(options: argparse.Namespace) -> None:
    """Read what a streaming job has produced so far."""
    app = _build_application(build_session(), options, [options.job])
    _write_or_show(app.jobs[options.job].result(), options.save)


def _list_superseded_versions(options: argparse.Namespace) -> None:
    """List the directories of obsolete state store versions left by earlier runs."""
    for path in list_obsolete_state_dirs(build_session(), options.app, options.state):
        print(path)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(
        plans.catalog()[options.name](build_session(), options.data), options.save
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=100)
