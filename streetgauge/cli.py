"""Command-line interface: one subcommand per job, lookup and named query, generated from its function signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetgauge import queries
from streetgauge.plans import (
    archive,
    clusters,
    deliveries,
    feed,
    lookups,
    maintenance,
    maps,
    results,
)
from streetgauge.session import build_session
from streetgauge.sources.store import LAYOUTS
from streetgauge.streaming import archive as archive_streams
from streetgauge.streaming import feed as feed_streams
from streetgauge.streaming import readings as reading_streams
from streetgauge.streaming.runner import Streams

COMMAND_GROUPS: dict[str, Sequence[Callable]] = {
    "batch": (
        feed.publish_pages,
        feed.backfill_archive,
        feed.pages_to_means,
        results.update_statistics,
        results.update_means,
        results.update_clusters,
        results.refresh_results,
        clusters.build_profiles,
        clusters.fit_clusters,
        clusters.refine_centers,
        clusters.assign_days,
        deliveries.merge_readings,
        deliveries.add_daily_statistics,
        maps.export_map_layers,
        archive.validate_archive,
        archive.compact_archive,
        maintenance.import_table,
        maintenance.import_archive,
        maintenance.compact_table,
    ),
    "stream": (
        feed_streams.ingest_feed,
        feed_streams.publish_records,
        feed_streams.publish_readings,
        feed_streams.monitor_feed,
        feed_streams.live_means,
        feed_streams.pass_changes,
        archive_streams.follow_statistics,
        reading_streams.running_means,
        reading_streams.latest_values,
        reading_streams.distinct_readings,
        reading_streams.outlier_alerts,
        reading_streams.sensor_sessions,
        reading_streams.day_assignment,
    ),
    "lookup": (
        lookups.measure_map,
        lookups.map_layer,
        lookups.map_page,
        lookups.current_layer,
        lookups.sensor_states,
        lookups.place_series,
        lookups.list_statistics,
        lookups.day_clusters,
        lookups.clustered_days,
        lookups.cluster_calendar,
        lookups.center_curve,
        lookups.day_curve,
        lookups.day_against_center,
        lookups.list_table,
    ),
    "query": queries.list_queries(),
}

# --help text for the command groups and common parameters.
_GROUP_HELP = {
    "batch": "run a job that writes an archive, a topic or tables",
    "stream": "start or resume a streaming job",
    "lookup": "read from a store",
    "query": "run a named query on a folder of input tables",
    "archive": "folder of JSON lines below yyyy/MM",
    "archive_every": "seconds between writes to the archive",
    "batch_size": "the most files, or Kafka messages, in one batch",
    "centers": "table of cluster centres",
    "data_dir": "folder of input tables, each stored as NAME.parquet",
    "delivery": "a name for this input, so that repeating it adds nothing",
    "every": "seconds between batches",
    "fraction": "read only this share of the lines, drawn with replacement",
    "k": "number of clusters",
    "legacy": "reproduce old results, faults included",
    "minutes": "length of a bucket",
    "page_points": "points on one page of a map layer",
    "pages": "Parquet table of fetched pages",
    "progress": "folder for this job's checkpoint and state",
    "readings": "Parquet files of readings",
    "rules": "folder with sensor_types and extraction_rules, in place of the standard rules",
    "since": "first day to process",
    "stats": "table of the statistics by which outliers are told",
    "store": "folder of the result tables",
    "table": "one of " + ", ".join(LAYOUTS),
    "topic": "a folder, or kafka://host:port/name",
    "units": "table of each measure's unit and plausible range",
    "until": "last day to process",
}
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_MAX_DISPLAY_ROWS = 100


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments and run the command. The master and other Spark settings come from ``spark-submit``."""
    options = vars((parser or build_parser()).parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    output_format = options.pop("format", None)
    result = command(build_session(f"streetgauge {command.__name__}"), **options)
    if isinstance(result, StreamingQuery | Streams):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.save(output, format=output_format, header=True)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=80)
    elif result:
        print(*result, sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Required parameters become positional arguments; those with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="streetgauge", description="City sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for group, commands in COMMAND_GROUPS.items():
        add_subcommands(subparsers.add_parser(group, help=_GROUP_HELP[group]), commands)
    return parser


def add_subcommands(
    parser: argparse.ArgumentParser, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Add one subcommand per function. Each function must take a SparkSession as its first argument."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for command in commands:
        docstring = inspect.getdoc(command)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                command.__name__, help=summary, description=docstring
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        flag = "--" + name.replace("_", "-")
        help_text = _GROUP_HELP.get(name, "")
        converter = _PARSERS.get(arg_type, arg_type)
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=converter, help=help_text)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag,
                type=converter,
                nargs=nargs,
                default=parameter.default,
                help=help_text,
            )
    if signature.return_annotation in (StreamingQuery, Streams):
        parser.add_argument(
            "--drain",
            dest="every",
            action="store_const",
            const=None,
            help="work off what has arrived, then stop",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help=f"a new folder for all rows; otherwise {_MAX_DISPLAY_ROWS} are shown",
        )
        parser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "csv")
        )
    parser.set_defaults(command=command)
