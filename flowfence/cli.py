"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowfence.jobs import alerts, detection, exchange, points, reports, upkeep
from flowfence.learning import incidents, next_count, shapes, surprise
from flowfence.queries.by_name import all_queries, run_query
from flowfence.series import IdRange
from flowfence.sources.commits import published_folder, superseded_folders
from flowfence.streaming import aggregates, landing, sessions
from flowfence.streaming import detection as live

JOBS = (
    detection.run_detection,
    detection.run_next_batch,
    detection.store_catalog,
    alerts.report_anomalies,
    alerts.report_outliers,
    alerts.report_jumps,
    alerts.store_outlier_frequencies,
    exchange.load_dump,
    exchange.load_database,
    exchange.dump_to_findings,
    exchange.export_findings,
    exchange.export_ledger,
    exchange.import_findings,
    exchange.import_ledger,
    exchange.export_in_time_order,
    points.migrate_to_points,
    points.database_to_points,
    points.verify_migration,
    points.read_measurements,
    points.upsert_points,
    points.mark_signed_outliers,
    points.migrate_and_detect,
    points.downsample_points,
    reports.findings_report,
    reports.list_ledger_rows,
    reports.ledger_report,
    reports.duration_report,
    reports.pending_report,
    reports.time_both_paths,
    upkeep.start_table,
    upkeep.merge_delivery,
    upkeep.redetect_changed,
    upkeep.clear_detector_results,
    upkeep.compact_findings,
    upkeep.compact_table,
    published_folder,
    superseded_folders,
    landing.land_feed,
    landing.split_into_files,
    landing.ingest_readings,
    live.track_jumps,
    live.freeze_profiles,
    live.score_feed,
    live.track_fences,
    sessions.track_sessions,
    aggregates.track_latest_readings,
    aggregates.track_window_volumes,
    next_count.learn_next_count,
    incidents.learn_incident_scores,
    shapes.learn_daily_shapes,
    surprise.learn_surprise,
    run_query,
)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _pairs(text: str) -> tuple[tuple[str, ...], ...]:
    return tuple(tuple(pair.split("=", 1)) for pair in text.split(","))


# (parser, metavar) for each annotation that cannot be used directly as an argparse type.
_PARSERS = {
    timedelta: (_seconds, "SECONDS"),
    timedelta | None: (_seconds, "SECONDS"),
    int | None: (lambda text: None if text == "none" else int(text), "N|none"),
    str | None: (str, None),
    tuple[str, ...]: (lambda text: tuple(text.split(",")), "A,B"),
    tuple[tuple[str, str], ...]: (_pairs, "A=X,B=Y"),
    Mapping[str, str] | None: (lambda text: dict(_pairs(text)), "A=X,B=Y"),
}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed by the CLI, which passes a single id as an ``IdRange``."""
    return [
        p.replace(annotation=IdRange) if p.annotation == int | IdRange else p
        for p in inspect.signature(target).parameters.values()
        if p.name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add CLI arguments: required ones are positional; dataclasses get one option per field."""
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        flag = "--" + parameter.name.replace("_", "-")
        parse, metavar = _PARSERS.get(param_type, (param_type, None))
        if is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=parse)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=parse,
                metavar=metavar,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    return {
        p.name: (
            p.annotation(**_build_kwargs(p.annotation, args))
            if is_dataclass(p.annotation)
            else getattr(args, p.name)
        )
        for p in _get_cli_parameters(target)
    }


def _format_query_list() -> str:
    entries = [
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in all_queries().items()
    ]
    return "\n".join(["analyses:", *entries])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "flowfence", description="Find sudden changes in traffic counts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result, or the first rows if it is a DataFrame."""
    args = build_parser().parse_args(argv)
    kwargs = _build_kwargs(args.job, args)
    spark = SparkSession.builder.appName(f"flowfence {args.job.__name__}").getOrCreate()
    result = args.job(spark, **kwargs)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
