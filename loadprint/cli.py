"""Command-line interface: ``python -m loadprint <job> --input <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType

from loadprint.functions.calendar import BUSINESS_HOURS
from loadprint.operators.quality import QualityGate
from loadprint.operators.sax import ALPHABET_SIZE
from loadprint.operators.series import FAMILIES
from loadprint.plans import any_source, cleaning, daily, ingest, series
from loadprint.session import build_session, map_concurrently
from loadprint.sources.layouts import (
    DAILY_DATASETS,
    LAYOUTS,
    SERIES_DATASETS,
    Layout,
    layout_named,
    resolve_layouts,
)
from loadprint.sources.meter_store import METER_STORES
from loadprint.streaming import jobs

STREAMING_JOBS = {
    "ingest": jobs.IngestStream,
    "first-readings": jobs.FirstReadingsStream,
    "quality": jobs.QualityStream,
    "constant-days": jobs.ConstantDayStream,
    "daily": jobs.DailyFeatureStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.run(build_session(f"loadprint {args.job}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loadprint", description="Interpretable features from meter readings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_command(
        name: str, handler, datasets: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="folder to read from")
        subparser.add_argument("--output", required=True, help="folder to write to")
        if datasets:
            subparser.add_argument(
                "--datasets",
                nargs="+",
                type=str.lower,
                choices=LAYOUTS,
                default=datasets,
            )
            subparser.add_argument(
                "--files",
                help="name or pattern of a single dataset's files, if not the usual one",
            )
            _add_source_options(subparser)
        return subparser

    add_command("ingest", _run_ingest, tuple(LAYOUTS))
    _add_quality_gate_options(add_command("clean", _run_clean, SERIES_DATASETS))

    subparser = add_command("daily", _run_daily_features, DAILY_DATASETS)
    subparser.add_argument(
        "--meter-files",
        choices=METER_STORES,
        default="csv",
        help="how finished meters are kept",
    )
    subparser.add_argument(
        "--business-hours",
        nargs=2,
        type=int,
        default=BUSINESS_HOURS,
        metavar=("FIRST", "LAST"),
    )
    subparser.add_argument(
        "--alphabet-size",
        type=int,
        default=ALPHABET_SIZE,
        help="number of symbolic levels",
    )
    subparser.add_argument(
        "--legacy-peak-gap",
        action="store_true",
        help="scale the peak gap by the slot length twice",
    )

    subparser = add_command("series", _run_series_features, SERIES_DATASETS)
    subparser.add_argument(
        "--families", nargs="+", choices=FAMILIES, default=tuple(FAMILIES)
    )
    subparser.add_argument(
        "--no-clean", dest="clean", action="store_false", help="describe the raw series"
    )
    _add_quality_gate_options(subparser)

    _add_source_options(add_command("features", _features), needs_step=True)

    subparser = add_command("merge", _run_merge)
    subparser.add_argument(
        "--pattern",
        help="names of the feature files, if the daily job did not write them",
    )
    subparser.add_argument(
        "--numeric-ids", action="store_true", help="read meter ids as numbers"
    )

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("table", choices=STREAMING_JOBS)
    subparser.add_argument("--dataset", required=True, type=str.lower, choices=LAYOUTS)
    subparser.add_argument(
        "--every", help="keep running with this trigger interval, such as '5 minutes'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    return parser


def _add_source_options(
    parser: argparse.ArgumentParser, needs_step: bool = False
) -> None:
    parser.add_argument(
        "--step-minutes", type=int, required=needs_step, help="slot length"
    )
    parser.add_argument(
        "--period", type=int, help="values in a season of a series; one day by default"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on values that are not numbers"
    )


def _resolve_layouts(args: argparse.Namespace) -> list[Layout]:
    layouts = resolve_layouts(args.datasets)
    if args.files and len(layouts) > 1:
        raise SystemExit("--files needs --datasets with a single name")
    return [
        layout.adapted(args.files, args.step_minutes, args.period) for layout in layouts
    ]


def _add_quality_gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-missing-pct", type=float, default=QualityGate.max_missing_pct
    )
    parser.add_argument("--max-zero-pct", type=float, default=QualityGate.max_zero_pct)
    parser.add_argument("--min-span-days", type=int, default=QualityGate.min_span_days)


def _build_quality_gate(args: argparse.Namespace) -> QualityGate:
    return QualityGate(args.max_missing_pct, args.max_zero_pct, args.min_span_days)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring raw tables into one table of readings."""
    ingest.canonical_readings(
        spark, args.input, args.output, _resolve_layouts(args), args.strict
    )


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report quality and store cleaned readings."""
    map_concurrently(
        spark,
        lambda layout: cleaning.run_cleaning_job(
            spark,
            args.input,
            args.output,
            layout,
            _build_quality_gate(args),
            args.strict,
        ),
        _resolve_layouts(args),
    )


def _run_daily_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store 21 load-shape features per meter and day. A rerun skips finished meters."""
    daily.daily_features_all_datasets(
        spark,
        args.input,
        args.output,
        _resolve_layouts(args),
        meter_files=args.meter_files,
        strict=args.strict,
        business_hours=tuple(args.business_hours),
        alphabet_size=args.alphabet_size,
        legacy_peak_gap=args.legacy_peak_gap,
    )


def _run_series_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store 42 whole-series features per meter."""
    series.series_features_all_datasets(
        spark,
        args.input,
        args.output,
        _resolve_layouts(args),
        clean=args.clean,
        gate=_build_quality_gate(args),
        families=args.families,
        strict=args.strict,
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the daily and whole-series features of any Parquet files with an id, a time and a value."""
    output_paths = (
        f"{args.output}/daily_features",
        f"{args.output}/series_features",
        args.output,
    )
    any_source.run_features_job(
        spark, args.input, args.step_minutes, args.period, *output_paths, args.strict
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge per-meter feature files into one Parquet table."""
    id_type = LongType() if args.numeric_ids else StringType()
    daily.run_merge_job(spark, args.input, args.output, id_type, args.pattern)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in the input folder."""
    layout = layout_named(args.dataset)
    raw_stream = jobs.read_landing_stream(
        spark, args.input, layout, args.files_per_batch
    )
    job = STREAMING_JOBS[args.table](
        spark, f"{args.output}/{layout.name}/{args.table}", layout
    )
    job.start(raw_stream, args.every).awaitTermination()
