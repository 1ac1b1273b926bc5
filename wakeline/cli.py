"""The command line: ``python -m wakeline <command> --help`` describes each job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.canvas import engagement, pictures, popularity, user_models
from wakeline.canvas import ingest as canvas_ingest
from wakeline.catalog import get_all_reports
from wakeline.flights import delay_models, loading, monthly_csv
from wakeline.flights import ingest as flight_ingest
from wakeline.flights.downloads import Downloads, catalog_downloads
from wakeline.flights.legs import completed_legs
from wakeline.functions.times import TIME_FORMATS
from wakeline.operators.ranges import BOUNDARY_RULES
from wakeline.plans.bot_screening import screen_for_bots
from wakeline.plans.flight_study import run_study_from_files
from wakeline.plans.opening_study import run_opening_study
from wakeline.session import build_session
from wakeline.sources.adhoc_sql import sql_over_files
from wakeline.sources.filesystem import Storage
from wakeline.sources.schemas import FLIGHTS_RAW, PLACEMENTS
from wakeline.sources.sinks import write_csv, write_parquet
from wakeline.sources.tables import read_table
from wakeline.streaming.canvas import LiveCanvas, LiveMostPlaced
from wakeline.streaming.flights import LiveDelayRates, LivePropagation
from wakeline.streaming.ingest import PlacementIngest, read_export_stream
from wakeline.streaming.live import watch
from wakeline.streaming.users import LiveNewcomers, LiveSessions, LiveSuspects

# Each live result, and the schema of the Parquet files that it follows; the ingest follows CSV files.
STREAMING_JOBS = {
    "ingest": (PlacementIngest, None),
    "canvas": (LiveCanvas, PLACEMENTS),
    "most-placed": (LiveMostPlaced, PLACEMENTS),
    "newcomers": (LiveNewcomers, PLACEMENTS),
    "sessions": (LiveSessions, PLACEMENTS),
    "suspects": (LiveSuspects, PLACEMENTS),
    "delay-rates": (LiveDelayRates, FLIGHTS_RAW),
    "propagation": (LivePropagation, FLIGHTS_RAW),
}
SCORERS = {
    "bots": user_models.score_accounts,
    "departures": delay_models.score_late_departures,
    "arrivals": delay_models.score_arrival_delays,
}
_POSITIONAL_ARG_HELP = {
    "source": "a file, folder or quoted glob pattern",
    "table": "a Parquet table written by an ingest",
    "tables": "the folder that holds the input tables as <name>.parquet",
    "output": "the folder to write",
    "start": "'YYYY-MM-DD HH', UTC",
    "end": "'YYYY-MM-DD HH', UTC",
    "statement": "Spark SQL; the bounds are :start and :end",
    "model": "the folder of the model",
}


def most_placed(spark: SparkSession, args: Namespace) -> DataFrame:
    """The most placed colour and location in a time range, straight from CSV files."""
    return popularity.most_placed_in_files(
        spark, args.source, args.start, args.end, args.closed
    )


def ingest_placements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the raw placement export into a typed Parquet table."""
    if args.no_cells:
        return canvas_ingest.ingest_placements(
            spark, args.source, args.output, strict=args.strict
        )
    return canvas_ingest.ingest_placements_xy(
        spark, args.source, args.output, strict=args.strict
    )


def ingest_mixed_times(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a placement export whose times come in several formats."""
    return canvas_ingest.ingest_mixed_time_formats(
        spark, args.source, args.output, dict(args.format) or TIME_FORMATS
    )


def opening_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the raw placement export and draw what was painted right after each opening."""
    return run_opening_study(spark, args.source, args.output, minutes=args.minutes)


def engagement_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Top colours, session length, activity percentiles and newcomers in a time range."""
    return engagement.engagement_report_of_table(
        spark, args.table, args.start, args.end, args.palette
    )


def screen_bots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the raw placement export and list the suspected bots."""
    return screen_for_bots(spark, args.source, args.output)


def draw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the raster of first pixels, or of the cells painted right after each opening."""
    Storage(spark).refuse_overlap(args.table, args.output)
    placements = spark.read.parquet(args.table)
    if args.picture == "first":
        return pictures.draw_first_pixels(placements, args.output)
    return pictures.draw_early_activity(placements, args.output, minutes=args.minutes)


def catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tell from their contents which month each CSV file covers, and which files are current."""
    return catalog_downloads(Downloads.from_folder(spark, args.source))


def concat(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge monthly CSV files under one header, and list those whose header differs."""
    return monthly_csv.concat_files(spark, args.source, args.output).rejected


def ingest_flights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn flight CSV files into a typed Parquet table of completed legs."""
    return flight_ingest.ingest_flights(spark, args.source, args.output)


def load_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the monthly files that are new, replacing a month that came again."""
    table = loading.MonthlyLegs(spark, args.output)
    table.load(Downloads.from_folder(spark, args.source))
    return table.summary()


def merge_legs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the monthly files that are new into a table with the current version of every leg."""
    table = loading.CurrentLegs(spark, args.output)
    table.load(Downloads.from_folder(spark, args.source))
    return table.legs()


def flight_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the whole delay study on a folder of monthly CSV files."""
    return run_study_from_files(spark, args.source, args.output)


def export_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a year of legs with airport names as CSV."""
    Storage(spark).refuse_overlap(args.tables, args.output)
    raw = read_table(spark, args.tables, "flights_raw")
    airports = read_table(spark, args.tables, "airports")
    return flight_ingest.export_year(raw, airports, args.year, args.output)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL directly over CSV and Parquet files."""
    tables = {"csv": dict(args.csv), "parquet": dict(args.parquet)}
    return sql_over_files(
        spark, args.statement, **tables, start=args.start, end=args.end
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made report."""
    return get_all_reports()[args.name](spark, args.tables)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model, and log its quality on held-out rows."""
    Storage(spark).refuse_overlap(args.tables, args.model)
    if args.kind == "bots":
        placements, reviews = (
            read_table(spark, args.tables, name)
            for name in ("placements", "account_reviews")
        )
        return user_models.train_bot_model(placements, reviews, args.model).scored
    trainer = (
        delay_models.train_late_departures
        if args.kind == "departures"
        else delay_models.train_arrival_delays
    )
    return trainer(
        completed_legs(read_table(spark, args.tables, "flights_raw")), args.model
    ).scored


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score an ingested table with a saved model."""
    return SCORERS[args.kind](spark.read.parquet(args.table), args.model)


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a stored result current as files land."""
    Storage(spark).refuse_overlap(args.source, args.output)
    result, schema = STREAMING_JOBS[args.result]
    if result is not LiveDelayRates:
        job = result(spark, args.output)
    elif args.airports:
        job = result(spark, args.output, spark.read.parquet(args.airports))
    else:
        raise ValueError("delay-rates needs --airports")
    if schema:
        stream = watch(spark, schema, args.files_per_batch).parquet(args.source)
    else:
        stream = read_export_stream(spark, args.source, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()
    return job.read()


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per function above, named after it."""
    parser = argparse.ArgumentParser(
        prog="wakeline",
        description="Spark analytics for a pixel canvas and for flights.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, *positionals: str, **first_choice: Sequence[str]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, choices in first_choice.items():
            sub.add_argument(
                name,
                choices=choices,
                metavar=name,
                help=f"one of: {', '.join(choices)}",
            )
        for name in positionals:
            sub.add_argument(name, help=_POSITIONAL_ARG_HELP[name])
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result instead of printing it",
        )
        sub.add_argument("--save-format", choices=("parquet", "csv"), default="parquet")
        return sub

    command(most_placed, "source", "start", "end").add_argument(
        "--closed", choices=BOUNDARY_RULES, default="neither"
    )
    sub = command(ingest_placements, "source", "output")
    sub.add_argument(
        "--no-cells", action="store_true", help="leave out x and y, and keep every row"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable coordinate (--no-cells: time)",
    )
    sub = command(ingest_mixed_times, "source", "output")
    sub.add_argument(
        "--format",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "'DD.MM.YYYY hh:mm:ss'"),
    )
    command(engagement_report, "table", "start", "end").add_argument(
        "--palette", help="Parquet table of colour names"
    )
    command(screen_bots, "source", "output")
    drawing = command(draw, "table", "output", picture=("first", "early"))
    for sub in (drawing, command(opening_study, "source", "output")):
        sub.add_argument("--minutes", type=float, default=pictures.EARLY_MINUTES)

    command(catalog, "source")
    for run in (concat, ingest_flights, load_months, merge_legs, flight_study):
        command(run, "source", "output")
    command(export_year, "tables", "output").add_argument(
        "--year", type=int, required=True
    )

    sub = command(sql, "statement")
    for kind in ("--csv", "--parquet"):
        sub.add_argument(
            kind, nargs=2, action="append", default=[], metavar=("NAME", "PATH")
        )
    for bound in ("start", "end"):
        sub.add_argument(f"--{bound}", help=_POSITIONAL_ARG_HELP[bound])
    command(report, "tables", name=sorted(get_all_reports()))
    command(train, "tables", "model", kind=list(SCORERS))
    command(score, "table", "model", kind=list(SCORERS))

    sub = command(follow, "source", "output", result=list(STREAMING_JOBS))
    sub.add_argument("--airports", help="Parquet table of airports, for delay-rates")
    sub.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; by default, catch up and stop",
    )
    sub.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"wakeline: {error}\n")
    if args.save:
        (write_csv if args.save_format == "csv" else write_parquet)(result, args.save)
    else:
        result.show(args.show, truncate=60)
