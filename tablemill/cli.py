"""The command line. Each command runs one job and shows the first rows of its result."""

import importlib
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.conversion import MISSING_TOKENS
from tablemill.ml.classifiers import ALGORITHMS, RandomForest
from tablemill.ml.experiments import run_experiment
from tablemill.ml.scoring import score_with_saved_model
from tablemill.ml.tracking import Run, RunLog
from tablemill.ml.training import train_multiclass
from tablemill.operators.statement_book import StatementBook
from tablemill.plans import etl
from tablemill.plans.documents import file_line_range
from tablemill.session import build_session
from tablemill.sources.csv import CsvFiles, load_csv_by_position, read_csv, write_csv
from tablemill.sources.stored_table import StoredTable
from tablemill.streaming.batches import Pace
from tablemill.streaming.ledger import (
    read_current_balances,
    register_accounts,
    resume_balance_stream,
)
from tablemill.streaming.order_files import (
    start_product_totals_stream,
    ingest_order_files,
    read_ingested_lines,
)
from tablemill.streaming.users import read_current_users, start_user_request_stream


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablemill").setLevel(logging.INFO)
    args.command(spark or build_session(), args).show(args.rows, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report or job of tablemill.plans on a folder of Parquet tables."""
    result = args.job(spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the columns, inferred types and counts of CSV files."""
    return etl.describe_csv(spark, {path: _files(args, path) for path in args.inputs})


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files with any line ends and headers as Parquet, and show the broken records that were set aside."""
    return load_csv_by_position(spark, args.folder, args.columns, args.output).set_aside


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove repeats from CSV files, fill gaps, rename and select columns, and save as CSV."""
    return etl.transform_csv(
        spark, _files(args), args.output, dict(args.fill), args.steps, args.schema
    )


def _aggregate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove repeats from CSV files, fill gaps, and save a column's mean and sum per group as CSV."""
    return etl.aggregate_csv(
        spark,
        _files(args),
        args.output,
        dict(args.fill),
        args.group,
        args.value,
        args.schema,
    )


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a range of lines of each text file in a folder."""
    return file_line_range(spark, args.folder, args.start, args.end).orderBy(
        "file_path", "line_no"
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new order files into a table and quarantine their broken lines."""
    ingest_order_files(
        spark, args.inbox, args.table, args.quarantine, Pace(interval=args.every)
    ).awaitTermination()
    return (
        read_ingested_lines(spark, args.table, args.quarantine)
        .groupBy("status")
        .count()
    )


def _totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new order files to the stored totals per product."""
    start_product_totals_stream(
        spark, args.inbox, args.table, Pace(interval=args.every)
    ).awaitTermination()
    return StoredTable(spark, args.table).read()


def _balances(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply new files of deposits and withdrawals to the stored balances."""
    if not args.same_accounts:
        register_accounts(spark.read.parquet(args.accounts), args.table)
    resume_balance_stream(
        spark, args.inbox, args.table, Pace(interval=args.every)
    ).awaitTermination()
    return read_current_balances(spark, args.table)


def _close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make the monthly closings that a log of transactions calls for, and count the statements of each."""
    book = StatementBook(spark, args.book)
    book.close_as_received(
        spark.read.parquet(args.accounts), spark.read.parquet(args.log), args.through
    )
    counts = F.count("*").alias("statements"), F.count_if("restated").alias("restated")
    return book.issued().groupBy("stated_on").agg(*counts).orderBy(F.desc("stated_on"))


def _users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new files of requests into the stored user table."""
    registered = spark.read.parquet(args.registered)
    start_user_request_stream(
        registered, args.inbox, args.table, Pace(interval=args.every)
    ).awaitTermination()
    return read_current_users(registered, args.table)


def _experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate, record and save a yes/no classifier on CSV files."""
    trained = run_experiment(
        spark,
        args.algorithm,
        args.features,
        _files(args),
        target_column=args.target,
        positive=args.positive,
        id_column=args.id,
        date_columns=args.dates,
        learn_from_test=not args.train_only,
        run_log=RunLog(spark, args.log),
        experiment=args.name,
        schema=args.schema,
        **dict(args.option),
    )
    return _get_run_metrics(trained.run)


def _multiclass(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, record and save a multi-class model on CSV files."""
    classifier = RandomForest(args.trees) if args.trees else None
    settings = {
        "run_log": RunLog(spark, args.log),
        "experiment": args.name,
        "schema": args.schema,
    }
    return _get_run_metrics(
        train_multiclass(
            spark, _files(args), args.features, args.target, classifier, **settings
        ).run
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score CSV files with a saved yes/no model and save the result as CSV."""
    return write_csv(
        score_with_saved_model(args.model, read_csv(spark, _files(args), args.schema)),
        args.output,
    )


def _files(args: Namespace, path: str | None = None) -> CsvFiles:
    tokens = MISSING_TOKENS if args.missing == [] else args.missing or ()
    return CsvFiles(path or args.input, args.line_breaks, missing_tokens=tokens)


def _get_run_metrics(run: Run) -> DataFrame:
    return (
        run.log.metrics()
        .filter(F.col("run_id") == run.run_id)
        .select("run_id", "metric", "metric_value")
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablemill",
        description="Load, clean, join, change and model large tables.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], DataFrame], *paths: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        for path in paths:
            options.add_argument(path)
        if "input" in paths:
            options.add_argument(
                "--schema", help="the input's columns as DDL; inferred if left out"
            )
        if "input" in paths or command is _describe:
            breaks = "whether values may hold line breaks; without any, large files are read in parallel"
            options.add_argument(
                "--line-breaks", action=BooleanOptionalAction, default=True, help=breaks
            )
            options.add_argument(
                "--missing",
                nargs="*",
                help="texts that mean null; NA and its like if none is given",
            )
        return options

    run = add(_run)
    run.add_argument("job", type=_job, help="such as sales.city_category_spend")
    run.add_argument("data_dir")
    run.add_argument("--output", help="a new folder for the whole result as Parquet")

    add(_describe).add_argument("inputs", nargs="+")

    columns = add(_load, "folder", "output").add_mutually_exclusive_group(required=True)
    columns.add_argument(
        "--schema", dest="columns", help="the columns as DDL, by position"
    )
    columns.add_argument(
        "--names",
        dest="columns",
        nargs="+",
        help="the columns' names; their types are inferred",
    )

    transform = add(_transform, "input", "output")
    aggregate = add(_aggregate, "input", "output")
    for options in (transform, aggregate):
        options.add_argument(
            "--fill",
            type=_assignment,
            action="append",
            default=[],
            metavar="COLUMN=VALUE",
        )
    steps = {"dest": "steps", "action": "append", "default": []}
    transform.add_argument(
        "--rename",
        type=lambda text: etl.rename(*_assignment(text)),
        metavar="OLD=NEW",
        **steps,
    )
    transform.add_argument(
        "--select",
        type=lambda text: etl.select(*text.split(",")),
        metavar="A,B",
        **steps,
    )
    aggregate.add_argument("--group", required=True)
    aggregate.add_argument("--value", required=True)

    lines = add(_lines, "folder")
    lines.add_argument("--start", type=int, default=0)
    lines.add_argument("--end", type=int)

    close = add(_close, "accounts", "log", "book")
    close.add_argument(
        "--through", type=date.fromisoformat, help="the day of the last closing to make"
    )

    balances = add(_balances, "accounts", "inbox", "table")
    balances.add_argument(
        "--same-accounts", action="store_true", help="do not read the accounts again"
    )
    for options in (
        add(_ingest, "inbox", "table", "quarantine"),
        add(_totals, "inbox", "table"),
        balances,
        add(_users, "registered", "inbox", "table"),
    ):
        options.add_argument(
            "--every",
            help="keep running and look for files this often, as in '1 minute'",
        )

    experiment = add(_experiment, "input", "log")
    multiclass = add(_multiclass, "input", "log")
    for options in (experiment, multiclass):
        options.add_argument("--features", nargs="+", required=True)
        options.add_argument("--target", default="target")
        options.add_argument(
            "--name",
            default="classification",
            help="the experiment that the run belongs to",
        )
    multiclass.add_argument(
        "--trees",
        type=int,
        help="fit a forest of so many trees instead of a logistic model",
    )
    experiment.add_argument(
        "--train-only",
        action="store_true",
        help="learn fills and scales from train rows alone",
    )
    experiment.add_argument("--algorithm", choices=ALGORITHMS, required=True)
    experiment.add_argument(
        "--positive", help="the target value of class 1, if the target is not 0 or 1"
    )
    experiment.add_argument(
        "--id", help="a unique column that makes the split repeatable"
    )
    experiment.add_argument(
        "--dates", nargs="*", help="the features that hold dates as text"
    )
    experiment.add_argument(
        "--option", type=_option, action="append", default=[], metavar="NAME=JSON"
    )

    add(_score, "model", "input", "output")
    return parser


def _job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"tablemill.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"tablemill.plans has no job {name}") from None


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} lacks an equals sign")
    return name, value


def _option(text: str) -> tuple[str, Any]:
    name, value = _assignment(text)
    return name, json.loads(value)
