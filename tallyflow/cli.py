"""The command line. It exits with 0 on success, 1 if a check or a year failed, and 2 on an error."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyflow.errors import TableNotFound, TallyflowError
from tallyflow.jobs.catalog import REPORTS
from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.loading.withdrawal import roll_back_load
from tallyflow.jobs.loading.yearly import YearlyLoad
from tallyflow.jobs.quality.audit import audit_outputs, repair_outputs
from tallyflow.jobs.quality.checks import (
    Outcome,
    SuiteResult,
    run_detail_suite,
    run_suite,
)
from tallyflow.plans import run_document
from tallyflow.plans.parameters import Spelled
from tallyflow.session import build_session
from tallyflow.sinks.files import FileSink
from tallyflow.sinks.packing import TARGET_FILE_BYTES
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.files import CSV_READERS
from tallyflow.streaming import Feed, corrections, population

STREAMS = {
    "history": population.HistoryIngest,
    "sex-totals": population.SexTotalMonitor,
    "archive": corrections.CorrectionsArchive,
    "latest": corrections.LatestCorrections,
    "daily": corrections.DailyCorrections,
    "changes": corrections.ChangeFeed,
    "late": corrections.LateCorrections,
    "screening": corrections.CorrectionScreening,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    try:
        return (
            args.command(spark or build_session(args.master, dict(args.conf)), args)
            or 0
        )
    except (
        TallyflowError,
        PySparkException,
        Py4JJavaError,
        OSError,
        ValueError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a metadata document, by default the load of one year."""
    values = dict(args.param) | ({"year": args.year} if args.year else {})
    # Documents written for Spark 3 count on a failed cast giving null.
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", args.ansi)
    run_document(
        session,
        args.document,
        {name: Spelled(value) for name, value in values.items()},
        base_dir=args.base_dir,
        table_root=args.table_root,
        run_date=args.run_date,
        run_id=args.run_id,
        stop_after=args.stop_after,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load every yearly population file in order."""
    report = YearlyLoad(spark, args.base_dir, **_csv_read_options(args)).backfill(
        args.years, args.run_date
    )
    report.show(report.count(), truncate=False)
    return 0 if report.where("status = 'failed'").isEmpty() else 1


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one yearly load out of all four outputs again."""
    if not roll_back_load(YearlyLoad(spark, args.base_dir), args.load_date):
        print(f"no run is dated {args.load_date}")


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the four outputs of the yearly load agree with each other."""
    result = audit_outputs(
        YearlyLoad(spark, args.base_dir), f"{args.export_dir}/output_audit"
    ).check
    return _exit_code(SuiteResult([Outcome("outputs", result)]))


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the other three outputs of the yearly load into agreement with its history."""
    for done in repair_outputs(YearlyLoad(spark, args.base_dir)):
        print(
            f"{done.output_name}: {done.rows_added} rows added, {done.rows_removed} removed"
        )


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Diff two CSV files, check one file's sex totals, or both."""
    files = {
        "old_csv": args.csv1,
        "new_csv": args.csv2,
        "key_columns": args.key_cols,
        "csv": args.csv,
    }
    dialect = {"sep": args.sep, "escape": args.escape, **_csv_read_options(args)}
    return _exit_code(
        run_suite(
            spark, args.export_dir, **files, digest_first=args.digest_first, **dialect
        )
    )


def check_detail(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the detailed file adds up by age and to the published figures."""
    return _exit_code(run_detail_suite(spark, args.data_dir, args.export_dir))


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save a table's rows."""
    _save_or_show(Table(spark, args.table).read(), args)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save a table's writes, newest first."""
    table = Table(spark, args.table)
    if not table.exists():
        raise TableNotFound(f"there is no table at {args.table}")
    _save_or_show(table.history().orderBy("version", ascending=False), args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the small files that appends and merges have left in a table."""
    partitions = [dict([chosen]) for chosen in args.partition] or [{}]
    for packed in Table(spark, args.table).compact(args.target_mb << 20, partitions):
        print(
            "{}: {} files of {} bytes are now {} of {}".format(
                packed.partition or "table", *packed[1:]
            )
        )


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a table that no read needs any more, for your storage's own tools to remove."""
    for path in Table(spark, args.table).unused_paths():
        print(path)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report over the raw datasets."""
    job = REPORTS[args.name]
    given = {
        name: value
        for name in ("year", "output_dir")
        if (value := getattr(args, name)) is not None
    }
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        raise TallyflowError(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _save_or_show(job(spark, args.data_dir, **given), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a continuous job over a landing folder."""
    needs = []
    if args.name == "screening":
        if args.data_dir is None:
            raise TallyflowError("screening needs --data-dir for the published figures")
        needs.append(read_dataset(spark, args.data_dir, "muni_population"))
    job = STREAMS[args.name](spark, args.output_dir, *needs)
    if isinstance(job, corrections.OrderedJob):
        job = replace(job, set_aside=args.set_aside)
    job.start(
        Feed(args.landing_dir, args.format, args.max_files, args.interval)
    ).awaitTermination()


def _csv_read_options(args: argparse.Namespace) -> dict[str, str | bool]:
    return {
        "multiline": args.multiline,
        "encoding": args.encoding,
        "reader": args.reader,
    }


def _exit_code(suite: SuiteResult) -> int:
    for outcome in suite.outcomes:
        print(f"{outcome.name}: {outcome.status}")
    if any(outcome.error for outcome in suite.outcomes):
        return 2
    return 0 if suite.passed else 1


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        print(
            f"{FileSink(args.save, 'parquet', 'error').write(rows)} rows saved to {args.save}"
        )
    else:
        rows.show(args.rows, truncate=60)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__)
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--conf",
        **assignments,
        help="a Spark setting, which overrides the recommended one",
    )
    commands = parser.add_subparsers(required=True)

    def command(function: Callable, gives_rows: bool = False) -> Callable:
        name = function.__name__.replace("_", "-")
        purpose = function.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(command=function)
        if gives_rows:
            sub.add_argument(
                "--rows", type=int, default=20, help="how many rows to show"
            )
            sub.add_argument(
                "--save", help="write all rows to this new Parquet folder instead"
            )
        return sub.add_argument

    def reads_csv(add: Callable) -> None:
        add(
            "--multiline",
            action="store_true",
            help="quoted values may hold line breaks",
        )
        add(
            "--encoding",
            default="UTF-8",
            help="of all files, or with detect_encoding of those without a mark",
        )
        add(
            "--reader",
            default="spark",
            choices=["spark", *CSV_READERS],
            help="split: multiline, but in parallel",
        )

    add = command(run)
    add(
        "document",
        nargs="?",
        default=document("yearly_population"),
        help="by default the yearly population load",
    )
    add("--year", help="short for --param year=YEAR")
    add("--run-date", help="the load date, by default today")
    add("--param", **assignments, help="a parameter of the document")
    add(
        "--ansi",
        action="store_true",
        help="stop at a failed cast or an overflow in the document's SQL",
    )
    add("--base-dir", default=".", help="where the document's paths start")
    add(
        "--table-root",
        help="where tables lie, by default data/delta under the base directory",
    )
    add("--run-id", help="keep progress under this name, and resume it if it exists")
    add("--stop-after", metavar="OUTPUT", help="end the run after this output")

    add = command(backfill)
    add("--base-dir", default=".")
    add("--years", type=int, nargs="+", help="by default every year that has a file")
    add("--run-date")
    reads_csv(add)

    add = command(withdraw)
    add(
        "load_date",
        type=date.fromisoformat,
        help="the load date of the run to withdraw",
    )
    add("--base-dir", default=".")

    add = command(audit)
    add("--base-dir", default=".")
    add("--export-dir", default=".", help="where the findings go")

    add = command(repair)
    add("--base-dir", default=".")

    add = command(check)
    add("--csv1", help="the old file of the diff")
    add("--csv2", help="the new file of the diff")
    add("--key-cols", help="the diff's key columns, separated by commas")
    add(
        "--digest-first",
        action="store_true",
        help="shuffle less in a diff with few changes",
    )
    add("--csv", help="the file whose sex totals are checked")
    add("--sep", default=";")
    add(
        "--escape",
        default='"',
        help="what precedes a quote inside a quoted value, by default another quote",
    )
    reads_csv(add)
    add("--export-dir", default=".", help="where the findings go")

    add = command(check_detail)
    add("--data-dir", required=True)
    add("--export-dir", default=".", help="where the findings go")

    add = command(show, gives_rows=True)
    add("table", help="the table's path")

    add = command(history, gives_rows=True)
    add("table", help="the table's path")

    add = command(compact)
    add("table", help="the table's path")
    add(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size that the files should have",
    )
    add("--partition", **assignments, help="a partition to pack; by default all")

    add = command(unused)
    add("table", help="the table's path")

    add = command(report, gives_rows=True)
    add(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    add("--data-dir", required=True, help="the folder with the raw datasets")
    add("--output-dir", help="where the job keeps its tables and exports")
    add("--year", type=int)

    add = command(stream)
    add("name", choices=STREAMS)
    add("--landing-dir", required=True)
    add("--output-dir", required=True)
    add("--format", default=Feed.format)
    add("--max-files", type=int, default=Feed.max_files, help="per micro-batch")
    add(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    add("--data-dir", help="the raw datasets, for screening")
    add(
        "--set-aside",
        action="store_true",
        help="for changes and late: put rows that break the order in a table",
    )
    return parser
