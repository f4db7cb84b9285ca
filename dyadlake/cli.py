"""The command line: `python -m dyadlake --help`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dyadlake.lake import Lake
from dyadlake.lake.repair import repair_lake, verify_lake
from dyadlake.operators.backtests import CANDIDATE_RULES
from dyadlake.operators.differences import DIFFERENCES
from dyadlake.operators.enrichment import DEFAULT_WINDOW_SIZES, Sizes
from dyadlake.plans.catalog import JOBS
from dyadlake.session import get_session
from dyadlake.sources.inputs import read_tables
from dyadlake.sources.run_folders import read_run_folders
from dyadlake.sources.scratch import releasing_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = get_session(args.master)
    with releasing_tables(spark):
        return args.command(spark, args) or 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dyadlake")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def add(command, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for name in positional:
            sub.add_argument(
                name, metavar=name, choices=JOBS if name == "job" else None
            )
        return sub

    ingest = add(_ingest, "root", "data_dir")
    ingest.add_argument(
        "--source", choices=["rounds", "moves", "run-folders"], default="rounds"
    )

    refresh = add(_refresh, "root")
    refresh.add_argument(
        "--rolling-window", type=int, default=DEFAULT_WINDOW_SIZES.rolling_window
    )
    refresh.add_argument(
        "--bucket-size", type=int, default=DEFAULT_WINDOW_SIZES.bucket_size
    )
    refresh.add_argument("--skip-gold", action="store_true", help="stop after Silver")
    refresh.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )
    refresh.add_argument(
        "--database", help="also name the tables in this database of the catalog"
    )

    repair = add(_repair, "root")
    repair.add_argument("--dry-run", action="store_true", help="only show what differs")

    run = add(_run, "job", "data_dir")
    run.add_argument(
        "--options", type=json.loads, default={}, help="job parameters, as JSON"
    )
    for sub in (run, repair, add(_sql, "root", "text"), add(_report, "root")):
        sub.add_argument(
            "--output", help="new Parquet folder for the result; else show 20 rows"
        )
    add(_expired, "root")
    return parser


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new runs of a data folder to Bronze."""
    bronze = Lake(spark, args.root).bronze
    folder = args.data_dir
    if args.source == "moves":
        delivery = bronze.ingest_moves(
            *read_tables(spark, folder, "run_manifests", "move_log")
        )
    elif args.source == "run-folders":
        archive = read_run_folders(spark, folder)
        delivery = bronze.import_archive(archive)
        for reason, count in archive.files.groupBy("reason").count().dropna().collect():
            print(f"Quarantined {count} files as {reason}.")
    else:
        names = ("run_manifests", "match_rounds", "llm_decisions")
        delivery = bronze.ingest(*read_tables(spark, folder, *names))
    print(
        f"Stored {delivery.n_stored_runs} runs and set {delivery.n_quarantined_runs} aside."
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Enrich the pending runs, update Gold and run the data checks."""
    lake = Lake(spark, args.root)
    sizes = Sizes(args.rolling_window, args.bucket_size)
    if args.database:
        lake.names.register(args.database)
    refresh = lake.refresh(sizes, skip_gold=args.skip_gold)
    print(
        f"Enriched {refresh.n_enriched_runs} runs and ran {len(refresh.checks)} checks."
    )
    for check in refresh.failed_checks:
        print(
            "FAILED {table_name}.{column_name} {check_name}: {n_failures}".format_map(
                check
            )
        )
    return int(args.strict and bool(refresh.failed_checks))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the Silver and Gold rows that do not follow from Bronze, and rebuild their runs."""
    findings = (verify_lake if args.dry_run else repair_lake)(spark, args.root)
    _deliver(findings.where(" + ".join(DIFFERENCES) + " > 0"), args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder or a lake."""
    _deliver(JOBS[args.job](spark, args.data_dir, **args.options), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over a lake's tables."""
    _deliver(Lake(spark, args.root).sql(args.text, CANDIDATE_RULES), args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what a lake holds for each run, and which runs await enrichment."""
    _deliver(Lake(spark, args.root).load_report(), args.output)


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a lake's folders that were replaced, or abandoned a week ago or more."""
    for folder in Lake(spark, args.root).expired_folders():
        print(folder)


def _deliver(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
