"""Command-line interface: ``python -m wavetally <command> ...``."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wavetally.analytics.reports import REPORTS
from wavetally.application import ACTIONS, Application, DatabaseApplication, LoadSummary
from wavetally.plans.registry import get_jobs
from wavetally.session import create_session
from wavetally.sources.catalog_files import PREAMBLE_RECORDS
from wavetally.sources.database import Database
from wavetally.storage.store import ConcurrentChangeError, Store
from wavetally.streaming.intake import watch_catalog_folder
from wavetally.streaming.job import FILES_PER_BATCH

# Exit codes. Python itself uses 1 for an unhandled exception.
EXIT_REFUSED = 2
EXIT_INVALID_RECORDS = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name}: {_get_docstring_summary(job)}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wavetally").setLevel(logging.INFO)
    spark = create_session(arguments.master, dict(arguments.conf))
    try:
        result = arguments.handler(spark, arguments)
    except (ValueError, AnalysisException, ConcurrentChangeError) as error:
        print(f"wavetally: {error}", file=sys.stderr)
        return EXIT_REFUSED
    return (
        EXIT_INVALID_RECORDS
        if isinstance(result, LoadSummary) and result.faulty_records
        else 0
    )


def _run_command(spark: SparkSession, arguments: Namespace) -> object:
    application = Application(Store(spark, arguments.store))
    match arguments.command:
        case "load":
            return application.load(
                *arguments.paths,
                whole_files=not arguments.sound_records,
                preamble=arguments.preamble,
                keep_hour=arguments.keep_hour,
            )
        case "watch":
            job = watch_catalog_folder(
                spark, arguments.folder, arguments.files_per_batch
            )
            return job.start(application.store, arguments.every).awaitTermination()
        case "report":
            return application.report(*arguments.numbers, folder=arguments.output)
        case "export":
            return application.export(arguments.table, arguments.output)
        case "export-catalog":
            return application.export_catalog(arguments.output)
        case "receipts":
            return application.receipts(arguments.output)
        case "publish":
            return application.publish(Database.from_session(spark))
        case "withdraw":
            return application.withdraw(*arguments.file_ids)
        case command:
            return application.run(command.replace("-", "_"))


def _run_database_command(spark: SparkSession, arguments: Namespace) -> object:
    application = DatabaseApplication(Database.from_session(spark))
    if arguments.command == "database-load":
        return application.load(*arguments.paths)
    return application.report(*arguments.numbers, folder=arguments.output)


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    job = get_jobs()[arguments.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data_dir,
        **({"work_dir": arguments.work_dir} if accepts_work_dir else {}),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wavetally", description="Load and analyse tsunami catalogs."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if the configuration names none"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> ArgumentParser:
        summary = _get_docstring_summary(doc_source)
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(handler=handler)
        return command

    def add_store_command(name: str, doc_source: Callable) -> ArgumentParser:
        command = add_command(name, doc_source, _run_command)
        command.add_argument("store", help="folder of the store")
        return command

    def add_database_command(name: str) -> ArgumentParser:
        return add_command(
            f"database-{name}",
            getattr(DatabaseApplication, name),
            _run_database_command,
        )

    actions = {
        name: add_store_command(name, getattr(Application, name)) for name in ACTIONS
    }
    load_parser = actions["load"]
    report_parsers = (actions["report"], add_database_command("report"))
    for command in (load_parser, add_database_command("load")):
        command.add_argument("paths", nargs="+", help="files, folders or globs")
    load_parser.add_argument(
        "--sound-records", action="store_true", help="reject records, not files"
    )
    load_parser.add_argument(
        "--preamble", type=int, default=PREAMBLE_RECORDS, help="records to skip"
    )
    load_parser.add_argument(
        "--keep-hour", action="store_true", help="store the hour instead of null"
    )
    for command in report_parsers:
        command.add_argument(
            "numbers", nargs="*", type=int, choices=REPORTS, help="default: all"
        )
    actions["export"].add_argument("table")
    for command in (
        *report_parsers,
        actions["export"],
        actions["export_catalog"],
        actions["receipts"],
    ):
        command.add_argument("--output", required=True, help="folder for the files")
    actions["withdraw"].add_argument("file_ids", nargs="+")

    watch_parser = add_store_command("watch", watch_catalog_folder)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up once and stop"
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    run_parser = subparsers.add_parser("run", help="Run a ready-made job.")
    run_parser.set_defaults(handler=_run_job)
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="a data folder or, if the job changes no table, a store"
    )
    run_parser.add_argument(
        "--work-dir", help="where the job keeps the tables and files that it writes"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
