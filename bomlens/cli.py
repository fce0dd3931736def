"""Find new, rare and critical parts in bills of materials."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens import schemas, settings
from bomlens.errors import InputError
from bomlens.functions.labels import HISTORICAL, INCOMING
from bomlens.jobs.compare import compare_delivery
from bomlens.jobs.ingest import ingest_archives
from bomlens.jobs.inventory import count_tables
from bomlens.jobs.mine import mine_delivery
from bomlens.jobs.quick_rules import quick_rules
from bomlens.operators.clean import clean_lines
from bomlens.session import get_session, get_local_session
from bomlens.sources.archives import read_archive_files
from bomlens.sources.critical import ID_HEADER, critical_ids, load_critical_items
from bomlens.sources.files import read_files
from bomlens.sources.filesystem import list_files, require_disjoint_paths
from bomlens.sources.history import ABSORB_ALL, ABSORB_NOVEL, MERGE_POLICIES, History
from bomlens.sources.sinks import FORMATS, ReportFolder
from bomlens.sources.tables import read_table
from bomlens.streaming.deliveries import DeliveryConsumer, ZipDeliveryConsumer
from bomlens.streaming.inbox import Inbox
from bomlens.streaming.zip_inbox import ZipInbox

EXIT_BAD_INPUT = 2

Tables = dict[str, DataFrame]

_INPUT_OPTIONS = (
    "lines",
    "archives",
    "history_zips",
    "delivery_zips",
    "inbox",
    "zip_inbox",
    "critical",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0, or EXIT_BAD_INPUT after printing the error to stderr."""
    try:
        options = _build_parser().parse_args(argv)
        spark = spark or (get_local_session() if options.local else get_session())
        _check_paths(spark, options)
        output_tables = options.run(spark, options)
    except InputError as error:
        print(f"bomlens: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if not options.quiet:
        count_tables(output_tables).show(len(output_tables), truncate=False)
    return 0


def _compare(spark: SparkSession, options: argparse.Namespace) -> Tables:
    settings.require_fraction("--threshold", options.threshold)
    return _run_delivery_job(
        spark, options, partial(compare_delivery, threshold=options.threshold)
    )


def _mine(spark: SparkSession, options: argparse.Namespace) -> Tables:
    settings.require_fraction("--threshold", options.threshold)
    min_support = (
        min(options.threshold * 3, 1.0)
        if options.min_support is None
        else options.min_support
    )
    rule_thresholds = settings.RuleThresholds(min_support, options.min_confidence)
    mining_settings = settings.MiningSettings(
        options.threshold, options.quantile, options.max_files, rule_thresholds
    )
    return _run_delivery_job(
        spark, options, partial(mine_delivery, settings=mining_settings)
    )


def _run_quick_rules(spark: SparkSession, options: argparse.Namespace) -> Tables:
    rule_thresholds = settings.RuleThresholds(
        options.min_support, options.min_confidence
    )
    reports = _get_report_folder(spark, options)
    return quick_rules(
        _read_archives(spark, options),
        reports,
        options.max_files,
        rule_thresholds,
        options.strict,
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return ingest_archives(
        _read_archives(spark, options), options.output, options.strict
    )._asdict()


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if bool(options.inbox) == bool(options.zip_inbox):
        raise InputError("give either --zip-inbox or --inbox")
    consumer_args = (
        spark,
        options.output,
        _read_critical(spark, options),
        options.threshold,
        options.absorb,
    )
    if options.inbox:
        consumer = DeliveryConsumer(*consumer_args)
        interval = options.every and f"{options.every} seconds"
        consumer.start(
            Inbox(spark, options.inbox, schemas.RAW_LINES_SCHEMA).stream(), interval
        ).awaitTermination()
        return {"reports": consumer.reports.read(), "history": consumer.history.read()}
    consumer = ZipDeliveryConsumer(*consumer_args)
    inbox = ZipInbox(options.zip_inbox, consumer)
    if options.every:
        inbox.follow(options.every)
    else:
        inbox.catch_up()
    return {
        "reports": consumer.reports.read(),
        "history": consumer.history.read(),
        "rejects": consumer.rejects.read(),
    }


def _get_report_folder(
    spark: SparkSession, options: argparse.Namespace
) -> ReportFolder:
    return ReportFolder(spark, options.output, options.format, options.sorted)


def _read_critical(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.critical.lower().endswith(".xlsx"):
        return critical_ids(
            read_table(spark, options.critical, schemas.CRITICAL_LIST_SCHEMA)
        )
    workbook = read_files(spark, list_files(spark, options.critical)).withColumnRenamed(
        "path", "file_path"
    )
    return load_critical_items(workbook, options.critical_header, strict=True)


def _check_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    for name in (*_INPUT_OPTIONS, "output", "history"):
        if provided.get(name) == "":
            raise InputError(f"--{name.replace('_', '-')} must not be empty")
    for name in {"output", "history"} & provided.keys():
        require_disjoint_paths(
            spark,
            provided[name],
            [provided[key] for key in _INPUT_OPTIONS if key in provided],
        )


def _run_delivery_job(
    spark: SparkSession, options: argparse.Namespace, job: Callable[..., Tables]
) -> Tables:
    """Validate and load the inputs, ingesting any archives, then run a job that writes reports and updates history."""
    if options.lines and (
        options.archives or options.history_zips or options.delivery_zips
    ):
        raise InputError("--lines can't be combined with archives")
    history = History(spark, options.history or f"{options.output}/history")
    critical = _read_critical(spark, options)
    tables, uploads = {}, None
    if options.lines:
        lines = clean_lines(read_table(spark, options.lines, schemas.RAW_LINES_SCHEMA))
    else:
        last_batch_seq = history.read().agg(F.max("batch_seq")).first()[0] or 0
        archives = _read_archives(spark, options, last_batch_seq + 1)
        tables = ingest_archives(archives, options.output, options.strict)._asdict()
        lines = tables["lines"]
        uploads = None if options.archives else archives
    tables |= job(
        lines,
        critical,
        _get_report_folder(spark, options),
        history,
        policy=options.absorb,
        uploads=uploads,
    )
    return tables | {"history": history.read()}


def _read_archives(
    spark: SparkSession, options: argparse.Namespace, delivery_batch_seq: int = 1
) -> DataFrame:
    sources = [
        (options.history_zips, 0, HISTORICAL),
        (options.delivery_zips, delivery_batch_seq, INCOMING),
    ]
    provided_sources = [source for source in sources if source[0]]
    if bool(provided_sources) == bool(options.archives):
        raise InputError(
            "give the BOMs either as --archives or as --history-zips and --delivery-zips"
        )
    if options.archives:
        return read_table(spark, options.archives, schemas.ARCHIVES_SCHEMA)
    return reduce(
        DataFrame.unionByName,
        [read_archive_files(spark, *source) for source in provided_sources],
    )


class Parser(argparse.ArgumentParser):
    """Argument parser that raises InputError, so invalid arguments are handled like any other invalid input."""

    def error(self, message: str):
        raise InputError(f"{message} (see {self.prog} --help)")


def _parse_file_limit(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither a positive number nor 'all'"
        )
    return int(text)


def _parse_interval_seconds(text: str) -> int:
    seconds = pd.to_timedelta(text, errors="coerce").total_seconds()
    if not seconds >= 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an interval of at least a second"
        )
    return round(seconds)


def _build_parser() -> argparse.ArgumentParser:
    parser = Parser(prog="bomlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, option_groups: Sequence[Callable], **defaults
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for add_options in (*option_groups, _add_common_options):
            add_options(subparser.add_argument)
        subparser.set_defaults(**defaults)

    delivery_groups = (
        _add_archive_options,
        _add_delivery_options,
        _add_labelling_options,
        _add_report_options,
    )
    add_command(
        "compare",
        "label a delivery's pairs, then absorb it",
        delivery_groups,
        run=_compare,
        absorb=ABSORB_NOVEL,
    )
    add_command(
        "mine",
        "catalog all pairs, mine rules, then absorb the delivery",
        (*delivery_groups, _add_mining_options),
        run=_mine,
    )
    quick_rule_groups = (
        _add_archive_options,
        _add_quick_rule_options,
        _add_report_options,
    )
    add_command(
        "quick-rules",
        "mine rules from the first historical workbooks",
        quick_rule_groups,
        run=_run_quick_rules,
    )
    add_command(
        "ingest",
        "turn zipped workbooks into a table of clean lines",
        [_add_archive_options],
        run=_run_ingest,
    )
    add_command(
        "watch",
        "label and absorb the deliveries in an inbox",
        (_add_inbox_options, _add_labelling_options),
        run=_run_watch,
    )
    return parser


def _add_archive_options(add: Callable) -> None:
    add(
        "--history-zips",
        metavar="PATH",
        help="ZIP file, or folder of them, with the earlier workbooks",
    )
    add(
        "--delivery-zips",
        metavar="PATH",
        help="ZIP file, or folder of them, with the new workbooks",
    )
    add(
        "--archives",
        metavar="TABLE",
        help="Parquet table with the archives of both sides as bytes",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on an unreadable file instead of setting it aside",
    )


def _add_delivery_options(add: Callable) -> None:
    add(
        "--lines",
        metavar="TABLE",
        help="Parquet table of decoded sheet rows, in place of archives",
    )
    add(
        "--history",
        metavar="FOLDER",
        help="the stored history; in the output folder if not given",
    )


def _add_inbox_options(add: Callable) -> None:
    add(
        "--zip-inbox",
        metavar="FOLDER",
        help="receives deliveries as ZIP files, whose names may recur",
    )
    add(
        "--inbox",
        metavar="FOLDER",
        help="receives deliveries as Parquet files of sheet rows",
    )
    add(
        "--every",
        type=_parse_interval_seconds,
        help="keep looking, say every '5 minutes'; else stop when caught up",
    )


def _add_labelling_options(add: Callable) -> None:
    add(
        "--critical",
        metavar="PATH",
        required=True,
        help="critical ids: an .xlsx workbook or a Parquet table",
    )
    add(
        "--critical-header",
        metavar="TEXT",
        default=ID_HEADER,
        help="header of that workbook's id column",
    )
    add(
        "--threshold",
        type=float,
        default=settings.RARITY_THRESHOLD,
        help="support below which a pair is rare",
    )
    add(
        "--absorb",
        choices=MERGE_POLICIES,
        default=ABSORB_ALL,
        help="absorb all lines, or those of unseen pairs",
    )


def _add_mining_options(add: Callable) -> None:
    defaults = settings.MiningSettings()
    add(
        "--quantile",
        type=float,
        default=defaults.quantile,
        help="line-count quantile that values must reach",
    )
    add(
        "--max-files",
        type=_parse_file_limit,
        default=defaults.max_files,
        help="largest files to mine, or 'all'",
    )
    add(
        "--min-support",
        type=float,
        help="least support of a rule; three times the threshold if not given",
    )
    add(
        "--min-confidence",
        type=float,
        default=defaults.rules.min_confidence,
        help="least confidence of a rule",
    )


def _add_quick_rule_options(add: Callable) -> None:
    defaults = settings.HISTORY_RULE_THRESHOLDS
    add(
        "--max-files",
        type=_parse_file_limit,
        default=settings.QUICK_RULE_FILES,
        help="workbooks to read, or 'all'",
    )
    add(
        "--min-support",
        type=float,
        default=defaults.min_support,
        help="least support of a rule",
    )
    add(
        "--min-confidence",
        type=float,
        default=defaults.min_confidence,
        help="least confidence of a rule",
    )


def _add_report_options(add: Callable) -> None:
    add("--format", choices=FORMATS, default=FORMATS[0], help="format of the reports")
    add(
        "--sorted", action="store_true", help="write the reports' rows in reading order"
    )


def _add_common_options(add: Callable) -> None:
    add(
        "--output", metavar="FOLDER", required=True, help="gets one subfolder per table"
    )
    add(
        "--local",
        action="store_true",
        help="run on this machine, with Spark settings that suit it",
    )
    add("--quiet", action="store_true", help="don't list the tables written")
