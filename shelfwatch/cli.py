"""Clean, store and analyse lists of publications banned in prisons."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.periodicals import DEFAULT_KEYWORDS
from shelfwatch.functions.styles import DEFAULT_STYLE, ListStyle, StateStyles, Style
from shelfwatch.jobs import cleaning
from shelfwatch.jobs.backlog import Backlog
from shelfwatch.jobs.browse_catalog import build_browse_catalog
from shelfwatch.jobs.corrections import RecordStore
from shelfwatch.jobs.current_lists import CurrentLists
from shelfwatch.jobs.publishing import publish_current_bans, separate_valid_records
from shelfwatch.operators.records import document_order
from shelfwatch.plans.catalog import named_queries
from shelfwatch.schemas import TABLE_SCHEMAS
from shelfwatch.session import build_session
from shelfwatch.sources.folders import publish_table
from shelfwatch.sources.state_csv import write_records_csv
from shelfwatch.sources.tables import read_table, read_tables
from shelfwatch.sources.tabular import ROW_READERS
from shelfwatch.sources.tasks.pdf import plain_pdf_pages
from shelfwatch.streaming.outlines import DocumentInbox, PageInbox
from shelfwatch.streaming.reviews import CurrentRulings, ReviewCleaner
from shelfwatch.streaming.submissions import DailyIntake, FlagAlerts

Arguments = argparse.Namespace

_DIR_ARG_HELP = {
    "data_dir": "folder of the Parquet input tables",
    "raw_dir": "folder with one subfolder of delivered files per state",
    "pages": "Parquet table of doc_id, state, page_no and text",
    "inbox": "folder in which new files appear",
    "output_dir": "folder for the results",
}

# Maps each streaming job name to its class and the static tables it requires.
_STREAMING_JOBS = {
    "documents": (DocumentInbox, ["periodical_keywords"]),
    "pages": (PageInbox, []),
    "reviews": (ReviewCleaner, []),
    "rulings": (CurrentRulings, []),
    "intake": (DailyIntake, []),
    "alerts": (FlagAlerts, ["flagged_titles"]),
}


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.csv(
        path,
        TABLE_SCHEMAS[name],
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def _print_run_summary(run: cleaning.CleaningRun, output_dir: str) -> None:
    if run.report is not None:
        publish_table(run.report, output_dir, "report")
    print(
        f"Wrote {run.n_written} rows to {output_dir}; {run.quarantine.count()} files or rows are in quarantine."
    )


def _list_style(args: Arguments) -> ListStyle:
    return ListStyle(*(getattr(args, name) for name in ListStyle._fields))


def _load_styles(spark: SparkSession, args: Arguments) -> Style:
    if not args.styles:
        return _list_style(args)
    styles_df = spark.read.csv(args.styles, header=True, escape='"', mode="FAILFAST")
    return StateStyles.from_table(styles_df, default=_list_style(args))


def _document_options(spark: SparkSession, args: Arguments) -> dict:
    return {
        "ending": args.format,
        "decoder": args.decoder,
        "style": _load_styles(spark, args),
    }


def _clean_documents(spark: SparkSession, args: Arguments) -> None:
    """Clean bulleted lists delivered as text files or PDFs."""
    keywords = (
        _read_csv_table(spark, args.keywords, "periodical_keywords")
        if args.keywords
        else DEFAULT_KEYWORDS
    )
    options = {
        "keywords": keywords,
        "single_file": args.single_file,
        **_document_options(spark, args),
    }
    _print_run_summary(
        cleaning.clean_documents(spark, args.raw_dir, args.output_dir, **options),
        args.output_dir,
    )


def _clean_tables(spark: SparkSession, args: Arguments) -> None:
    """Clean lists delivered as CSV files, XML files or workbooks."""
    mappings = _read_csv_table(spark, args.mappings, "column_mappings")
    run = cleaning.clean_table_files(
        spark, args.raw_dir, args.output_dir, args.format, mappings, args.single_file
    )
    _print_run_summary(run, args.output_dir)


def _clean_printed_tables(spark: SparkSession, args: Arguments) -> None:
    """Clean lists that were printed as tables, from the text of their pages."""
    header_mappings = {
        header: target
        for header, _, target in (pair.rpartition("=") for pair in args.header)
    }
    run = cleaning.clean_table_pages(
        spark.read.parquet(args.pages),
        args.output_dir,
        header_mappings,
        args.single_file,
    )
    _print_run_summary(run, args.output_dir)


def _clean_all(spark: SparkSession, args: Arguments) -> None:
    """Clean every table and file into one combined table and the state CSVs."""
    decoder = args.decoder or (plain_pdf_pages if args.pdf else None)
    dirs = args.data_dir, args.raw_dir, args.output_dir
    run = cleaning.clean_all_sources(
        spark, *dirs, decoder, args.single_file, _load_styles(spark, args)
    )
    _print_run_summary(run, args.output_dir)


def _process_backlog(spark: SparkSession, args: Arguments) -> None:
    """Clean the monthly batches of list_pages that earlier runs have not finished."""
    inputs = read_tables(
        spark, args.data_dir, "list_pages", "deliveries", "periodical_keywords"
    )
    finished = Backlog(spark, args.output_dir, _load_styles(spark, args)).run(
        *inputs, args.batches_per_step, args.max_steps
    )
    print(f"Finished {len(finished)} batches.")


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Validate the submitted records and write the valid ones as state CSVs."""
    valid, invalid = separate_valid_records(
        read_table(spark, args.data_dir, "submitted_records"), args.output_dir
    )
    n_written = write_records_csv(
        valid, args.output_dir, document_order(valid), args.single_file
    )
    _print_run_summary(cleaning.CleaningRun(valid, n_written, invalid), args.output_dir)


def _publish_current(spark: SparkSession, args: Arguments) -> None:
    """Write the corrected, valid records of each list's latest edition as state CSVs."""
    tables = read_tables(
        spark, args.data_dir, "submitted_records", "record_corrections", "deliveries"
    )
    _print_run_summary(
        publish_current_bans(*tables, args.output_dir, args.single_file),
        args.output_dir,
    )


def _build_catalog(spark: SparkSession, args: Arguments) -> None:
    """Write linked tables of publications, current bans and flags, for browsing."""
    table_names = (
        "submitted_records",
        "record_corrections",
        "deliveries",
        "flagged_titles",
    )
    catalog = build_browse_catalog(
        *read_tables(spark, args.data_dir, *table_names), args.output_dir
    )
    print(
        f"Wrote {catalog.publications.count()} publications with {catalog.bans.count()} bans to {args.output_dir}."
    )


def _merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge record_corrections into the stored records."""
    store = RecordStore(spark, args.output_dir)
    if args.load:
        store.load(read_table(spark, args.data_dir, "submitted_records"))
    store.merge(read_table(spark, args.data_dir, "record_corrections"))
    print(f"The table holds {store.records().count()} records.")


def _refresh_lists(spark: SparkSession, args: Arguments) -> None:
    """Load list editions into the table of current bans."""
    current_lists = CurrentLists(spark, args.output_dir)
    current_lists.load(
        *read_tables(spark, args.data_dir, "submitted_records", "deliveries")
    )
    print(f"The table holds {current_lists.records().count()} records.")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on an inbox folder."""
    job_class, table_names = _STREAMING_JOBS[args.job]
    if table_names and not args.data_dir:
        raise SystemExit(
            f"The {args.job} job needs --data-dir for {', '.join(table_names)}."
        )
    if args.styles and job_class is not DocumentInbox:
        raise SystemExit(
            "Only the documents job knows the state of each list, which --styles needs."
        )
    options_by_job = {
        DocumentInbox: _document_options(spark, args),
        PageInbox: {"style": _list_style(args)},
    }
    options = options_by_job.get(job_class, {})
    job = job_class(
        spark,
        args.inbox,
        args.output_dir,
        *read_tables(spark, args.data_dir, *table_names),
        **options,
    )
    job.run(args.every)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query; show its first rows, or write all of them as Parquet."""
    result = named_queries()[args.name].run(spark, args.data_dir)
    if args.output_dir:
        publish_table(result, args.output_dir, args.name)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[SparkSession, Arguments], None], *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(run=run)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=_DIR_ARG_HELP[dir_arg])
        return subparser

    documents_cmd = add_command(
        "clean-documents", _clean_documents, "raw_dir", "output_dir"
    )
    documents_cmd.add_argument(
        "--keywords",
        help="CSV file with a keyword column, in place of the built-in list",
    )
    tables_cmd = add_command("clean-tables", _clean_tables, "raw_dir", "output_dir")
    tables_cmd.add_argument("--format", choices=ROW_READERS, default="csv")
    tables_cmd.add_argument(
        "--mappings",
        required=True,
        help="CSV file of state, source_column, target_column",
    )
    printed_cmd = add_command(
        "clean-printed-tables", _clean_printed_tables, "pages", "output_dir"
    )
    help_text = "what a header means: row_no, decision or one of the five columns; repeat it for each header"
    printed_cmd.add_argument(
        "--header",
        action="append",
        required=True,
        metavar="HEADER=COLUMN",
        help=help_text,
    )
    clean_all_cmd = add_command(
        "clean-all", _clean_all, "data_dir", "raw_dir", "output_dir"
    )
    clean_all_cmd.add_argument(
        "--pdf", action="store_true", help="clean PDFs too, with the built-in decoder"
    )
    publish_cmd = add_command("publish", _publish, "data_dir", "output_dir")
    publish_current_cmd = add_command(
        "publish-current", _publish_current, "data_dir", "output_dir"
    )
    for csv_cmd in (
        documents_cmd,
        tables_cmd,
        printed_cmd,
        clean_all_cmd,
        publish_cmd,
        publish_current_cmd,
    ):
        csv_cmd.add_argument(
            "--single-file",
            action="store_true",
            help="write one cleaned_<state>.csv per state",
        )

    backlog_cmd = add_command("backlog", _process_backlog, "data_dir", "output_dir")
    backlog_cmd.add_argument(
        "--batches-per-step", type=int, default=1, help="months to clean in one pass"
    )
    backlog_cmd.add_argument(
        "--max-steps", type=int, help="stop after this many passes"
    )
    corrections_cmd = add_command(
        "merge-corrections", _merge_corrections, "data_dir", "output_dir"
    )
    corrections_cmd.add_argument(
        "--load", action="store_true", help="store submitted_records first"
    )
    add_command("catalog", _build_catalog, "data_dir", "output_dir")
    add_command("refresh-lists", _refresh_lists, "data_dir", "output_dir")

    watch_cmd = add_command("watch", _watch, "inbox", "output_dir")
    watch_cmd.add_argument("--job", choices=_STREAMING_JOBS, required=True)
    watch_cmd.add_argument("--data-dir", help=_DIR_ARG_HELP["data_dir"])
    watch_cmd.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes"; else catch up and stop',
    )

    for format_cmd in (documents_cmd, watch_cmd):
        format_cmd.add_argument("--format", choices=["txt", "pdf"], default="txt")
    for style_cmd in (documents_cmd, clean_all_cmd, backlog_cmd, watch_cmd):
        style_cmd.add_argument(
            "--styles",
            help="CSV file with the markers and headings of each state that differs",
        )
        for name, pattern in DEFAULT_STYLE._asdict().items():
            style_cmd.add_argument(
                f"--{name.replace('_', '-')}",
                default=pattern,
                help="default: %(default)s",
            )
    for pdf_cmd in (documents_cmd, clean_all_cmd, watch_cmd):
        help_text = "module:function that turns a file's bytes into page texts; executors must be able to import it"
        pdf_cmd.add_argument("--decoder", type=pkgutil.resolve_name, help=help_text)

    queries = named_queries()
    query_cmd = add_command("query", _run_query, "data_dir")
    query_cmd.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_cmd.add_argument("--output-dir", help=_DIR_ARG_HELP["output_dir"])
    query_cmd.epilog = "\n".join(
        f"{name:30}{query.summary}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    args.run(build_session(), args)
