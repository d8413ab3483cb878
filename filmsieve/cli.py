"""Command-line interface with one command per job. Set master and resources via ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from filmsieve.jobs import (
    catalog,
    diff,
    ingest,
    publish,
    repack,
    views,
    word_count,
    year_average,
)
from filmsieve.jobs.upsert import FilmTable
from filmsieve.plans.registry import QUERIES
from filmsieve.schema import UPDATE_SCHEMA
from filmsieve.session import build_session
from filmsieve.sources import csv_files, file_audit, packed, tables, text_files
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.streaming.aggregates import HourlyQuality, LatestFilms, WordCounts
from filmsieve.streaming.genre_activity import GenreActivity
from filmsieve.streaming.intake import CleanUpdates, IngestedRecords
from filmsieve.streaming.level_changes import LevelChanges
from filmsieve.streaming.year_average import YearAverage

STREAMING_TABLES = {
    "csv-ingest": IngestedRecords,
    "clean-updates": CleanUpdates,
    "latest-films": LatestFilms,
    "year-average": YearAverage,
    "hourly-quality": HourlyQuality,
    "genre-activity": GenreActivity,
    "level-changes": LevelChanges,
    "word-counts": WordCounts,
}

_HELP = {
    "source": "input files: a file, folder or glob on any Hadoop file system",
    "previous": "the CSV files of the export to compare with",
    "output": "folder for the stored results",
    "catalog": "output folder of an earlier clean or analyze run",
    "statement": "Spark SQL over movies, valid_movies, high_rate_movies and valid_movies_with_dir",
    "data_dir": "folder that holds the crawl's Parquet tables",
    "table": "one of: %(choices)s",
    "name": "one of the queries that the command 'list' shows",
}
_CHOICES = {"table": STREAMING_TABLES, "name": QUERIES}

Results = Mapping[str, DataFrame]
Command = Callable[[SparkSession, Namespace], Results]


def _clean(spark: SparkSession, args: Namespace) -> Results:
    """Clean catalogue CSV files into a film table and report on the cleaning."""
    return catalog.clean_catalog(spark, args.source, args.output).profile


def _analyze(spark: SparkSession, args: Namespace) -> Results:
    """Clean catalogue CSV files and generate all nineteen reports."""
    analysis = catalog.analyze_catalog(spark, args.source, args.output)
    return {**analysis.profile, **analysis.reports, "control_totals": analysis.totals}


def _sql(spark: SparkSession, args: Namespace) -> Results:
    """Run a SQL statement against the views of a cleaned catalogue."""
    return {
        "result": views.run_sql(
            publish.read_movies(spark, args.catalog), args.statement
        )
    }


def _publish(spark: SparkSession, args: Namespace) -> Results:
    """Validate a cleaned catalogue and write it partitioned by decade."""
    published = publish.publish_movies(
        publish.read_movies(spark, args.catalog), args.output
    )
    return {"decades": publish.summarize_by_decade(published).orderBy("decade")}


def _year_average(spark: SparkSession, args: Namespace) -> Results:
    """Compute the average score per year from raw CSV lines, timing the load and the query."""
    return {"averages": year_average.average_by_year(spark, args.source).averages}


def _word_count(spark: SparkSession, args: Namespace) -> Results:
    """List the ten most frequent words in text files."""
    return {"top_words": word_count.most_frequent_words(spark, args.source)}


def _audit(spark: SparkSession, args: Namespace) -> Results:
    """Report the size, record count and structural errors of each CSV file."""
    return {"files": file_audit.audit_folder(spark, args.source).orderBy("file_name")}


def _load_strict(spark: SparkSession, args: Namespace) -> Results:
    """Load the CSV records that match the header and quarantine the rest."""
    return {
        "corrupt_records": ingest.load_strictly(
            spark, args.source, args.output
        ).set_aside
    }


def _load_archive(spark: SparkSession, args: Namespace) -> Results:
    """Load CSV exports with differing headers into one table and list the rejected files."""
    result = ingest.load_archive(packed.pack_files(spark, args.source), args.output)
    VersionedTableStore(spark, args.output).publish("records", result.records)
    return {"refused_files": result.set_aside}


def _diff(spark: SparkSession, args: Namespace) -> Results:
    """Write and count the films that a new export adds, removes or changes."""
    changes, _ = diff.diff_exports(spark, args.previous, args.source, args.output)
    return {"changes": diff.rating_changes(changes)}


def _repack(spark: SparkSession, args: Namespace) -> Results:
    """Rewrite CSV files as files of similar size with one record per line."""
    result = repack.repack_csv(
        spark, args.source, args.output, file_bytes=args.file_bytes
    )
    return {result.folder: result.records}


def _merge(spark: SparkSession, args: Namespace) -> Results:
    """Upsert Parquet records from later crawls into a stored film table."""
    table = FilmTable(spark, args.output)
    if args.start_from:
        table.start_from(spark.read.parquet(args.start_from))
    table.merge_by_week(spark.read.schema(UPDATE_SCHEMA).parquet(args.source))
    return {"films": table.read()}


def _stream(spark: SparkSession, args: Namespace) -> Results:
    """Update a streaming table from the files that land in a folder."""
    table_cls = STREAMING_TABLES[args.table]
    if table_cls is IngestedRecords:
        stream = csv_files.stream_csv(spark, args.source, args.files_per_batch)
    elif table_cls is WordCounts:
        stream = text_files.stream_lines(spark, args.source, args.files_per_batch)
    else:
        stream = tables.stream_table(
            spark, args.source, "movie_updates", args.files_per_batch
        )
    static_dfs = (
        [publish.read_movies(spark, args.catalog)] if table_cls is GenreActivity else []
    )
    table = table_cls(spark, args.output, *static_dfs)
    table.start(stream, args.every).awaitTermination()
    return {args.table: table.read()}


def _query(spark: SparkSession, args: Namespace) -> Results:
    """Run a predefined query against a folder of Parquet tables."""
    query = QUERIES[args.name]
    if args.output and "output" in signature(query).parameters:
        query = partial(query, output=f"{args.output}/tables/{args.name}")
    result = query(spark, args.data_dir)
    if args.output:
        result = VersionedTableStore(spark, args.output).publish(args.name, result)
    return {args.name: result}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filmsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Command, *positional: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg in positional:
            choices = _CHOICES.get(arg)
            subparser.add_argument(arg, choices=choices, metavar=arg, help=_HELP[arg])
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to print of each result"
        )
        subparser.add_argument(
            "--log-level", default="WARN", help="how much Spark itself logs"
        )
        return subparser

    add_command("clean", _clean, "source", "output")
    add_command("analyze", _analyze, "source", "output")
    add_command("sql", _sql, "catalog", "statement")
    add_command("publish", _publish, "catalog", "output")
    add_command("year-average", _year_average, "source")
    add_command("word-count", _word_count, "source")
    add_command("audit", _audit, "source")
    add_command("load-strict", _load_strict, "source", "output")
    add_command("load-archive", _load_archive, "source", "output")
    add_command("diff", _diff, "previous", "source", "output")
    repack_parser = add_command("repack", _repack, "source", "output")
    repack_parser.add_argument(
        "--file-bytes", type=int, default=repack.TARGET_FILE_BYTES
    )
    merge_parser = add_command("merge", _merge, "source", "output")
    merge_parser.add_argument(
        "--start-from", help="raw Parquet records to start a new table from"
    )
    stream_parser = add_command("stream", _stream, "table", "source", "output")
    stream_parser.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=tables.FILES_PER_BATCH
    )
    stream_parser.add_argument(
        "--catalog", help=f"for genre-activity: {_HELP['catalog']}"
    )
    query_parser = add_command("query", _query, "name", "data_dir")
    query_parser.add_argument("--output", help=_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of each of its results."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    if (
        args.command == "stream"
        and STREAMING_TABLES[args.table] is GenreActivity
        and not args.catalog
    ):
        parser.error("genre-activity needs --catalog")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("filmsieve").setLevel(logging.INFO)
    spark = build_session(f"filmsieve {args.command}")
    spark.sparkContext.setLogLevel(args.log_level)
    for title, result in args.run(spark, args).items():
        print(title)
        result.show(args.rows, truncate=60)
