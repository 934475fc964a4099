"""Collect, clean and analyse a wine catalogue with Spark."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuverie import rules
from cuverie.operators.extraction import Field, extract
from cuverie.plans import cleaning, collection, imports
from cuverie.plans.profiles import ShopProfile, collect_by_profile
from cuverie.plans.publishing import TableNames, WineDatabase
from cuverie.plans.recleaning import reclean
from cuverie.plans.search import Search, catalogue_search_pages
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.registry import all_jobs
from cuverie.schemas import RAW_BOTTLES_SCHEMA, TABLE_SCHEMAS, VOCABULARY_SCHEMA
from cuverie.session import build_session
from cuverie.sinks.database import append_to_database
from cuverie.sinks.exports import export
from cuverie.sinks.tables import Table
from cuverie.sources.database import read_database_table
from cuverie.sources.tables import read_stream, read_table
from cuverie.sources.warc import read_warc_stream
from cuverie.streaming import bottles, captures, vintages


class Stream(NamedTuple):
    start: Callable[..., StreamingQuery]
    inputs: Sequence[str]
    open_table: Callable[[SparkSession, str], Table]


STREAMS = {
    "raw-bottles": Stream(
        captures.load_raw_bottles, ["product_pages"], captures.raw_bottles_table
    ),
    "archived-bottles": Stream(
        captures.load_archived_bottles, ["archives"], captures.raw_bottles_table
    ),
    "fetch-health": Stream(
        captures.watch_fetches, ["product_pages"], captures.health_table
    ),
    "cleaned-bottles": Stream(
        bottles.keep_newest_cleaned, ["crawled_bottles"], bottles.newest_bottles_table
    ),
    "new-vintages": Stream(
        vintages.pass_on_new_vintages,
        ["explore_responses"],
        vintages.new_vintages_table,
    ),
    "vintage-prices": Stream(
        vintages.track_prices, ["explore_responses"], vintages.prices_table
    ),
    "match-details": Stream(
        vintages.pair_with_details,
        ["explore_responses", "vintage_details"],
        vintages.pairs_table,
    ),
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _location(path: str) -> str:
    """A table's path without a final slash, so that its side tables lie beside it and not inside."""
    return path.rstrip("/")


def _json_file(path: str):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_job_settings(args: argparse.Namespace) -> dict[str, object]:
    return dict(args.set) | ({"output_dir": args.output} if args.output else {})


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job by name over a folder of input tables."""
    return all_jobs()[args.job](spark, args.tables, **_get_job_settings(args))


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the shops' captured product pages to a raw table."""
    if args.profile:
        listings = read_table(
            spark, args.listings, TABLE_SCHEMAS["listing_pages"], spread=True
        )
        pages = read_table(spark, args.pages, TABLE_SCHEMAS["product_pages"])
        return collect_by_profile(
            ShopProfile.from_data(args.profile), listings, pages, args.raw
        )
    if args.listings:
        raw = collection.collect_linked(
            spark, args.shops, args.listings, args.pages, args.raw
        )
    else:
        raw = collection.collect_shops(spark, args.shops, args.pages, args.raw)
    return collection.with_origins(raw)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the shops' new raw rows to a cleaned table, and reconcile the two."""
    cleaner = cleaning.Cleaner(
        spark, args.shops, args.raw, args.cleaned, args.vocabulary
    )
    cleaner.run()
    return cleaner.reconcile()


def _reclean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair a cleaned table after the grape vocabulary has changed."""
    return reclean(spark, args.raw, args.cleaned, args.vocabulary)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load WARC archives, saved search responses, folders of app reviews or a CSV dump into a table."""
    if args.kind == "dump":
        return spark.createDataFrame(
            [imports.import_dump(spark, args.source, args.table)]
        )
    if args.kind == "reviews":
        return imports.import_reviews(spark, args.source, args.table, args.apps)
    read = (
        imports.import_archives if args.kind == "archives" else imports.import_responses
    )
    return read(spark, args.source, args.table)


def _database(spark: SparkSession, args: argparse.Namespace) -> WineDatabase:
    return WineDatabase(
        spark, args.database, TableNames(*args.names), args.location, args.buckets
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new raw rows and the vocabulary into named tables, and publish the wines and their offers."""
    tables = _database(spark, args)
    if args.raw:
        tables.raw.append_new(
            read_table(spark, args.raw, RAW_BOTTLES_SCHEMA, verify=True)
        )
    if args.compact:
        tables.raw.compact()
    if args.vocabulary:
        tables.vocabulary.replace(
            read_table(spark, args.vocabulary, VOCABULARY_SCHEMA, verify=True)
        )
    return tables.publish(
        read_table(
            spark, args.responses, TABLE_SCHEMAS["explore_responses"], spread=True
        )
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a statement that may call the cleaning rules by name and read the published tables."""
    rules.register(spark)
    if args.database:
        rules.register_grape_rules(
            spark, build_grape_matcher(_database(spark, args).vocabulary.read())
        )
    return spark.sql(args.statement)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the gathered vintages. The word none lifts a criterion."""
    criteria = {
        field.name: getattr(args, field.name) for field in dataclasses.fields(Search)
    }
    return catalogue_search_pages(spark, args.tables, Search(**criteria))


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a profile of locators to any Parquet table with the columns url and html."""
    return extract(
        spark.read.parquet(args.pages), [Field(**line) for line in args.profile]
    )


def _pull(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a database table, to save it as an input table."""
    return read_database_table(spark, args.source, args.table, args.key)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table up to date from the files that arrive: Parquet in <inbox>/<table>/, or WARC in <inbox>/archives/."""

    def arriving(name: str) -> DataFrame:
        folder = f"{args.inbox}/{name}"
        return (
            read_stream(spark, folder, name)
            if name in TABLE_SCHEMAS
            else read_warc_stream(spark, folder, as_text=True)
        )

    stream = STREAMS[args.stream]
    inputs = list(map(arriving, stream.inputs))
    if stream.start is bottles.keep_newest_cleaned:
        inputs.append(
            build_grape_matcher(read_table(spark, args.vocabulary, VOCABULARY_SCHEMA))
        )
    taken_over = {"known": args.known} if args.known else {}
    stream.start(*inputs, args.table, every=args.every, **taken_over).awaitTermination()
    return stream.open_table(spark, args.table).read()


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    def optional(kind: type) -> Callable[[str], object]:
        return lambda text: None if text == "none" else kind(text)

    for field in dataclasses.fields(Search):
        option = "--" + field.name.replace("_", "-")
        if field.type is bool:
            parser.add_argument(
                option, default=field.default, action=argparse.BooleanOptionalAction
            )
        else:
            kind = (
                optional(get_args(field.type)[0])
                if get_args(field.type)
                else field.type
            )
            parser.add_argument(
                option, default=field.default, type=kind, help="default: %(default)s"
            )


def _add_database_options(parser: argparse.ArgumentParser, required: bool) -> None:
    names = vars(TableNames())
    parser.add_argument(
        "--database",
        required=required,
        help="a database of the session's catalog, created if missing",
    )
    parser.add_argument(
        "--location", help="where that database lies, if not in the warehouse"
    )
    parser.add_argument(
        "--names",
        nargs=len(names),
        default=names.values(),
        metavar=tuple(map(str.upper, names)),
    )
    parser.add_argument(
        "--buckets", type=int, help="into how many buckets new tables are divided"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cuverie", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save",
        metavar="PATH",
        help="export the result there instead of showing its first rows",
    )
    result.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format for --save",
    )
    result.add_argument(
        "--insert",
        nargs=2,
        metavar=("JDBC_JSON", "TABLE"),
        help="append the result to a database",
    )

    def command(action: Callable) -> argparse.ArgumentParser:
        about = _get_doc_summary(action)
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=about, description=about, parents=[result]
        )
        added.set_defaults(action=action)
        return added

    run = command(_run)
    run.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from the list command"
    )
    run.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    run.add_argument(
        "--output",
        help="where a job that stores tables keeps them; reuse it to continue a load",
    )
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )

    collect = command(_collect)
    collect.add_argument(
        "--shops", nargs="+", choices=collection.SHOPS, default=collection.SHOPS
    )
    collect.add_argument("--pages", required=True, help="the product captures")
    collect.add_argument(
        "--listings",
        help="the listing captures; if given, only linked products are loaded",
    )
    collect.add_argument(
        "--profile",
        type=_json_file,
        help="a JSON profile of another shop, to collect that instead",
    )
    collect.add_argument(
        "--raw",
        required=True,
        type=_location,
        help="the raw table: a new one, or any Parquet folder with its columns",
    )

    clean = command(_clean)
    clean.add_argument(
        "--shops", nargs="+", choices=cleaning.SHOPS, default=cleaning.SHOPS
    )
    clean.add_argument("--raw", required=True, help="the raw table")
    clean.add_argument(
        "--vocabulary", help="the grape vocabulary, which the auction shop needs"
    )
    clean.add_argument(
        "--cleaned", required=True, help="the cleaned table, created if missing"
    )

    repair = command(_reclean)
    repair.add_argument("--raw", required=True, help="the raw table")
    repair.add_argument(
        "--vocabulary", required=True, help="the grape vocabulary as it is now"
    )
    repair.add_argument("--cleaned", required=True, help="the cleaned table")

    files = command(_import)
    files.add_argument("kind", choices=["archives", "responses", "reviews", "dump"])
    files.add_argument(
        "source", type=_location, help="the folder of files, or the dump"
    )
    files.add_argument("table", help="the table to load, created if missing")
    files.add_argument(
        "--apps", nargs="+", help="the apps whose reviews to import; all by default"
    )

    publish = command(_publish)
    _add_database_options(publish, required=True)
    publish.add_argument("--raw", help="raw rows to load first")
    publish.add_argument(
        "--compact",
        action="store_true",
        help="merge the files that the raw table's loads have left",
    )
    publish.add_argument("--vocabulary", help="a grape vocabulary to load first")
    publish.add_argument(
        "--responses", required=True, help="the rating service's search responses"
    )

    sql = command(_sql)
    sql.add_argument("statement")
    _add_database_options(sql, required=False)

    search = command(_search)
    search.add_argument(
        "--tables",
        required=True,
        help="the folder that holds explore_responses.parquet",
    )
    _add_search_options(search)

    profile = command(_extract)
    profile.add_argument("--pages", required=True)
    profile.add_argument(
        "--profile",
        required=True,
        type=_json_file,
        help="a JSON list of {name, locator, fallback}",
    )

    pull = command(_pull)
    pull.add_argument(
        "source",
        type=_json_file,
        metavar="JDBC_JSON",
        help="a JSON file of JDBC options",
    )
    pull.add_argument("table")
    pull.add_argument(
        "--key", default="id", help="the integer column by which to divide the reading"
    )

    stream = command(_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--table",
        required=True,
        type=_location,
        help="the table to keep; its checkpoint lies beside it",
    )
    stream.add_argument(
        "--vocabulary", help="the grape vocabulary, which cleaned-bottles needs"
    )
    stream.add_argument(
        "--known",
        help="a backfill or an earlier stream's table, from which to fill the state",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look this often, such as "1 minute"',
    )
    return parser


def _output_results(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.insert:
        append_to_database(rows, _json_file(args.insert[0]), args.insert[1])
    if args.save:
        print(f"saved to {export(rows, args.save, args.format)}")
    if not (args.insert or args.save):
        rows.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in all_jobs().items():
            print(f"{name}: {_get_doc_summary(function)}")
        return
    if args.command == "run":
        accepted = list(inspect.signature(all_jobs()[args.job]).parameters)[2:]
        if not set(_get_job_settings(args)) <= set(accepted):
            parser.error(f"{args.job} takes {', '.join(accepted) or 'no parameters'}")
    if (
        args.command == "stream"
        and args.stream == "cleaned-bottles"
        and not args.vocabulary
    ):
        parser.error("cleaned-bottles needs --vocabulary")
    if args.command == "stream" and args.known:
        if "known" not in inspect.signature(STREAMS[args.stream].start).parameters:
            parser.error(f"{args.stream} cannot take over a known table")
    if args.command == "collect" and args.profile and not args.listings:
        parser.error("--profile needs --listings")
    try:
        _output_results(
            args.action(SparkSession.getActiveSession() or build_session(), args), args
        )
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as refusal:
        parser.exit(1, f"cuverie: {refusal}\n")
