"""Readers for JSON saved by fetchers: one file per response, or one partition of JSON Lines reviews per app."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cuverie.folders import Folder, escape_glob
from cuverie.functions import text as T
from cuverie.functions.sql import named
from cuverie.schemas import INSTANT, INT, LONG, TEXT, record
from cuverie.workspace import materialize

# Schema of a review as returned by the app store.
STORE_REVIEW_SCHEMA = record(
    app_id=LONG,
    title=TEXT,
    review=TEXT,
    rating=INT,
    date=INSTANT,
    developerResponse=record(body=TEXT),
)

_APP_PARTITION_PREFIX = "app_name="

# Placeholder for an empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "timeZone": "UTC",
}


def read_json_documents(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read ``.json`` files recursively and return their contents (file_name, body) and a file listing (file_name).

    File names are relative to ``path``. Spark never opens empty files, so they appear only in the listing. Many small
    files share a task. Bodies are left unparsed because Spark's JSON source ignores anything after the first value.
    Files named in ``skip`` are discovered but not opened, so a growing directory can be read incrementally.
    """
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    root = Folder(spark, path)
    listing_df = listing_df.select("uri", *named(file_name=_relative_path(root, "uri")))
    if skip is not None:
        listing_df = materialize(listing_df.join(skip, "file_name", "left_anti"))
        new_uris = listing_df.select("uri").toArrow()["uri"].to_pylist()
        files_df = spark.read.text(
            [escape_glob(unquote(uri)) for uri in new_uris], wholetext=True
        )
    documents_df = files_df.select(
        *named(file_name=_relative_path(root, "_metadata.file_path"), body="value")
    )
    return documents_df, listing_df.select("file_name")


def list_app_partitions(
    spark: SparkSession, root: str, apps: Sequence[str] | None = None
) -> list[str]:
    """List the ``app_name=`` partition directories in ``root``, optionally only for ``apps``, which must all exist."""
    partitions = Folder(spark, root).names(f"{_APP_PARTITION_PREFIX}*")
    app_by_partition = {
        name: unquote(name.removeprefix(_APP_PARTITION_PREFIX)).replace(
            _HIVE_DEFAULT_PARTITION, ""
        )
        for name in partitions
    }
    if missing := set(apps or ()) - set(app_by_partition.values()):
        raise ValueError(f"{root} has no folder for {', '.join(sorted(missing))}")
    return [
        name for name, app in app_by_partition.items() if apps is None or app in apps
    ]


def read_review_partitions(
    spark: SparkSession, root: str, partitions: Sequence[str]
) -> DataFrame:
    """Read partitions from ``list_app_partitions`` as review table rows with their ``file_name``.

    Other partitions are not listed. ``app_name`` comes from the directory name and is always a string. Lines that don't
    match the schema are also kept verbatim in ``bad_line``. Spark only detects them when it reads all columns, so
    materialize the result before selecting a subset.
    """
    schema = record(STORE_REVIEW_SCHEMA, bad_line=TEXT, app_name=TEXT)
    reader = spark.read.schema(schema).options(
        basePath=root, columnNameOfCorruptRecord="bad_line", **_STRICT_JSON_OPTIONS
    )
    columns = named(
        app_id="app_id",
        app_name="coalesce(app_name, '')",
        title="title",
        review="review",
        developer_response="developerResponse",
        rating="rating",
        posted_at="date",
        file_name=_relative_path(Folder(spark, root), "_metadata.file_path"),
        bad_line="bad_line",
    )
    return reader.json([f"{root}/{partition}" for partition in partitions]).select(
        *columns
    )


def _relative_path(root: Folder, uri_expr: str) -> str:
    """Build a SQL expression that converts Spark's percent-encoded file URI to a path relative to ``root``."""
    depth = len([part for part in root.full_path().split("/") if part])
    return f"url_decode({T.replace_literal(T.regex_replace(uri_expr, f'^(?:[^/]+/+){{{depth}}}'), '+', '%2B')})"
