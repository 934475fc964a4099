"""Read and write deduplicated WARC archives, which store a repeated payload once and its copies as revisit records.

Both reads and writes resolve duplicates from headers alone. Headers are shuffled by payload digest with map-side
aggregation and a salted join, which handles skew such as one error page dominating the captures. Payloads stream from
the scan straight to the files, and are only shuffled when they are optionally restored to revisit records.
"""

from pyspark.sql import DataFrame, SparkSession

from cuverie.folders import Folder
from cuverie.functions.dates import format_utc_timestamp
from cuverie.functions.sql import evaluate_once, to_columns, literal, named
from cuverie.operators.groups import semi_join, salted_lookup_join, sparse_lookup
from cuverie.sources.warc import read_warc, write_warc
from cuverie.workspace import materialize, materialize_with_metrics

# The standard WARC profile URI for a revisit whose payload digest matches the original's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DEFAULTS = {
    "fetched_at": "timestamp_seconds(0)",
    "http_status": "200",
    "content_type": "'text/html; charset=utf-8'",
}
_METADATA_COLUMNS = ("page_id", "url", *_DEFAULTS, "digest")
_DEDUP_ORDER = "struct(page_id IS NULL AS unnumbered, page_id, fetched_at, key, url)"


def write_deduplicated(
    captures: DataFrame, path: str, min_bytes: int = 100, compressed: bool = True
) -> str:
    """Write one WARC record per (page_id, url, payload) row to archives at ``path``, and return that path.

    Among identical payloads of at least ``min_bytes``, the one with the smallest id is a response and the rest are
    revisits. Shorter payloads are always responses, since a revisit would save no space. Null ids sort last, and ties
    are broken by fetch time, then header hash. Duplicate rows each get a record. Null payloads are written as empty,
    strings are encoded as UTF-8, and payloads are never truncated. Empty input produces an empty directory.

    ``fetched_at``, ``http_status`` and ``content_type`` are optional and default to the epoch, 200 and HTML. Other
    columns are ignored. All headers are regenerated, with deterministic record ids derived from the content. The
    directory is published only once complete, and any previous version is retained as for other exports.
    """
    keyed_captures = _with_record_metadata(captures)
    headers = keyed_captures.groupBy(
        "key", *_METADATA_COLUMNS, *named(size="octet_length(payload)")
    )
    headers = materialize(headers.agg(*named(twins="count(*)")))
    originals = headers.where(f"size >= {min_bytes}").groupBy("digest")
    originals = originals.agg(
        *named(original=f"min({_DEDUP_ORDER})", copies="sum(twins)")
    ).where("copies > 1")
    resolved = salted_lookup_join(
        headers, originals.drop("copies"), ["digest"], ["key"]
    )
    resolved = resolved.withColumns(
        to_columns(responses="nvl2(original, bigint(original.key = key), twins)")
    )
    duplicates, metrics = materialize_with_metrics(
        resolved.where("responses = 0 OR twins > 1"), repeated="count_if(responses > 0)"
    )

    records = sparse_lookup(
        keyed_captures, duplicates.select("key"), ["key"], "left_anti"
    ).selectExpr("*", "0L AS twin")
    records = records.unionByName(
        _explode_duplicates(duplicates, "responses", "twins"), allowMissingColumns=True
    )
    if metrics["repeated"]:
        response_counts = duplicates.where("responses > 0").select("key", "responses")
        deduplicated = (
            semi_join(keyed_captures, response_counts, ["key"])
            .dropDuplicates(["key"])
            .join(response_counts, "key")
        )
        records = records.unionByName(
            _explode_duplicates(deduplicated, "0L", "responses"),
            allowMissingColumns=True,
        )
    with Folder(captures.sparkSession, path).new_content() as staging:
        write_warc(_to_warc_records(records), staging, compressed)
    return path


def read_resolved(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read the archives under ``path`` and return one row per complete response or revisit record.

    The columns are page_id, url, fetched_at, http_status, content_type, record_type, record_id, file_name,
    ``payload_digest``, ``payload_bytes`` (size of the full payload) and ``refers_to`` (page_id of a revisit's original).
    If ``payloads`` is set, every row also includes its full ``payload``.

    A revisit resolves to the response with the same digest and the smallest id. Other digest formats, such as SHA-1,
    resolve the same way, and the output always uses SHA-256. A revisit without a digest, such as one for a "not
    modified" response, resolves by the record id it refers to. A revisit whose original is missing is still returned,
    with nulls in the columns that come from the original.
    """
    records = read_warc(spark, path).where(
        "record_type IN ('response', 'revisit') AND problem IS NULL"
    )
    payload_exprs = {
        "payload_digest": "sha2(payload, 256)",
        "payload_bytes": "payload_bytes",
    }
    payload_exprs |= {"payload": "payload"} if payloads else {}
    metadata_exprs = {
        "page_id": "try_cast(headers['page-id'] AS bigint)",
        "url": "headers['warc-target-uri']",
        "fetched_at": "try_cast(headers['warc-date'] AS timestamp)",
        "http_status": "http_status",
        "content_type": "http_headers['content-type']",
        "record_type": "record_type",
        "record_id": "headers['warc-record-id']",
        "file_name": "file_name",
    }
    refers_to_expr = "if(record_type = 'revisit', headers['warc-refers-to'], NULL)"
    join_key_expr = f"coalesce(lower(headers['warc-payload-digest']), {refers_to_expr})"
    records = materialize(
        records.select(*named(**metadata_exprs, **payload_exprs, link=join_key_expr))
    )
    responses, revisits = (
        records.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    keyed_responses = responses.withColumns(
        to_columns(
            link="explode(array(nvl(link, 'sha256:' || payload_digest), record_id))"
        )
    )
    revisited = semi_join(
        keyed_responses.where("link IS NOT NULL"), revisits, ["link"]
    ).groupBy("link")
    original_expr = f"min_by(struct({', '.join(payload_exprs)}, page_id AS refers_to), struct(page_id IS NULL, page_id, record_id))"
    resolved = salted_lookup_join(
        revisits.drop(*payload_exprs),
        revisited.agg(*named(original=original_expr)),
        ["link"],
        ["record_id"],
    )
    return responses.selectExpr(
        *metadata_exprs, *payload_exprs, "bigint(NULL) AS refers_to"
    ).union(resolved.select(*metadata_exprs, "original.*"))


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 100
) -> DataFrame:
    """Merge the captures of several crawls into one set of archives, deduplicating payloads across crawls.

    Returns the revisits that cannot be rewritten because their original is not under ``source``.
    """
    captures = read_resolved(spark, source, payloads=True)
    write_deduplicated(captures.where("payload IS NOT NULL"), target, min_bytes)
    return captures.where("payload IS NULL").drop("payload")


def _with_record_metadata(captures: DataFrame) -> DataFrame:
    """Select the payload and its record's header fields, and add a ``key`` that hashes both."""
    input_types = {
        field.name: field.dataType.simpleString() for field in captures.schema
    }
    allowed_types = {
        "fetched_at": ["timestamp"],
        "http_status": ["int", "bigint", "smallint"],
        "content_type": ["string"],
    }
    metadata_exprs = {
        name: (
            f"coalesce({name}, {default})"
            if input_types.get(name) in allowed_types[name]
            else default
        )
        for name, default in _DEFAULTS.items()
    }
    df = captures.select(
        *named(
            page_id="bigint(page_id)",
            url="url",
            **metadata_exprs,
            payload="nvl(binary(payload), X'')",
        )
    )
    df = df.selectExpr("*", evaluate_once("sha2(payload, 256)", "digest"))
    key_struct = "struct(page_id, url, unix_micros(fetched_at) AS moment, http_status, content_type, digest)"
    return df.selectExpr("*", evaluate_once(f"md5(to_json({key_struct}))", "key"))


def _explode_duplicates(
    df: DataFrame, start: str, end: str, rows_per_task: int = 100_000
) -> DataFrame:
    """Repeat each row once per duplicate index ``twin`` in [start, end). Large ranges are split across tasks."""
    chunk_starts_expr = f"explode(sequence({start}, {end} - 1, {rows_per_task})) AS at"
    chunks = df.where(f"{start} < {end}").selectExpr("*", chunk_starts_expr)
    duplicate_index_expr = (
        f"explode(sequence(at, least(at + {rows_per_task}, {end}) - 1)) AS twin"
    )
    return chunks.hint("rebalance").selectExpr("* EXCEPT (at)", duplicate_index_expr)


def _record_id(key: str, duplicate_index: str) -> str:
    """Return SQL for a name-based UUID, so that a revisit can reference its original without looking it up."""
    uuid_pattern = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})'"
    return f"regexp_replace(md5(concat({key}, {duplicate_index})), {uuid_pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _to_warc_records(df: DataFrame) -> DataFrame:
    """Convert rows to (headers, block) records: a revisit if the row has an ``original``, otherwise a response."""
    headers = {
        "WARC-Type": "nvl2(original, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("key", "twin"),
        "WARC-Date": format_utc_timestamp("fetched_at"),
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "'sha256:' || digest",
        "WARC-Profile": f"nvl2(original, {literal(IDENTICAL_PAYLOAD)}, NULL)",
        "WARC-Refers-To": _record_id("original.key", "0"),
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": format_utc_timestamp("original.fetched_at"),
        "Page-ID": "string(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
    }
    map_entries = ", ".join(
        f"{literal(name)}, {value}" for name, value in headers.items()
    )
    http_head = r"""concat(
        'HTTP/1.1 ', http_status, if(http_status = 200, ' OK', ' '),
        '\r\nContent-Type: ', translate(content_type, '\r\n', '  '),
        '\r\nContent-Length: ', coalesce(size, octet_length(payload)), '\r\n\r\n')"""
    return df.select(
        *named(
            headers=f"map({map_entries})",
            block=f"concat(binary({http_head}), nvl(payload, X''))",
        )
    )
