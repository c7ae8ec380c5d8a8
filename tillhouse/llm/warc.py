"""WARC archives: write pages, convert whole-file gzip archives to a seekable format, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
`normalise` does that once; afterwards any task has random access to any record.

Tasks write directly to a shared directory accessible to PyArrow. Each task attempt uses unique file
names, and each step returns only the files of successful attempts, so orphaned files from lost
executors are never read.
"""

import base64
import hashlib
import io
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    length,
    sha1,
    sha2,
    unhex,
)

from tillhouse.llm.corpus import deduplicate_by_id, text_or_empty
from tillhouse.llm.tasks import Batches, map_batches, repartition_if_small
from tillhouse.llm.warc_files import (
    Record,
    open_file,
    read_member,
    rewrite_as_members,
    write_stream,
)
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.sources.files import qualify_path
from tillhouse.sources.scratch import materialize

_INDEX_ENTRY_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_FETCH_BYTES = 1 << 20
_SPLIT_BYTES = 4 << 20


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'urn:page:{page_id}@{date}').urn}>"


def _build_page_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", _URL_SAFE_CHARS
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["response_id"], date),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return Record.of(fields, http_header.encode() + (b"" if is_revisit else payload))


def _take_until_byte_limit(records: Iterator[Record], limit: int) -> Iterator[Record]:
    for record in records:
        yield record
        limit -= len(record.header) + len(record.block)
        if limit <= 0:
            return


def write_pages(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives; return each `archive` and its `records` count.

    The payload is `html` encoded as UTF-8. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest `page_id` stores the payload, and the others become revisit
    records. Output rolls over to a new archive in `output_dir` after `archive_bytes` uncompressed bytes.

    Null html is treated as empty, and a missing `url` is replaced by a URN built from the page id. Ids are
    deduplicated by `corpus.deduplicate_by_id`, other columns are ignored, and empty input writes no archives.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    df = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id"
    )
    df = df.select(
        "page_id",
        *(text_or_empty(name).cast("binary").alias(name) for name in ("url", "html")),
    )
    df = (
        repartition_if_small(df)
        .withColumnRenamed("html", "payload")
        .withColumn("digest", unhex(sha2("payload", 256)))
    )
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    responses = by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    )
    responses = materialize(responses.where(col("pages") > 1).drop("pages"))

    def write_partition(batches: Batches) -> Batches:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            archive = f"{output_dir}/{uuid4().hex}.warc.gz"
            count = write_stream(
                archive,
                _take_until_byte_limit(chain([first_record], records), archive_bytes),
                level,
            )
            yield pa.record_batch({"archive": [archive], "records": [count]})

    with_response_ids = lookup_join(df, responses, ["digest"]).drop("digest")
    return materialize(
        map_batches(with_response_ids, write_partition, "archive string, records long")
    )


def _repartition_by_archive(archives: DataFrame) -> DataFrame:
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def normalise(
    archives: DataFrame, output_dir: str, level: int = 1, salvage: bool = False
) -> DataFrame:
    """Rewrite each gzip `archive` (a URI) to `output_dir` with one gzip member per record and a sidecar index.

    Returns `source`, the new `archive`, its `index` (one JSON line per record), `records` and `damage`.
    Records are streamed one at a time, preserving their bytes and order. A corrupt source fails the job
    unless `salvage` is set, in which case its readable records are kept and `damage` holds the error message.
    """
    output_dir = qualify_path(archives.sparkSession, output_dir)

    def rewrite_archives(batches: Batches) -> Batches:
        for source in (
            source for batch in batches for source in batch["archive"].to_pylist()
        ):
            archive = f"{output_dir}/{uuid4().hex}.warc.gz"
            paths = {
                "source": [source],
                "archive": [archive],
                "index": [f"{archive}.idx"],
            }
            count, error = rewrite_as_members(source, archive, *paths["index"], level)
            if error and not salvage:
                raise ValueError(f"{source} is damaged after {count} records: {error}")
            yield pa.record_batch(
                {**paths, "records": [count], "damage": pa.array([error], pa.string())}
            )

    sources = _repartition_by_archive(archives.select("archive").dropna())
    schema = "source string, archive string, index string, records long, damage string"
    return materialize(map_batches(sources, rewrite_archives, schema))


def read_index(archives: DataFrame) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, id, type and `url` from normalised archives' indexes."""

    def read_index_lines(batches: Batches) -> Batches:
        for paths in (paths for batch in batches for paths in batch.to_pylist()):
            with io.BufferedReader(
                open_file(paths["index"]), _FETCH_BYTES
            ) as index_file:
                while entries := index_file.readlines(_FETCH_BYTES):
                    yield pa.record_batch(
                        {"archive": [paths["archive"]] * len(entries), "entry": entries}
                    )

    entries = map_batches(
        archives.select("archive", "index"),
        read_index_lines,
        "archive string, entry binary",
    )
    parsed = entries.withColumn(
        "entry",
        from_json(
            col("entry").cast("string"), _INDEX_ENTRY_SCHEMA, {"mode": "FAILFAST"}
        ),
    )
    return parsed.select("archive", "entry.*")


def _get_fetch_key(entry: dict) -> tuple[str, int]:
    return entry["archive"], entry["offset"] // _FETCH_BYTES


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the header `fields` and `payload` of only the records listed in `index` (see `read_index`).

    Partitioning by offset range keeps adjacent records in one task and spreads a large archive across many.
    """

    def fetch_records(batches: Batches) -> Batches:
        for batch in batches:
            for (archive, _), entries in groupby(batch.to_pylist(), _get_fetch_key):
                with open_file(archive) as file:
                    records = [
                        read_member(file, entry["offset"], entry["length"])
                        for entry in entries
                    ]
                fields = pa.array(
                    [record.fields for record in records],
                    pa.map_(pa.string(), pa.string()),
                )
                yield pa.record_batch(
                    {
                        "fields": fields,
                        "payload": [record.payload for record in records],
                    }
                )

    byte_ranges = index.select("archive", "offset", "length").withColumn(
        "split", floor(col("offset") / _SPLIT_BYTES)
    )
    partitioned = byte_ranges.repartition(
        get_shuffle_partitions(index), "archive", "split"
    ).sortWithinPartitions("archive", "offset")
    return map_batches(
        partitioned, fetch_records, "fields map<string, string>, payload binary"
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per `write_pages` record.

    The size and SHA-1 are computed from the payload that was read back. A revisit record takes them
    from the response it refers to.
    """
    fields = col("fields")
    metadata = materialize(
        records.select(
            fields["page-id"].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "stored_in"
            ),
        )
    )
    responses = metadata.where(col("record_type") == "response")
    revisits = metadata.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "stored_in"
    )
    referenced = responses.join(
        revisits.select("stored_in").distinct(), "stored_in", "semi"
    ).drop("record_type")
    resolved = lookup_join(
        revisits,
        materialize(referenced.withColumnRenamed("page_id", "refers_to")),
        ["stored_in"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("stored_in")
