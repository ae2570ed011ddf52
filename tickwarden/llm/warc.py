"""Write web pages to WARC archives, and read archives back with their segments reassembled.

File I/O uses Spark's built-in text writer and binary reader, so archives work on any storage the
session can access and task retries leave no partial files. Output files keep the text writer's
``.txt`` extension but contain ``.warc.gz`` data.
"""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import warc_format
from tickwarden.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from tickwarden.llm.corpus import join_summaries, deduplicate_by_key
from tickwarden.storage import materialize, verbatim

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Maps the reader's output columns to WARC header fields. WARC-Page-ID is a custom extension.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


@dataclass(frozen=True)
class ArchiveSettings:
    """Minimum payload size for revisit records, and segment, HTTP chunk and file sizes, in bytes."""

    min_revisit_bytes: int = 1000
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.file_bytes) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new ``output_dir``, one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes
    the response and the rest become revisit records. Null HTML is written as an empty payload, long
    HTML is segmented, null URLs are omitted and other URLs are percent-encoded. Rows with a null id
    are dropped, duplicate ids keep their maximum ``html``, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").alias("url"), payload
    )
    pages = deduplicate_by_key(pages, "page_id", "payload", "url").withColumn(
        "sha1", F.sha1("payload")
    )
    revisits = _find_revisits(pages, settings.min_revisit_bytes)
    is_revisit = F.isnotnull("response")
    captures = join_summaries(
        pages, revisits, ["page_id"], "left", row_id="page_id"
    ).select(
        *["page_id", "url", "sha1"],
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("response")).alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    gzip_members = captures.mapInArrow(
        partial(_encode, date=date, settings=settings), "value binary"
    )
    (
        gzip_members.select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", max(1, settings.file_bytes // CHUNK_BYTES))
        .text(output_dir, compression="none", lineSep="\0")
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain or gzipped archives in ``input_dir``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to_record``,
    ``content_type``, ``payload`` and ``fault``. Segments may be spread across files in any order and
    are deduplicated. Only segments are shuffled. An unrecoverable record has a null payload and the
    reason in ``fault``; both are null for a revisit. Each file must fit in a task's memory.
    """
    files = spark.read.format("binaryFile").load(verbatim(input_dir)).select("content")
    schema = (
        ", ".join(f"{name} string" for name in _FIELDS | _SEGMENT_FIELDS)
        + ", block binary"
    )
    unsegmented, segments = (
        files.mapInArrow(partial(_decode, segments=is_segment), schema)
        for is_segment in (False, True)
    )
    archive_fault = F.when(F.isnull("block"), "damaged archive").alias("fault")
    records = unsegmented.select(*_FIELDS, "block", archive_fault).unionByName(
        _reassemble_segments(segments)
    )

    @F.arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), is_http.to_pylist())
        bodies = [
            warc_format.extract_http_payload(block) if block and http else block
            for block, http in pairs
        ]
        return pa.array(bodies, pa.binary())

    content_block = F.when(~F.col("record_type").eqNullSafe("revisit"), F.col("block"))
    payload = extract_payloads(
        content_block, F.lower("content_type").startswith("application/http")
    )
    framing_fault = F.when(
        F.isnotnull(content_block) & F.isnull("payload"), "broken HTTP framing"
    )
    return (
        records.withColumn("payload", payload)
        .select(*_FIELDS, "payload", F.coalesce("fault", framing_fault).alias("fault"))
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return each capture's page id, payload length and digest, type, ``refers_to`` and ``fault``.

    The index has one row per response or revisit. A revisit takes its payload length, hex SHA-1 and
    ``refers_to`` page id from the referenced response; these are null if that response is missing.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit")).select(
        *["record_id", "page_id", "record_type", "refers_to_record", "fault"],
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    captures = materialize(captures, "captures")
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *["payload_bytes", "payload_digest"],
    )
    target_ids = revisits.select("refers_to_record").distinct()
    targets = materialize(
        targets.join(target_ids, "refers_to_record").distinct(), "referred"
    )
    resolved = join_summaries(
        revisits, targets, ["refers_to_record"], "left", row_id="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``response``. A second hash guards against SHA-1 collisions."""
    large_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = large_pages.select(
        "page_id", "sha1", F.xxhash64("payload").alias("check")
    )
    digests = materialize(digests, "payload-digests")
    groups = digests.groupBy("sha1", "check").agg(
        F.max("page_id").alias("response"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(groups.where("n > 1").drop("n"), "repeated-payloads")
    duplicates = join_summaries(
        digests, duplicate_groups, ["sha1", "check"], row_id="page_id"
    )
    revisits = duplicates.where("page_id != response").select("page_id", "response")
    return materialize(revisits, "revisits")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = F.md5(F.concat_ws(":", page_id_col, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating their numbering and total length."""
    number = F.col("number").try_cast("int")
    segment = F.struct(
        number.alias("number"), F.col("block").cast("string").alias("block")
    )
    records = segments.groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        F.max(F.when(number == 1, F.struct(*_FIELDS))).alias("head"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
        F.sort_array(F.collect_set(segment)).alias("parts"),
    )
    numbers = F.col("parts.number")
    is_in_sequence = numbers.eqNullSafe(F.sequence(F.lit(1), F.size(numbers)))
    fault = (
        F.when(~is_in_sequence, "segments out of sequence")
        .when(F.isnull("total_length"), "last segment missing")
        .when(F.octet_length("block") != F.col("total_length"), "wrong total length")
    )
    return (
        records.withColumn("block", F.array_join("parts.block", "").cast("binary"))
        .withColumn("fault", fault)
        .withColumn("block", F.when(F.isnull("fault"), F.col("block")))
        .select("origin", "head.*", "block", "fault")
        .drop("record_id")
        .withColumnRenamed("origin", "record_id")
    )


def _encode(
    batches: Iterator[pa.RecordBatch], date: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    """Yield concatenated gzip members, omitting the final zero byte that the text writer appends."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            records = (
                record
                for capture in batch[chunk].to_pylist()
                for record in _capture_records(capture, date, settings)
            )
            compressed = b"".join(
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            )
            if compressed[-1]:
                compressed += gzip.compress(b"", mtime=0)
            yield pa.record_batch({"value": pa.array([compressed[:-1]], pa.binary())})


def _capture_records(
    capture: dict, date: str, settings: ArchiveSettings
) -> Iterator[bytes]:
    is_revisit = capture["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": capture["url"] and quote(capture["url"], _URI_PUNCTUATION),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{capture['sha1']}",
        "WARC-Refers-To": capture["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        return iter([warc_format.serialize_record(fields, HTTP_HEADERS)])
    block = HTTP_HEADERS + warc_format.encode_chunked(
        capture["payload"], settings.chunk_bytes
    )
    return warc_format.segment_record(fields, block, settings.segment_bytes)


def _decode(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each file's physical records: segments if ``segments`` is true, otherwise the rest."""
    columns = _FIELDS | _SEGMENT_FIELDS
    schema = pa.schema({**dict.fromkeys(columns, pa.string()), "block": pa.binary()})
    rows, n_bytes = [], 0
    for archive in (
        content.as_py() for batch in batches for content in batch["content"]
    ):
        for fields, block in warc_format.parse_records(archive):
            if (block is not None and columns["number"] in fields) == segments:
                rows.append(
                    {name: fields.get(field) for name, field in columns.items()}
                )
                rows[-1]["block"] = block
                n_bytes += len(block or b"")
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
