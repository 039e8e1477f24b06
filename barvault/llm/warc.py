"""Read and write web pages as ``.warc.zst`` archives, compressed per record with a shared dictionary.

Per-record compression allows random access by offset but gives a poor compression ratio. A Zstandard dictionary trained
on the archived records recovers most of the loss. It is stored in a skippable frame at the start of each file, so files
are self-contained. I/O uses Spark's built-in writer and reader, and therefore its commit protocol and file systems.
"""

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barvault.llm import warc_records
from barvault.llm.batches import text_slices
from barvault.llm.joins import skew_safe_join
from barvault.location import Location
from barvault.scratch import materialize

SUFFIX = ".warc.zst"

_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20

# Matches the archives as committed by Spark. A rename is a copy on object stores, so renames run concurrently.
_COMMITTED_GLOB = "part-*.txt"
_MAX_CONCURRENT_RENAMES = 32

# Zstandard dictionary training limits: the minimum sample count and the maximum bytes used per sample.
_MIN_SAMPLES = 32
_SAMPLE_BYTES = 1 << 15


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The dictionary is trained on at most
    ``sample_records`` records of up to 32 KB. Each file is buffered in memory until it reaches ``file_bytes``.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1_000
    level: int = 3
    file_bytes: int = 32 << 20


def write_archives(
    pages: DataFrame,
    target: Location,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> None:
    """Write one record per row of ``page_id, url, html`` into the new folder ``target``.

    The payload is the full ``html`` in UTF-8, or empty if it is null. Among pages with identical payloads, the one with
    the largest ``(page_id, url)`` is written as a response and the rest as revisits. Duplicate rows produce duplicate
    records. A null id sorts first and is omitted from the header; a null or empty URL becomes ``about:blank``. Other
    columns are ignored, and empty input produces a folder with no archives.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = _plan_records(pages, options.min_revisit_bytes)
    dictionary = _build_dictionary(records, pages.count(), date, options)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            options.level, dict_data=zstd_dict, write_checksum=True
        )
        dictionary_frame = warc_records.build_dictionary_frame(dictionary)
        body = bytearray()
        for batch in batches:
            for row_slice in text_slices(batch["payload"]):
                for page in batch[row_slice].to_pylist():
                    body += compressor.compress(
                        warc_records.build_page_record(page, date)
                    )
                    if len(body) >= options.file_bytes:
                        yield pa.record_batch({"archive": [dictionary_frame + body]})
                        body.clear()
        if body:
            yield pa.record_batch({"archive": [dictionary_frame + body]})

    # The text writer preserves raw bytes. Each file holds one value; the line separator is an empty skippable frame.
    files = records.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    files.write.option("maxRecordsPerFile", 1).text(
        target.path, "none", warc_records.EMPTY_FRAME.decode()
    )
    finish_names(target)


def finish_names(folder: Location) -> None:
    """Rename committed archives to ``*.warc.zst``. Safe to retry if interrupted; archives stay readable throughout."""

    def rename(name: str) -> None:
        if (archive := folder / name).size():
            archive.move_to(folder / (name.removesuffix(".txt") + SUFFIX))

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, folder.glob(_COMMITTED_GLOB)))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads and prepare rows for ``warc_records.build_page_record``. Revisits get a null payload."""
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "sha256": unhex(sha2("payload", 256))})
    page_key = struct("page_id", "url")
    originals = materialize(
        payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max(page_key).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = coalesce(col("original") != page_key, lit(False))
    return skew_safe_join(payloads, originals, ["sha256"], "page_id").select(
        "page_id",
        "url",
        "size",
        unhex(sha1("payload")).alias("sha1"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )


def _build_dictionary(
    records: DataFrame, record_count: int, date: str, options: ArchiveOptions
) -> bytes:
    """Train a dictionary on the records with the smallest hashes, a fixed-size sample independent of partitioning."""
    bucket = pmod(xxhash64("page_id", "url"), lit(max(record_count, 1)))
    truncated = records.withColumn("payload", substring("payload", 1, _SAMPLE_BYTES))
    # Pre-filter so tasks don't each send a full sample. The filter only drops every row if they all hash alike.
    candidates = truncated.where(bucket < 2 * options.sample_records).orderBy(
        bucket, "page_id", "url", "sha1"
    )
    sample = candidates.take(options.sample_records) or truncated.take(1)
    if not sample:
        return b""
    examples = [
        warc_records.build_page_record(row.asDict(recursive=True), date)
        for row in sample
    ]
    examples *= -(-_MIN_SAMPLES // len(examples))
    return zstandard.train_dictionary(
        options.dictionary_bytes, examples, k=256, d=8, level=options.level
    ).as_bytes()


def read_archives(folder: Location) -> DataFrame:
    """Read the archives in ``folder`` as one row per record. A corrupt or truncated archive raises an error.

    The columns are ``path``, ``offset`` and ``length`` of the record's frame, ``record_id``, ``record_type``,
    ``page_id``, ``url``, ``refers_to_record``, ``payload_digest`` (Base32 SHA-1, verified for each response)
    and ``payload``, which is null except for responses.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, archive in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, content in warc_records.iter_frames(
                    archive.as_py()
                ):
                    rows.append(
                        {"path": path, "offset": offset, "length": length}
                        | _record_to_row(content)
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(content)
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", f"{{*{SUFFIX},{_COMMITTED_GLOB}}}"
    )
    parsed = (
        reader.load(folder.path)
        .select("path", "content")
        .mapInArrow(parse_archives, from_arrow_schema(_RECORDS))
    )
    return parsed.withColumn("page_id", col("page_id").try_cast("long"))


def _record_to_row(content: bytes) -> dict:
    fields, payload = warc_records.parse_record(content)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    is_response = fields["warc-type"] == "response"
    if is_response and digest not in (
        None,
        warc_records.base32(hashlib.sha1(payload).digest()),
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index from ``read_archives`` output, replacing ``payload`` with its length, ``payload_bytes``.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the payload length and page id of the referenced response.
    """
    index = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    referenced_ids = index.select("refers_to_record").dropna().distinct()
    responses = materialize(
        index.select(
            col("record_id").alias("refers_to_record"), "page_id", "payload_bytes"
        )
        .groupBy("refers_to_record")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
        .join(referenced_ids, "refers_to_record", "left_semi")
    )
    resolved = skew_safe_join(
        index.dropna(subset=["refers_to_record"]),
        responses,
        ["refers_to_record"],
        "record_id",
    )
    revisits = resolved.withColumn("payload_bytes", col("full_bytes")).drop(
        "full_bytes"
    )
    return index.where(col("refers_to_record").isNull()).unionByName(
        revisits, allowMissingColumns=True
    )
