"""Write pages to WARC archives, make the archives seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. Normalisation decompresses that stream
once, writes each record as a separate gzip member, and lists the members in a sidecar index. Any record can then be
fetched with one range read, and an archive can be split across tasks.

Tasks stream the archives through Arrow file systems (a shared mount, HDFS, S3, GCS or Azure). Files are moved to their
final path only once complete, so a failed task never leaves a partially written archive.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_hexdigest

from quotemarket.llm.warc_records import (
    RecordContent,
    build_page_record,
    read_content,
    read_header,
    read_body_chunks,
)
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.sources.files import write_and_reload
from quotemarket.sources.storage import Storage

# Roll over to a new archive once the uncompressed records reach this size.
ARCHIVE_BYTES = 2**29
INDEX_SUFFIX = ".idx"

# Pages with the same payload are salted across this many buckets to limit skew.
_NUM_SALTS = 1024
_COMPRESSION_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**24

_INDEX_SCHEMA = "offset bigint, length bigint, record_type string, record_id string, url string, payload_digest string"
_CONTENT_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint,"
    " payload_digest string, intact boolean"
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, least_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder, with one gzip stream per archive.

    Returns each archive's ``path`` and number of ``records``. Only these archives are valid; a failed task may leave
    orphans. Payloads of at least ``least_revisit_bytes`` are deduplicated: rows with the highest ID become responses
    (so an exact duplicate row is written twice) and the rest become revisits. Null IDs sort lowest. Null HTML becomes
    an empty payload, a null or empty URL becomes ``about:blank``, and pages are never truncated. Empty input produces
    no archives.
    """
    pages = pages.selectExpr(
        "bigint(page_id) as page_id", "url", "binary(coalesce(html, '')) as payload"
    )
    pages = pages.withColumn(
        "cell", struct(unhex(sha2("payload", 256)).alias("content"), _salt_column())
    )
    originals = _find_original_pages(
        pages.where(length("payload") >= least_revisit_bytes)
    )
    pages_to_write = pages.join(
        checkpoint_join_side(originals), "cell", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original.page_id, null, original) as original",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_partition, _archive_folder(pages.sparkSession, folder), date
    )
    return write_and_reload(
        pages_to_write.mapInArrow(write_fn, "path string, records bigint"),
        f"{folder}/listing.parquet",
    )


def _salt_column() -> Column:
    return pmod(xxhash64("page_id", "url"), lit(_NUM_SALTS)).alias("salt")


def _find_original_pages(pages: DataFrame) -> DataFrame:
    """Return the ``original`` page for each salted join key (``cell``) of a duplicated payload."""
    by_salted_key = pages.groupBy("cell").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    by_payload = by_salted_key.groupBy("cell.content").agg(
        F.max("original").alias("original"),
        F.sum("n").alias("n"),
        collect_list("cell").alias("cells"),
    )
    return by_payload.where("n > 1").select(explode("cells").alias("cell"), "original")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder without opening any."""
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("_metadata.file_path").alias("path"))


def normalise_archives(
    archives: DataFrame, folder: str, salvage: bool = False
) -> DataFrame:
    """Rewrite the archive at each ``path`` URI to a new folder, with one gzip member per record and a sidecar index.

    The input may be single-stream gzip, multi-member gzip, or uncompressed. Record order and bytes are preserved, and
    only one compressed record is held in memory at a time. Returns ``source``, the new ``path``, ``records`` and
    ``damage``. A corrupt archive raises unless ``salvage`` is set, which keeps the records before the corruption and
    reports the error in ``damage``. Null and duplicate paths are skipped, and an empty archive produces an empty one.
    """
    sources = archives.select("path").dropna().distinct()
    normalise_fn = partial(
        _normalise_partition, _archive_folder(archives.sparkSession, folder), salvage
    )
    schema = "source string, path string, records bigint, damage string"
    return write_and_reload(
        sources.repartition(sources.count() or 1).mapInArrow(normalise_fn, schema),
        f"{folder}/listing.parquet",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: one row per record with its ``path``, ``offset``, ``length`` and metadata."""
    reader = spark.read.options(
        mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    )
    entries = reader.json(folder, _INDEX_SCHEMA)
    index_path = col("_metadata.file_path")
    return entries.select(
        left(index_path, length(index_path) - len(INDEX_SUFFIX)).alias("path"), "*"
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch only the records referenced by the given ``read_index`` rows, with the columns of ``RecordContent``."""
    fetch_fn = partial(
        _fetch_partition, to_arrow_schema(StructType.fromDDL(_CONTENT_SCHEMA))
    )
    return index.select("path", "offset", "length").mapInArrow(
        fetch_fn, _CONTENT_SCHEMA
    )


def _archive_folder(spark: SparkSession, folder: str) -> str:
    return Storage(spark).uri(f"{folder}/archives")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing and move it to ``uri`` if the block succeeds."""
    fs, path = _resolve_filesystem(uri)
    parent = path.rpartition("/")[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (build_page_record(**page, date=date) for page in pages)
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
        count = size = 0
        with _open_atomic_output(path) as archive:
            for record in chain([first_record], records):
                archive.write(compressor.compress(record))
                count, size = count + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    break
            archive.write(compressor.flush())
        yield pa.record_batch({"path": [path], "records": [count]})


def _normalise_partition(
    folder: str, salvage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (source for batch in batches for source in batch["path"].to_pylist()):
        # The output path and contents depend only on the source, so task retries are idempotent.
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        path = f"{folder}/{xxh3_64_hexdigest(source.encode())}-{stem}.warc.gz"
        count, offset, error_message = 0, 0, None
        with _open_atomic_output(
            path + INDEX_SUFFIX
        ) as index_file, _open_atomic_output(path) as archive:
            try:
                for metadata, member in _members(source):
                    archive.write(member)
                    index_file.write(
                        json.dumps(
                            {"offset": offset, "length": len(member), **metadata}
                        ).encode()
                        + b"\n"
                    )
                    count, offset = count + 1, offset + len(member)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not salvage:
                    raise ValueError(
                        f"{source} is damaged after {count} records: {error}"
                    ) from error
                error_message = str(error)
        manifest_row = {
            "source": [source],
            "path": [path],
            "records": [count],
            "damage": pa.array([error_message], pa.string()),
        }
        yield pa.record_batch(manifest_row)


def _members(source: str) -> Iterator[tuple[dict, bytes]]:
    """Yield the index metadata and a gzip member for each record in an archive."""
    fs, path = _resolve_filesystem(source)
    with fs.open_input_file(path) as file:
        stream = io.BufferedReader(file, _BUFFER_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        while header := read_header(stream):
            compressor, fields = (
                zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS),
                header.fields,
            )
            member = (
                b"".join(
                    map(
                        compressor.compress,
                        chain([header.raw], read_body_chunks(stream, header)),
                    )
                )
                + compressor.flush()
            )
            metadata = {
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
            }
            yield metadata | {
                "url": fields.get("warc-target-uri"),
                "payload_digest": header.payload_digest,
            }, member


def _fetch_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for content in _read_indexed_records(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        rows.append(content._asdict())
        size += len(content.payload or b"") + len(content.url or "") + 512
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_indexed_records(entries: Iterator[dict]) -> Iterator[RecordContent]:
    for uri, archive_entries in groupby(entries, itemgetter("path")):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            # Buffer reads so that adjacent records don't each need an object store request.
            archive = io.BufferedReader(file, _BUFFER_BYTES)
            for entry in archive_entries:
                archive.seek(entry["offset"])
                yield read_content(
                    io.BytesIO(
                        zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                    )
                )
