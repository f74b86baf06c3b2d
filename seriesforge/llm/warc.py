"""Write WARC archives, normalise them for random access, and read records by offset.

A single-stream gzip archive is not splittable, so one task must read it sequentially. Normalisation
decompresses it once and writes each record as a separate gzip member, with a sidecar offset index.
The result is still a valid ``.warc.gz``, but any task can read any of its records.

Tasks open archives through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
"""

import io
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesforge.llm.batches import BATCH_BYTES
from seriesforge.llm.skew import lookup_join
from seriesforge.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    open_decompressed,
    members,
    read_header,
)
from seriesforge.workspace import materialise

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_SUMMARY_SCHEMA = "source string, archive string, records long, damage string"
_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, block binary"
)
_BYTES_PER_TASK = 64 << 20
# The RFC 4648 base32 alphabet and the corresponding digits expected by Spark's conv().
_BASE32_ALPHABET = "abcdefghijklmnopqrstuvwxyz234567"
_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to gzip files in a new directory.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the highest ID gets the response record and lower IDs get revisit records.
    Duplicate rows produce duplicate records, rows with a null ID are written as responses, and
    other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = payloads.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("count")
    )
    duplicates = materialise(duplicates.where("count > 1"))

    records = lookup_join(
        payloads, duplicates.drop("count"), ["content"], ["page_id"], "left"
    )
    (
        records.select(_format_record(crawled_at or datetime.now(UTC)))
        .write.option("zlib.compress.level", "BEST_SPEED")
        .text(output_dir, compression="gzip", lineSep=RECORD_END.decode())
    )


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all archives under ``source`` to ``target``, each with a sidecar ``.idx`` file.

    Inputs may be uncompressed, single-stream gzip or multi-member gzip. Returns one row per
    non-empty archive: ``source``, ``archive``, ``records`` and ``damage``. For a corrupt archive,
    records before the error are kept. Each task buffers one compressed record at a time, and files
    are renamed into place only when complete, so task retries and reruns are idempotent.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    stem = regexp_extract("path", r"([^/.]*)[^/]*$", 1)
    file_name = concat(stem, lit("-"), left(md5("path"), lit(16)), lit(".warc.gz"))
    target = _create_folder(spark, target)
    schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalise_archive(row["path"], target, row["name"])
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, schema)

    return materialise(
        files_df.select("path", file_name.alias("name")).mapInArrow(
            normalise_partition, _SUMMARY_SCHEMA
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``record_type``, ID and ``url``."""
    sidecars = spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    archive_path = concat(lit(f"{_qualify_path(spark, archive_dir)}/"), "file")
    return sidecars.select(archive_path.alias("archive"), "*").drop("file")


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch each indexed record's ``headers`` (keyed by lower-case name) and content ``block``.

    Records are range-partitioned by archive and offset so a large archive is read in parallel.
    """
    locations = index_df.select("archive", "offset", "length")
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / _BYTES_PER_TASK))
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in _fetch_records(
            location for batch in batches for location in batch.to_pylist()
        ):
            buffer.append(record)
            buffer_size += len(record["block"]) + sum(
                map(len, record["headers"].values())
            )
            if buffer_size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    partitioned_df = locations.repartitionByRange(num_partitions, "archive", "offset")
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Parse response and revisit records into pages.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    and the full payload's ``payload_bytes`` and hex SHA-1 ``payload_digest``. The last two are
    computed for responses and read from headers for revisits, where the digest is null unless it
    is a base16 or base32 SHA-1. IDs are null for third-party archives.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    def parse_page_id(header_name: str) -> Column:
        return regexp_extract(
            get_header(header_name), r"^<urn:page:(-?\d+):", 1
        ).try_cast("long")

    block = col("block").cast("string")
    is_response = get_header("warc-type") == "response"
    http_header = substring_index(block, RECORD_END.decode(), 1)
    payload_start = octet_length(http_header) + len(RECORD_END) + 1
    payload = substring("block", payload_start, length("block"))
    content_length = regexp_extract(http_header, r"(?im)^content-length: *(\d+)", 1)
    declared_bytes = content_length.try_cast("long")
    declared_digest = _digest_to_hex(get_header("warc-payload-digest"))
    return records.where(get_header("warc-type").isin("response", "revisit")).select(
        parse_page_id("warc-record-id").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        when(is_response, payload).alias("payload"),
        when(is_response, length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def _digest_to_hex(labelled_digest: Column) -> Column:
    """Convert a SHA-1 digest header to lower-case hex. Most crawlers write it in base32."""
    digest = regexp_extract(lower(labelled_digest), r"^sha-?1:(\w+)$", 1)
    digits = translate(digest, _BASE32_ALPHABET, _BASE32_DIGITS)
    # Convert in 40-bit chunks: 8 base32 digits become 10 hex digits.
    hex_chunks = (
        lpad(conv(digits.substr(pos, 8), 32, 16), 10, "0") for pos in range(1, 33, 8)
    )
    return when(digest.rlike("^[0-9a-f]{40}$"), digest).when(
        digest.rlike("^[a-z2-7]{32}$"), lower(concat(*hex_chunks))
    )


def _format_record(crawled_at: datetime) -> Column:
    """Format a page as a WARC record without the trailing CRLFs. Null headers are omitted."""
    digest = sha1("payload")
    payload_size = length("payload")
    is_revisit = col("page_id") < col("response_id")

    def format_record_id(id_col: str) -> Column:
        return format_string("<urn:page:%s:%s>", id_col, digest)

    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_size,
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": lit(f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id("response_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_header) + octet_length(body)).cast(
            "string"
        ),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *lines, lit(""), concat(http_header, body)
    )


def _normalise_archive(source: str, target: str, file_name: str) -> dict:
    source_fs, source_path = _resolve_file_system(source)
    target_fs, target_dir = _resolve_file_system(target)
    # Spark's readers skip names that start with an underscore.
    temp_path = f"{target_dir}/_{uuid.uuid4().hex}"
    with (
        source_fs.open_input_stream(source_path, compression=None) as source_stream,
        target_fs.open_output_stream(temp_path, None, BATCH_BYTES) as archive,
        target_fs.open_output_stream(
            f"{temp_path}-index", None, BATCH_BYTES
        ) as sidecar,
    ):
        count, error = _copy_records(
            open_decompressed(source_stream), archive, sidecar, file_name
        )
    target_fs.move(temp_path, f"{target_dir}/{file_name}")
    target_fs.move(f"{temp_path}-index", f"{target_dir}/{file_name}.idx")
    return {
        "source": source,
        "archive": f"{target}/{file_name}",
        "records": count,
        "damage": error,
    }


def _copy_records(
    stream: BinaryIO, archive: BinaryIO, sidecar: BinaryIO, file_name: str
) -> tuple[int, str | None]:
    count = offset = 0
    try:
        for headers, member in members(stream):
            entry = {
                "file": file_name,
                "offset": offset,
                "length": len(member),
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
            }
            archive.write(member)
            sidecar.write(f"{json.dumps(entry)}\n".encode())
            count, offset = count + 1, offset + len(member)
    except CorruptArchiveError as exc:
        return count, str(exc)
    return count, None


def _fetch_records(locations: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_locations in groupby(
        locations, lambda location: location["archive"]
    ):
        file_system, path = _resolve_file_system(archive)
        with file_system.open_input_file(path) as file:
            reader = io.BufferedReader(file, BATCH_BYTES)
            for location in archive_locations:
                reader.seek(location["offset"])
                record = io.BytesIO(
                    zlib.decompress(reader.read(location["length"]), wbits=31)
                )
                headers = read_header(record)[1]
                block = record.read(int(headers["content-length"]))
                yield location | {"headers": headers, "block": block}


def _resolve_file_system(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, _, rest = hadoop_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _create_folder(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return _qualify_path(spark, folder)
