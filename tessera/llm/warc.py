"""WARC archives of web pages: written as plain gzip files, then made readable at any record.

A gzip file that holds one stream from end to end can only be read from its start. The normaliser inflates such a file
once, writes every record again as a gzip member of its own, and notes where each member lies. With that index, any record
is read without those before it, and many tasks can share one archive. Members one after another are still a gzip file.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import work_path
from tessera.sources.tables import read_table

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is this large
READ_BYTES = 1 << 24     # of payloads in one batch of rows
INDEX = "archive string, offset long, length long, record_type string, record_id string, refers_to string, target_uri string, payload_digest string"
_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
           "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}


# ---- writing plain archives ----------------------------------------------------------------------

def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, first): the smallest id of every payload that several pages share, if it has ``least_bytes`` or more."""
    long_ones = pages.where(F.octet_length("payload") >= least_bytes)
    return (long_ones.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.min("id").alias("first"), F.count("*").alias("k"))
            .where("k > 1 and first is not null").drop("k"))


def _field(name: str, value: Column) -> Column:
    """A header line, null without a value. White space would end the line or the value."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\s\p{Cntrl}]", "%20"))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 100) -> None:
    """Write a record per row into ``folder``, as gzip files of one stream each. A null payload counts as empty.

    Of pages with the same payload of at least ``least_bytes`` bytes, that with the smallest id is stored in full, as
    ``response``; others become ``revisit`` records, which refer to it. Rows that repeat that id are stored in full too.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[uri_col].alias("uri"), F.coalesce(pages[payload_col], F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.join(stored(first_copies(rows, least_bytes), "first_copies"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("id"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"), _field("WARC-Target-URI", F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first")))),
        F.lit("Content-Type: application/http;msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # Spark ends every row with one line break; a record ends with two.
    lines = rows.select(F.concat(header, F.lit("\r\n\r\n"), block, F.lit("\r\n")))
    lines.write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


# ---- normalising ---------------------------------------------------------------------------------

def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, for use in tasks, and the path there."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _header(record: bytes | bytearray, start: int, end: int) -> dict[str, str]:
    """Field names, in lower case, and values of the header lines between two places."""
    lines = bytes(record[start:end]).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _whole_records(stream: bytearray) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and bytes of the complete records at the start of ``stream``, which are taken off it."""
    at = 0
    while (end := stream.find(b"\r\n\r\n", at)) >= 0:
        header = _header(stream, at, end)
        if not stream.startswith(b"WARC/", at) or not header.get("content-length", "").isdigit():
            raise ValueError(f"no WARC record starts with {bytes(stream[at:at + 40])!r}")
        after = end + 4 + int(header["content-length"]) + 4
        if after > len(stream):
            break
        yield header, bytes(stream[at:after])
        at = after
    del stream[:at]


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the gzip archives in ``source`` with a member per record; return the index of offsets, stored beside them.

    Every file is inflated once, from start to end, with no more than a record in memory. Files named in the index are complete;
    one left by a lost task is in no index. Archives that already have members are fine as well. A file that ends
    within a record, or holds something else, is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    archives = f"{folder}/archives"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = shared_files(archives)
        files.create_dir(base, recursive=True)
        stream, source_file, name, target = bytearray(), None, None, None
        for batch in batches:
            found = []
            for file, line in zip(batch["file"].to_pylist(), batch["line"], strict=True):
                if file != source_file and stream:
                    raise ValueError("an archive ends within a record")
                source_file = file
                stream += line.as_buffer()
                stream += b"\n"
                if not stream.endswith(b"\r\n\r\n"):
                    continue
                for header, record in _whole_records(stream):
                    if target is None or target.tell() >= ARCHIVE_BYTES:
                        if target is not None:
                            target.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        target = files.open_output_stream(f"{base}/{name}", compression=None)
                    member, offset = gzip.compress(record, 6, mtime=0), target.tell()
                    target.write(member)
                    found.append({"archive": name, "offset": offset, "length": len(member)}
                                 | {column: header.get(field.lower()) for column, field in _FIELDS.items()})
            yield pa.RecordBatch.from_pylist(found, schema=_INDEX_SCHEMA)
        if stream:
            raise ValueError("an archive ends within a record")
        if target is not None:
            target.close()

    index = lines.mapInArrow(run, INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


_INDEX_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in INDEX.split(", "))])


# ---- reading -------------------------------------------------------------------------------------

def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The rows of ``index`` with ``payload_bytes`` and ``payload``, each read at its place in the archives of ``folder``.

    A revisit has no payload of its own (null), but the length of the one it refers to.
    """
    archives = f"{folder}/archives"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = shared_files(archives)
        name, archive = None, None
        for batch in batches:
            start, sizes, payloads = 0, [], []
            for row, (file, offset, length) in enumerate(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True)):
                if file != name:
                    name, archive = file, files.open_input_file(f"{base}/{file}")
                archive.seek(offset)
                record = gzip.decompress(archive.read(length))
                http = record.index(b"\r\n\r\n") + 4
                body = record.index(b"\r\n\r\n", http) + 4
                sizes.append(int(_header(record, http, body - 4)["content-length"]))
                payloads.append(None if batch["record_type"][row].as_py() == "revisit" else record[body:-4])
                if row + 1 == batch.num_rows or sum(map(len, filter(None, payloads))) >= READ_BYTES:
                    part = batch.slice(start, row + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
                                                     names=[*part.schema.names, "payload_bytes", "payload"])
                    start, sizes, payloads = row + 1, [], []

    return index.mapInArrow(run, index.select("*").schema.add("payload_bytes", "long").add("payload", "binary"))


def page_number(urn: str) -> Column:
    """The page id in a record id, null if the page had none."""
    return F.url_decode(F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit(""))).cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report every record as it is read back.

    A payload whose digest differs from the one in its header is an error.
    """
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    write_archives(read_table(spark, data_dir, "pages"), f"{folder}/plain")
    records = read_records(normalise(spark, f"{folder}/plain", folder), folder)
    noted, found = F.substring_index("payload_digest", ":", -1), F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged record "), "record_id"))
    return records.select(
        page_number("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull() | (found == noted), noted).otherwise(damaged).alias("payload_digest"),
        "record_type", page_number("refers_to").alias("refers_to"))
