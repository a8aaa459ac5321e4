"""Web archives (WARC) of pages, with a two-level capture index for range reads.

Archives are written by Spark's own text writer, so a lost task leaves no half-written file behind: a record is
text, and its last line feed is the writer's line end.  The index sorts captures by
URL key with the host's labels reversed, packs them into compressed blocks and keeps each
block's first and last key beside it.  A search reads only the blocks whose range holds its keys,
searches them by bisection and then reads the records' byte ranges.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import new_folder, shuffles_freed, start

# Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
BLOCK_CAPTURES = 3000
# Records are read in stretches of about this many bytes of a file, and so many bytes by a task.
STRETCH_BYTES, TASK_BYTES = 8 << 20, 64 << 20
# Pages are written in this many shares, so that only one share's texts lie in shuffle files at a time.
SHARES = 4
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "url_key string, file string, offset long, length long"
_RECORD = ("page_id string, url string, record_type string, record_id string, refers_to_id string, "
           "payload_digest string, payload binary")


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z", folder: str | None = None) -> str:
    """Write one record per page and return the folder.

    The payload is the page's text in UTF-8, empty for NULL.  Of pages with equal payloads of at least
    REVISIT_BYTES bytes the one with the smallest id holds the payload; the others are
    revisit records that refer to it.  A page without an id is never referred to.  Each row is a
    record of its own, also where ids repeat.  ``date`` is the capture date of all records.
    """
    spark = start(pages.sparkSession)
    folder = folder or new_folder(spark, "warc")
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
    # Equal payloads are in one share.
    for share in range(SHARES):
        records = _records(rows.where(F.pmod(F.xxhash64("html"), F.lit(SHARES)) == share), date)
        with shuffles_freed(spark):
            records.write.mode("append" if share else "errorifexists").option("lineSep", "\n").text(folder)
    return folder


def _records(rows: DataFrame, date: str) -> DataFrame:
    """A record per row, in the column value; the first of equal payloads is looked for in these rows."""
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.col("first_id").isNotNull())
    return rows.select(_record(revisit, date).alias("value"))


def _record(revisit: Column, date: str) -> Column:
    """A whole record but for its last line feed."""
    def named(page: Column) -> Column:
        digest = F.sha2(F.concat_ws(" ", page.cast("string"), F.col("digest")), 256)
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))

    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    safe = lambda value: F.regexp_replace(value, "[\\x00-\\x20]", "%20")
    body = F.when(revisit, "").otherwise(F.col("html"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", named(F.col("id"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", safe(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), line("Page-ID", safe(F.col("id").cast("string"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", named(F.col("first_id"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body, F.lit("\r\n\r"))


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed, then port, path and query; scheme and fragment do not count."""
    host, slash, rest = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "", url.split("#")[0]).partition("/")
    name, colon, port = host.rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(name.split("."))) + colon + port + ")" + (slash or "/") + rest


def write_index(spark: SparkSession, archives: str, folder: str | None = None) -> DataFrame:
    """Index every record of the archives: one row per block with first_key, last_key and the packed captures."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                captures = list(_captures(path))
                for i in range(0, len(captures), 10_000):
                    yield pd.DataFrame(captures[i:i + 10_000], columns=["url_key", "file", "offset", "length"])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: list[list] = []
        for frame in frames:
            lines += frame.values.tolist()
            while len(lines) >= BLOCK_CAPTURES:
                yield _block(lines[:BLOCK_CAPTURES])
                lines = lines[BLOCK_CAPTURES:]
        if lines:
            yield _block(lines)

    folder = folder or new_folder(spark, "captures")
    # The salt spreads a URL captured very often over several ranges.
    captures = files.mapInPandas(scan, _CAPTURE)
    schema = "first_key string, last_key string, captures binary"
    with shuffles_freed(spark):
        (captures.repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
         .mapInPandas(pack, schema).write.parquet(folder))
    return spark.read.schema(schema).parquet(folder)


def _block(lines: list[list]) -> pd.DataFrame:
    return pd.DataFrame({"first_key": [lines[0][0]], "last_key": [lines[-1][0]], "captures": [zlib.compress(json.dumps(lines).encode())]})


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _captures(path: str) -> Iterator[tuple[str, str, int, int]]:
    """URL key and byte range of each record of a file, found by walking from header to header."""
    system, name = _open(path)
    with system.open_input_file(name) as raw:
        file = io.BufferedReader(raw, 1 << 20)
        offset = 0
        while header := _header(file):
            fields, size = header
            length = size + int(fields["content-length"]) + 4
            yield url_key(fields.get("warc-target-uri", "")), path, offset, length
            offset += length
            file.seek(offset)


def _header(file) -> tuple[dict[str, str], int] | None:
    """The next record's header fields and its size with the empty line after it."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        if line == b"\r\n":
            return fields, size
        name, colon, value = line.decode().partition(":")
        if colon:
            fields[name.lower()] = value.strip()
    return None


def find_captures(index: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """Captures of the given URLs, or all captures: url_key, file, offset and length."""
    keys = None if urls is None else sorted({url_key(u) for u in urls})
    if keys is not None:
        hit = F.lit(False)
        for key in keys:
            hit = hit | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
        index = index.where(hit)

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["captures"]:
                lines = json.loads(zlib.decompress(block))
                if keys is not None:
                    found = []
                    for key in keys:
                        at = bisect_left(lines, [key])
                        while at < len(lines) and lines[at][0] == key:
                            found.append(lines[at])
                            at += 1
                    lines = found
                if lines:
                    yield pd.DataFrame(lines, columns=["url_key", "file", "offset", "length"])

    return index.mapInPandas(unpack, _CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the captures' byte ranges: ids, URL, type and payload; a revisit has no payload of its own."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, group in frame.sort_values(["file", "offset"]).groupby("file"):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    rows = [_parsed(file.read_at(int(n), int(o))) for o, n in zip(group["offset"], group["length"])]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])

    # A task reads stretches of files from front to back. Captures are small, their records are not,
    # so the number of tasks follows the records' bytes.
    size = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return (captures.repartition(tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES)).mapInPandas(read, _RECORD))


def _parsed(record: bytes) -> tuple:
    fields, size = _header(io.BytesIO(record))
    payload = record[size:-4] if fields["warc-type"] == "response" else None
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return (fields.get("page-id"), fields.get("warc-target-uri"), fields["warc-type"], fields["warc-record-id"],
            fields.get("warc-refers-to"), digest, payload)
