"""WARC archives of pages, and their normal form for random access.

Some writers compress a whole archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, rewrites every record
as a gzip member of its own and lists their offsets beside the archive. Records
pass through in chunks, so an archive of any size needs little memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.plans.writes import run_folder, write_table

CHUNK = 1 << 20
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """An HTTP response, or a revisit that gives its headers alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header lines up to the empty one, raw and by lower-cased name."""
    raw = b""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw += line
    fields = (line.partition(":") for line in raw.decode("utf-8", "replace").splitlines()[1:])
    return raw + line, {name.strip().lower(): value.strip() for name, _, value in fields}


def normalise(source: BinaryIO, archive: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copies the records of a gzip stream as one member each; yields their offsets and sizes."""
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            raw, headers = read_headers(stream)
            if not raw:
                return
            if not headers:
                continue
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            size = archive.write(packer.compress(raw))
            left = int(headers["content-length"]) + 4
            while left:
                chunk = stream.read(min(left, CHUNK))
                if not chunk:
                    raise EOFError("the archive ends inside a record")
                left -= len(chunk)
                size += archive.write(packer.compress(chunk))
            size += archive.write(packer.flush())
            yield offset, size
            offset += size


def read_record(member: bytes) -> tuple[int, int, str, str, int | None]:
    """Page, payload size and digest, type and the page referred to, of one gzip member."""
    stream = io.BytesIO(gzip.decompress(member))
    _, record = read_headers(stream)
    _, response = read_headers(stream)
    page_id = int(record["warc-record-id"][len("<urn:page:") : -1])
    if record["warc-type"] == "revisit":
        refers_to = int(record["warc-refers-to"][len("<urn:page:") : -1])
        return page_id, int(response["content-length"]), record["warc-payload-digest"][5:], "revisit", refers_to
    payload = stream.read(int(response["content-length"]))
    return page_id, len(payload), payload_digest(payload), "response", None


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Writes every page to archives of one gzip stream each; returns their (archive).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others refer to it. Tasks write files under
    new names, and only those of finished tasks are listed.
    """
    payloads = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                            F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    latest = payloads.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"))
    referred = payloads.join(latest, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                    out.write(packer.compress(page_record(row.page_id, row.url, row.payload, refers_to, date)))
            out.write(packer.flush())
        yield pd.DataFrame({"archive": [name]})

    # Ids are carried as text, since pandas would turn a column of numbers and nulls into floats.
    referred = referred.withColumn("refers_to", F.col("refers_to").cast("string"))
    return write_table(referred.mapInPandas(write, "archive string"), f"{folder}-list")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrites the listed archives with a member per record and an offset index beside each."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, old = fs.FileSystem.from_uri(source)
        new = fs.FileSystem.from_uri(target)[1]
        files.create_dir(new)
        for batch in batches:
            for archive in batch["archive"]:
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (files.open_input_stream(f"{old}/{archive}", compression=None) as stream,
                      files.open_output_stream(f"{new}/{name}", compression=None) as out,
                      files.open_output_stream(f"{new}/{name}.idx", compression=None) as index):
                    for offset, size in normalise(stream, out):
                        index.write(f"{offset}\t{size}\n".encode())
                yield pd.DataFrame({"archive": [name]})

    return write_table(_spread(archives).mapInPandas(rewrite, "archive string"), f"{target}-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of normalised archives, read one by one through their indexes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch["archive"]:
                rows = []
                with (files.open_input_file(f"{root}/{archive}") as data,
                      files.open_input_stream(f"{root}/{archive}.idx", compression=None) as index):
                    for line in io.TextIOWrapper(index):
                        offset, size = map(int, line.split())
                        rows.append(read_record(data.read_at(size, offset)))
                frame = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield frame.astype({"refers_to": "Int64"})

    return _spread(archives).mapInPandas(read, RECORDS)


def _spread(archives: DataFrame) -> DataFrame:
    """One archive to a task, as far as there are tasks."""
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "archive")


def archive_pages(pages: DataFrame, **columns: str) -> DataFrame:
    """Writes pages to archives, normalises these and reads all records back.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to), one
    row per row of ``pages``; size and digest are those of the full payload. A
    null page has an empty payload. Rows that repeat the largest id of a payload
    are all responses. An empty table gives no rows.
    """
    folder = run_folder(pages.sparkSession, "warc")
    single = write_archives(pages, f"{folder}/single", **columns)
    members = normalise_archives(single, f"{folder}/single", f"{folder}/members")
    return read_archives(members, f"{folder}/members")
