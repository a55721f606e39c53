"""Write crawled pages to WARC archives and read them back as a table of chunks.

Payloads of any size pass through in pieces: the writer compresses a record
piece by piece, and the reader yields one row for every ``CHUNK`` bytes, keyed
by record id and chunk number, with the digest of all bytes so far. Neither
ever holds a second copy of a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.passages import given_id, id_column
from authorlens.llm.storage import stored
from authorlens.operators.joins import split_skew
from authorlens.sources.sinks import ensure_checkpoint_dir
from authorlens.sources.tables import table_path

CHUNK = 1 << 20
LEAST_SHARED = 100      # bytes from which an equal payload is stored only once
URN = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = "record_id long, chunk long, record_type string, refers_to long, payload_bytes long, payload_digest string, last boolean, data binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record_head(page_id: int, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP header lines of a record; a revisit has no payload behind them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{URN}{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (size if refers_to is None else 0)}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` to compressed archives in ``folder``; returns their file names.

    Of equal payloads of ``LEAST_SHARED`` bytes and more, the one with the
    least id is stored and the others refer to it. A null payload counts as
    empty, a null id sorts last, and rows that repeat an id are each stored.
    A task that is run again writes a new file, and only files in the result
    belong to the archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(id_column(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    rows = split_skew(rows, firsts.drop("n"), "digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        system, root = open_folder(folder)
        system.create_dir(root)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                columns = (batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))
                for page_id, url, value, digest, refers_to in zip(*columns):
                    body = memoryview(value.as_buffer()) if value.as_buffer() else memoryview(b"")
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(record_head(page_id.as_py(), url.as_py(), digest.as_py(), len(body), refers_to.as_py(), date)))
                    for at in range(0, 0 if refers_to.is_valid else len(body), CHUNK):
                        out.write(member.compress(body[at:at + CHUNK]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    return stored(rows.select("id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string"))


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    out = {}
    while (line := stream.readline().decode().strip()):
        name, _, value = line.partition(":")
        out[name.lower()] = value.strip()
    return out


def record_chunks(stream) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` for every record of an open archive; an empty payload has one empty chunk."""
    while stream.readline():
        head = _fields(stream)
        stream.readline()
        size = int(_fields(stream)["content-length"])
        number = lambda field: int(head[field].strip("<>").removeprefix(URN)) if field in head else None
        keys = number("warc-record-id"), head["warc-type"], number("warc-refers-to")
        if keys[1] == "revisit":
            yield keys[0], 0, *keys[1:], size, head["warc-payload-digest"].removeprefix("sha256:"), True, b""
        else:
            digest, seen, chunk = hashlib.sha256(), 0, 0
            while seen < size or not chunk:
                data = stream.read(min(CHUNK, size - seen))
                if seen + len(data) < size and not data:
                    raise EOFError(f"record {keys[0]} ends after {seen} of {size} bytes")
                digest.update(data)
                seen += len(data)
                yield keys[0], chunk, *keys[1:], seen, digest.hexdigest(), seen == size, data
                chunk += 1
            if head["warc-payload-digest"] != f"sha256:{digest.hexdigest()}":
                raise ValueError(f"record {keys[0]} does not match its digest")
        stream.readline()
        stream.readline()


def read_archives(files: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Table of payload chunks: record id, chunk number, bytes and digest up to its end, and whether it is the last.

    ``files`` holds the names of archives in ``folder``. ``with_data`` false
    leaves the payload bytes out. A revisit is one row with the size and
    digest of the payload that it refers to.
    """
    schema = pa.schema([("record_id", pa.int64()), ("chunk", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()), ("data", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None, buffer_size=CHUNK) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for *keys, data in record_chunks(stream):
                        rows.append((*keys, data if with_data else None))
                        size += len(data) if with_data else 100
                        if size >= CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    chunks = files.repartition(max(1, files.count())).mapInArrow(read, CHUNK_SCHEMA)
    return chunks.withColumns({c: given_id(c) for c in ("record_id", "refers_to")})


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder beside the session's checkpoints and report what can be read back."""
    folder = f"{ensure_checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    files = write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return read_archives(files, folder, with_data=False).filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
