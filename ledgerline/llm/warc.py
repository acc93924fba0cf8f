"""Web archives: a deterministic sharded WARC writer, and a reader that checks digests.

Records are range-sorted, and each task writes its range to gzip files that it closes at a given compressed size.
A file is written under a temporary name and renamed when complete; the manifest, written last, lists the files
that count. Names depend on the range and position only, so a task that runs again replaces its own files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.joins import bounded_broadcast

# Compressed bytes after which a file is closed.
FILE_BYTES = 64 << 20
# Uncompressed payload bytes of one task's range.
RANGE_BYTES = 256 << 20
RESPONSE, REVISIT = "response", "revisit"
_RECORD = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
            "file string")


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1 of ``data``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _identifier(page_id: int | None) -> str:
    return f"<{_RECORD}{'' if pd.isna(page_id) else int(page_id)}>"


def _page(identifier: str | None) -> int | None:
    number = identifier.strip("<>").removeprefix(_RECORD) if identifier else ""
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of the response only."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = {"WARC-Type": REVISIT if revisit else RESPONSE, "WARC-Record-ID": _identifier(page_id), "WARC-Date": date, "WARC-Target-URI": target,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Refers-To": _identifier(refers_to), "WARC-Profile": _PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (UTF-8 of ``html``; null: empty) and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest page_id is the response,
    and the others refer to it. Rows that repeat that page_id, or have none, are responses as well.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("last_page"), F.count("*").alias("n"))
    # Few payloads repeat; while their list is small, no page has to be shuffled for it.
    shared = bounded_broadcast(staged(first.where("n > 1").select(F.col("sha").alias("shared_sha"), "last_page"), "shared_payloads"))
    joined = rows.join(shared, F.col("sha") == F.col("shared_sha"), "left")
    return joined.select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("last_page"), F.col("last_page")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in ``folder``, a new folder on shared storage.

    Records are sorted by URL and page_id. Returns the manifest (``file``, ``records``, ``bytes``), which is also
    written to ``folder/manifest``. Control characters and spaces in a URL are percent-encoded. No pages, no files.
    """
    rows = with_revisits(pages, least_bytes)
    size = pages.agg(F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()[0]
    ranges = max(size // RANGE_BYTES + 1, pages.sparkSession.sparkContext.defaultParallelism)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        part, number, out, done = TaskContext.get().partitionId(), 0, None, []

        def close() -> None:
            nonlocal out, number
            if out:
                size = out.tell()
                out.close()
                name = f"part-{part:06d}-{number:05d}.warc.gz"
                filesystem.move(temporary, f"{root}/{name}")
                done.append((name, records, size))
                out, number = None, number + 1

        for frame in frames:
            for page_id, url, payload, refers_to in frame[["page_id", "url", "payload", "refers_to"]].itertuples(index=False):
                if out is None:
                    temporary, records = f"{root}/.{uuid.uuid4().hex}.tmp", 0
                    out = filesystem.open_output_stream(temporary, compression=None)
                out.write(_member(record(page_id, url, bytes(payload), refers_to, date)))
                records += 1
                if out.tell() >= file_bytes:
                    close()
        close()
        yield pd.DataFrame(done, columns=["file", "records", "bytes"])

    ordered = rows.repartitionByRange(int(ranges), "url", "page_id").sortWithinPartitions("url", "page_id")
    manifest = ordered.mapInPandas(write, "file string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _members(stream: pyarrow.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one record each."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    data = stream.read(1 << 20)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(1 << 20)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple:
    """Fields of one record as in the reader's result, without the file. Raises where a digest doesn't match."""
    head, rest = member.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    http, payload = block.split(b"\r\n\r\n", 1)
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), None if fields["WARC-Type"] == REVISIT else payload)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files in a folder's manifest, in streams of one record at a time.

    ``payload`` is null for revisits, and for all records where ``payloads`` is false.
    """
    manifest = spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/manifest")
    files = manifest.count()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder)
        names = [part.split(" ")[0] for part in _RECORDS.split(", ")]
        for frame in frames:
            for name in frame["file"]:
                rows, size = [], 0
                with filesystem.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        row = parse(member)
                        rows.append((*row[:-1], row[-1] if payloads else None, name))
                        size += len(member) if payloads else 100
                        if size >= 16 << 20:
                            yield _frame(rows, names)
                            rows, size = [], 0
                yield _frame(rows, names)

    return manifest.select("file").repartition(max(1, files), "file").mapInPandas(read, _RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
