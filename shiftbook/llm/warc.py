"""WARC archives: a writer and a splittable reader.

Every record is a gzip member of its own.  The reader cuts files into byte
ranges, one task each.  A task looks for the gzip magic in its range, takes a
candidate only if the member's first bytes decode to a WARC header, and owns
the records that start inside its range, reading the last one past its end.
So no index is needed and every record is read exactly once.

Archives lie in the shared checkpoint folder.  A retried task writes a file
of a new name, and only files that finished tasks report are read.

Defined cases: a null payload is empty; line breaks in a URL become spaces; of
rows that repeat an id and payload each is a record; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.common import saved, table
from shiftbook.sinks.storage import storage_root

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, "
          "payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def file_at(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``; ``file:/x`` is what Spark writes for ``file:///x``."""
    return fs.FileSystem.from_uri("file:///" + uri[5:].lstrip("/") if uri.startswith("file:") else uri)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record.  A revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": " ".join(uri.split()) if uri else None, "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write(records: DataFrame, folder: str) -> DataFrame:
    """Writes ``records(record_id, uri, payload, refers_to)`` to files in
    ``folder``, one for each task, and returns their ``path`` and ``length``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, length, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None and len(batch):
                store, path = file_at(name)
                store.create_dir(path.rpartition("/")[0])
                out = store.open_output_stream(path, compression=None)
            for record_id, uri, payload, refers_to in zip(batch["record_id"], batch["uri"], batch["payload"], batch["refers_to"]):
                length += out.write(record_bytes(record_id, uri, (payload or "").encode("utf-8", "surrogatepass"), refers_to, date))
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "length": [length]})

    return saved(records.select("record_id", "uri", "payload", "refers_to").mapInPandas(run, "path string, length long"))


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that hold a WARC record and begin in [start, end)."""
    data, base, at = b"", start, 0  # data holds the file from base on; all before at is done

    def more() -> bool:
        nonlocal data, base, at
        file.seek(base + len(data))
        got = file.read(CHUNK)
        data, base, at = data[at:] + got, base + at, 0
        return bool(got)

    while True:
        found = data.find(MAGIC, at)
        if found < 0:
            at = max(at, len(data) - len(MAGIC) + 1)
            if base + at >= end or not more():
                return
            continue
        at = found
        if base + at >= end:
            return
        unpacker, parts, fed, valid = zlib.decompressobj(31), [], 0, None
        while not unpacker.eof:
            if at + fed == len(data) and not more():
                break
            piece = data[at + fed:at + fed + (CHUNK if valid else 512)]
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error:
                break
            fed += len(piece)
            if valid is None and sum(map(len, parts)) >= 7:
                valid = b"".join(parts)[:7] == b"WARC/1."
                if not valid:
                    break
        if valid and unpacker.eof:
            yield b"".join(parts)
            at += fed - len(unpacker.unused_data)
        else:
            at += 1


def parse(record: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = [line.partition(": ") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:]]
    fields = {name.lower(): value for name, _, value in lines}
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, refers_to = fields["warc-type"], fields.get("warc-refers-to")
    if kind == "revisit":
        size = next(int(x[15:]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:"))
        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), sha1_base32(payload)
        if f"sha1:{digest}" != fields.get("warc-payload-digest", f"sha1:{digest}"):
            raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    return (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), refers_to and refers_to.strip("<>"),
            size, digest, payload)


def read(files: DataFrame, range_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """The records of ``files(path, length)``, read in ranges of ``range_bytes``."""
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        for batch in batches:
            for uri, start in zip(batch["path"], batch["start"]):
                store, path = file_at(uri)
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for member in members(file, start, start + range_bytes):
                        row = parse(member)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(member) if payloads else 200
                        if size > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    # Each range is a task's worth of work.  With a number given, Spark deals ranges out one by one and doesn't merge tasks.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(run, RECORD)


def with_revisits(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", payload_col: str = "html") -> DataFrame:
    """``pages`` with ``first``, the largest id among pages of the same payload;
    it is null for that page itself and for payloads under ``min_bytes``."""
    keyed = pages.withColumn("_payload", F.sha1(F.coalesce(F.col(payload_col), F.lit(""))))
    firsts = keyed.groupBy("_payload").agg(F.max(id_col).alias("first"))
    size = F.coalesce(F.octet_length(payload_col), F.lit(0))
    mine = F.when((size >= min_bytes) & ~F.col(id_col).eqNullSafe(F.col("first")), F.col("first"))
    return keyed.join(firsts, "_payload").withColumn("first", mine).drop("_payload")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC files, pages of equal content as revisits, and
    returns what reading the files gives."""
    pages = with_revisits(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = pages.select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), F.col("url").alias("uri"),
                           F.col("html").alias("payload"), name("first").alias("refers_to"))
    files = write(records, f"{storage_root(spark)}/archives/{uuid.uuid4().hex}")
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) AS bigint)")
    return read(files, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"),
        F.col("uri").alias("url"))
