"""Web archives (WARC 1.1): a writer and a sequential reader.

Every record is a gzip member of its own.  The reader takes an archive in
blocks, decompresses it bit by bit, frames each record by its content length
and checks the digests, so it holds one record at a time.  Archives are
written by the executors below the cluster's shared folder; a table lists the
files that finished tasks have written, and only those are read.  What an
attempt that failed has left is in no list.

Of records with equal payloads the one with the largest id is stored in full;
the others are ``revisit`` records that refer to it.  Payloads below a minimum
size are always stored.  Null payloads count as empty ones; null ids are
smaller than any other.  Rows equal in id and payload are each stored in full
when theirs is the largest id.  An empty table gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursa.llm.tables import written
from bursa.sources.workspace import run_dir

BLOCK = 1 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:record:"

RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _reference(record_id: int | None) -> str:
    return f"<{RECORD}{'' if record_id is None else record_id}>"


def _referred(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def encode_record(record_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member.  ``original`` is the record that a revisit refers to,
    None for a record stored in full."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {_reference(record_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        lines += [f"WARC-Refers-To: {_reference(original)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass")
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """Reads the bytes of one gzip member as they are asked for."""

    def __init__(self, pending: bytes, more: Callable[[], bytes]):
        self._unzip, self._more = zlib.decompressobj(31), more
        self._pending, self._ready = pending, bytearray()

    def _fill(self) -> bool:
        if self._unzip.eof:
            return False
        block = self._unzip.unconsumed_tail or self._pending or self._more()
        self._pending = b""
        if not block:
            raise ValueError("the archive ends inside a record")
        self._ready += self._unzip.decompress(block, BLOCK)
        return True

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self._ready.find(mark, seen)) < 0:
            seen = max(0, len(self._ready) - len(mark))
            if not self._fill():
                raise ValueError("a record has no end of header")
        return self.take(at + len(mark))

    def take(self, count: int) -> bytes:
        while len(self._ready) < count:
            if not self._fill():
                raise ValueError("a record is shorter than its content length")
        taken = bytes(self._ready[:count])
        del self._ready[:count]
        return taken

    def rest(self) -> bytes:
        """Ends the member; returns what follows it in the blocks read so far."""
        while self._fill():
            pass
        if self._ready:
            raise ValueError("a record is longer than its content length")
        return self._unzip.unused_data


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(read: Callable[[int], bytes]) -> Iterator[dict]:
    """The records of an archive, one by one.  ``read`` returns the next bytes
    of the file, none at its end.  A broken frame or a wrong digest raises."""
    pending = read(BLOCK)
    while pending:
        member = _Member(pending, lambda: read(BLOCK))
        fields = _fields(member.until(b"\r\n\r\n"))
        block = member.take(int(fields["content-length"]))
        if member.take(4) != b"\r\n\r\n":
            raise ValueError("a record has no end mark")
        pending = member.rest() or read(BLOCK)
        if fields["warc-block-digest"] != "sha1:" + sha1_base32(block):
            raise ValueError(f"the block of {fields['warc-record-id']} doesn't match its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, full = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
        size = int(_fields(http)["content-length"])
        if full and (digest != sha1_base32(payload) or size != len(payload)):
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
        yield {
            "record_id": _referred(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "payload_digest": digest,
            "payload_bytes": size,
            "refers_to": _referred(fields.get("warc-refers-to")),
            "payload": payload if full else None,
        }


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "2025-01-01T00:00:00Z",
    smallest: int = 0,
) -> DataFrame:
    """Writes every row as a record, one archive per task.  Returns the list of
    archives: path and number of records."""
    held = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    equal = held.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
    equal = written(equal.where("copies > 1").select(F.col("digest").alias("known"), "original"), "equal_payloads")
    revisits = (F.col("digest") == F.col("known")) & (F.octet_length("payload") >= smallest)
    original = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original")
    records = held.join(equal, revisits, "left").select("id", "url", "payload", original)
    folder = run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, count, out = None, 0, None
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                for record in batch.slice(lo, 64).to_pylist():
                    if out is None:
                        store, root = fs.FileSystem.from_uri(folder)
                        store.create_dir(root, recursive=True)
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(encode_record(record["id"], record["url"], record["payload"], record["original"], date))
                    count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return written(records.mapInArrow(write, "path string, records long"), "archive_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives whose ``path`` is listed, see RECORDS."""
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.dataType.simpleString()]) for f in RECORDS])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream.read):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInArrow(read, RECORDS)
