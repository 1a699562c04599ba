"""WARC archives: write records with revisits for repeated payloads, read them splittably.

Every record is a gzip member of its own. Readers need no index: a task takes a
byte range, looks for gzip magic in it, accepts a place when the member there
decodes to a WARC header, and reads the records that begin inside its range,
the last of them beyond its end if need be.

Archives are read and written through ``pyarrow.fs``, which takes the URIs of
shared stores. Null payloads are empty. A record's id and address may be null.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
SPLIT_BYTES = 32_000_000
READ_BYTES = 1 << 16
MIN_REVISIT_BYTES = 1_000  # shorter payloads are cheaper to repeat than to look up
ID_PREFIX = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones with one slash."""
    return fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def plan_revisits(pages: DataFrame, id_col: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id that holds an equal payload, null where that is the page itself.

    A column of that name is replaced.

    Only digests are grouped, with partial sums on the map side; a digest shared
    by very many pages is left to Spark's adaptive split of skewed joins.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    keyed = pages.select(F.struct(*(c for c in pages.columns if c != "refers_to")).alias("page"), F.when(F.octet_length(body) >= min_bytes, F.sha1(body)).alias("digest"))
    own_id = F.col("page").getField(id_col)
    copies = keyed.filter("digest IS NOT NULL").groupBy("digest").agg(F.max(own_id).alias("first"), F.count("*").alias("n"))
    joined = keyed.join(copies.filter("n > 1"), "digest", "left")
    return joined.select("page.*", F.when(~F.col("first").eqNullSafe(own_id), F.col("first")).alias("refers_to"))


def record_bytes(record_id, uri, payload: bytes, refers_to) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, with the payload's length, and no payload."""
    import hashlib

    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Payload-Digest: sha1:{digest}"]
    if record_id is not None:
        head.append(f"WARC-Record-ID: <{ID_PREFIX}{record_id}>")
    if uri is not None:
        head.append("WARC-Target-URI: " + " ".join(uri.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str, uri: str, payload: str) -> DataFrame:
    """Write one archive per task and return the files of the tasks that counted: ``path, length``.

    Each attempt of a task writes a file of its own name. The list of files is
    stored by Spark's commit beside them, so what a lost or repeated attempt
    leaves is never read.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(uri).cast("string").alias("uri"),
        F.col(payload).cast("binary").alias("payload"),
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name, length, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for record_id, target, body, first in zip(*batch.columns, strict=True):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                length += out.write(record_bytes(record_id.as_py(), target.as_py(), body.as_py() or b"", first.as_py()))
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([length], pa.int64())], names=["path", "length"])

    rows.mapInArrow(write, "path string, length long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def parse_record(data: bytes) -> dict | None:
    """The fields of ``RECORDS`` from a decompressed record; None if it isn't one."""
    import hashlib

    head, _, block = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        return None
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    named = lambda key: fields[key][1:-1].removeprefix(ID_PREFIX) if key in fields else None
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        lengths = [x.partition(b":")[2] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    return {
        "record_id": named("warc-record-id"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": named("warc-refers-to"),
        "payload_digest": digest if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(lengths[0]) if revisit and lengths else len(payload),
        "payload": None if revisit else payload,
    }


def records_in_range(file, begin: int, end: int) -> Iterator[dict]:
    """Records whose gzip member begins in ``[begin, end)`` of an open archive."""
    at, held = begin, b""  # held: bytes of the file from ``at`` on
    more = lambda: file.read_at(READ_BYTES, at + len(held)) if at + len(held) < size else b""
    size = file.size()
    while at < end:
        while len(held) < len(MAGIC) and (chunk := more()):
            held += chunk
        found = held.find(MAGIC)
        if found < 0:
            skipped = max(1, len(held) - len(MAGIC) + 1)
            at, held = at + skipped, held[skipped:]
            if at >= size:
                return
            held += more()
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        unpacker, parts, taken, start = zlib.decompressobj(31), [], 0, b""
        try:
            while not unpacker.eof:
                if taken == len(held):
                    if not (chunk := more()):
                        break
                    held += chunk
                parts.append(unpacker.decompress(held[taken:]))
                taken = len(held)
                start = start if len(start) >= len(VERSION) else start + parts[-1][: len(VERSION)]
                if len(start) >= 7 and not start.startswith(b"WARC/1."):
                    break
            record = parse_record(b"".join(parts)) if unpacker.eof else None
        except zlib.error:
            record = None
        if record is None:  # magic bytes inside a member, not at its start
            at, held = at + 1, held[1:]
            continue
        yield record
        used = taken - len(unpacker.unused_data)
        at, held = at + used, held[used:]


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (``path, length``), in tasks of ``split_bytes``."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("path", starts.alias("begin"), "length")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["path"])
                held, size = [], 0
                with store.open_input_file(path) as file:
                    for record in records_in_range(file, row["begin"], min(row["begin"] + split_bytes, row["length"])):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size >= SPLIT_BYTES // 8:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    # a given number of partitions stays: left to itself, Spark puts all of these few short rows into one task
    return ranges.repartition(max(1, ranges.count()), "path", "begin").mapInArrow(read, RECORDS)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of the archives below any folder, listed without reading them."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(folder)
    return found.select("path", "length")
