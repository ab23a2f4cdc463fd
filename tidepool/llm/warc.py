"""WARC archives written with an index, and read back by byte ranges.

Every task writes its records as gzip members of one archive and returns an index row for each:
archive, offset, length, URL and payload digest. Readers select rows of the index first, sort them by
place and fetch neighbouring records in one read. A payload that occurs more than once is stored with
the smallest record id; the others are revisit records that refer to it.

Archives are written through ``pyarrow.fs`` to the folder given, which all executors must reach. A task
that runs again writes a new file, so the index never names half-written ones.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import materialise
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

GAP, READ = 64 << 10, 8 << 20
INDEX = "id bigint, archive string, offset bigint, length bigint, url string, digest string"
DATE = "2026-01-01T00:00:00Z"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One record. A revisit carries the HTTP header of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    clean = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if clean is not None:
        head.append(f"WARC-Target-URI: {clean}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict[str, object]:
    """Fields of one record, and its payload where it has one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields | {"payload": payload, "size": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def write_archives(df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes a record per row under ``folder`` and returns the index. Null payloads are empty.

    Among equal payloads, rows with the smallest key (or none but null keys) are responses.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"),
                     F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body")).withColumn("sha1", F.sha1("body"))
    first = rows.groupBy("sha1").agg(F.min("id").alias("first"))
    marked = rows.join(first, "sha1").select("id", "url", "body", "sha1", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        place, out = 0, None
        try:
            for batch in batches:
                rows = []
                for row in zip(*batch.columns):
                    page, link, body, sha1, refers = (x.as_py() for x in row)
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = packer.compress(record(page, link, body, digest, refers)) + packer.flush()
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(data)
                    rows.append((page, name, place, len(data), link, digest))
                    place += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))], ["id", "archive", "offset", "length", "url", "digest"])
        finally:
            if out:
                out.close()

    return materialise(marked.mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: id, record_type, refers_to, url, digest, size, payload (null for revisits)."""
    schema = "id bigint, record_type string, refers_to bigint, url string, digest string, size bigint, payload binary"

    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def fetch(store, root, wanted) -> Iterator[pa.RecordBatch]:
        with store.open_input_file(f"{root}/{wanted[0][0]}") as source:
            start = wanted[0][1]
            data = source.read_at(wanted[-1][1] + wanted[-1][2] - start, start)
        rows = []
        for _, at, length in wanted:
            r = parse(zlib.decompress(data[at - start:at - start + length], 31))
            kind = r["WARC-Type"]
            rows.append((number(r["WARC-Record-ID"]), kind, number(r.get("WARC-Refers-To")), r.get("WARC-Target-URI"),
                         r["WARC-Payload-Digest"].removeprefix("sha1:"), r["size"], r["payload"] if kind == "response" else None))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                         ["id", "record_type", "refers_to", "url", "digest", "size", "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        wanted: list[tuple[str, int, int]] = []
        for batch in batches:
            for item in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted and (item[0] != wanted[-1][0] or item[1] - wanted[-1][1] - wanted[-1][2] > GAP
                               or item[1] + item[2] - wanted[0][1] > READ):
                    yield from fetch(store, root, wanted)
                    wanted = []
                wanted.append(item)
        if wanted:
            yield from fetch(store, root, wanted)

    # The index is small beside the archives, so tasks are counted by the bytes they will read.
    stretch = F.floor(F.col("offset") / (8 * READ))
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // (8 * READ)))
    return (index.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(run, schema))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    archives = new_work_dir(spark, "warc")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    return read_records(index, archives).select(
        F.col("id").alias("page_id"), F.coalesce(F.octet_length("payload"), "size").cast("bigint").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to")
