"""Write pages to a web archive (WARC 1.1) and read them back.

The same pages give the same archives: records are cut into ranges of their id, sorted, and written
to files that end at a compressed size; headers and digests are made anew.  Files are written under
temporary names.  Only those that a finished task lists are renamed, and the list of renamed files
is the archive's manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.storage import filesystem, materialise, spread_work
from tierlake.plans.tables import work_dir

FILE_BYTES = 64 << 20
SHARD_BYTES = (16 << 20, 1 << 30)  # least and most of a shard's payloads; a thousand shards lie in between
SAMPLED = 50  # pages drawn for each shard's border
MIN_SHARED = 1_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "shard bigint, part int, temporary string, name string, records bigint, bytes bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _record(row: dict, date: str) -> bytes:
    """One compressed record; a revisit has the page's HTTP header but not its payload."""
    first = row["refers_to"]
    payload = b"" if first is not None else (row["html"] or "").encode()
    digest = row["digest"] if first is not None else hashlib.sha1(payload).hexdigest()
    size = row["size"] if first is not None else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    coded = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(row["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Payload-Digest": coded(bytes.fromhex(digest)),
        "WARC-Block-Digest": coded(hashlib.sha1(block).digest()),
        "WARC-Profile": PROFILE if first is not None else None,
        "WARC-Refers-To": _record_id(first, digest) if first is not None else None,
        "Page-ID": row["page_id"], "Refers-To-Page-ID": first,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _with_shard(pages: DataFrame, shard_bytes: int | None) -> tuple[DataFrame, int]:
    """``pages`` with ``shard``, a range of ids with about ``shard_bytes`` of payloads, and their number.

    Borders are quantiles by bytes of pages drawn by a hash of id and digest, so they depend on the
    pages alone.  An id that fills several shards is spread over them by digest.  Pages without an id
    come before the others.
    """
    weight = F.col("size") + 500  # headers
    total, rows = pages.agg(F.sum(weight), F.count("*")).first()
    least, most = SHARD_BYTES
    shards = max(1, -(-(total or 0) // (shard_bytes or min(most, max(least, (total or 0) // 1000)))))
    place = F.coalesce(F.col("page_id").cast("double"), F.lit(-sys.float_info.max))
    share = min(1.0, SAMPLED * shards / max(rows, 1))
    drawn = pages.where(F.pmod(F.xxhash64("page_id", "digest"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    found = np.array([tuple(r) for r in drawn.select(place, weight).collect()], float).reshape(-1, 2)  # some SAMPLED for each shard
    if shards == 1 or not len(found):
        return pages.withColumn("shard", F.lit(0).cast("bigint")), 1
    found = found[np.lexsort(found.T[::-1])]
    before = np.cumsum(found[:, 1]) / found[:, 1].sum()
    borders, times = np.unique(found[np.searchsorted(before, np.arange(1, shards) / shards), 0], return_counts=True)
    ranges = Bucketizer(splits=[-math.inf, *borders.tolist(), math.inf], inputCol="place", outputCol="range")
    # A border that came several times starts a range of as many shards.
    many = np.append(1, times)
    numbers = list(zip(map(float, range(len(many))), (np.cumsum(many) - many).tolist(), many.tolist(), strict=True))
    table = F.broadcast(pages.sparkSession.createDataFrame(numbers, "range double, first bigint, many bigint"))  # at most one row per shard
    met = ranges.transform(pages.withColumn("place", place)).join(table, "range")
    return met.withColumn("shard", F.col("first") + F.pmod(F.xxhash64("digest"), F.col("many"))).drop("place", "range", "first", "many"), shards


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, shard_bytes: int | None = None) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` to ``folder`` and return the manifest, one row per file.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is written in
    full, and the others refer to it.  Null html is an empty payload; a null url has no header.  Rows
    with a repeated id are all written; of equal payloads with the largest id each is a response.
    Other columns have no place in an archive and are left out.  Each shard is sorted and written by one
    task, in files that end once they have ``file_bytes``.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    source = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("bigint").alias("size"))
    shared = source.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = materialise(shared, "shared-payloads")  # its size is then known, and a small table spares the pages a shuffle
    repeated = F.col("page_id").isNull() | (F.col("page_id") != F.col("first"))
    refers = F.when(repeated, F.col("first"))
    placed, shards = _with_shard(source, shard_bytes)
    marked = placed.join(shared, "digest", "left").select(
        "page_id", "url", F.when(refers.isNull(), F.col("html")).alias("html"), "digest", "size", refers.alias("refers_to"), "shard",
    )
    dealt = marked.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        files.create_dir(path, recursive=True)
        attempt, done = TaskContext.get().taskAttemptId(), []
        out, now = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(k)[i].as_py() for k, c in enumerate(batch.schema.names)}
                if out and (now["shard"] != row["shard"] or now["bytes"] >= file_bytes):
                    out.close()
                    out = None
                if not out:
                    part = now["part"] + 1 if now and now["shard"] == row["shard"] else 0
                    name = f"pages-{row['shard']:06d}-{part:04d}.warc.gz"
                    now = {"shard": row["shard"], "part": part, "temporary": f"{name}.{attempt}.open", "name": name, "records": 0, "bytes": 0}
                    out = files.open_output_stream(f"{path}/{now['temporary']}", compression=None)
                    done.append(now)
                data = _record(row, date)
                out.write(data)
                now["records"] += 1
                now["bytes"] += len(data)
        if out:
            out.close()
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("shard", pa.int64()), ("part", pa.int32()), ("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist(), strict=True):
                if files.get_file_info(f"{path}/{old}").type != pa.fs.FileType.NotFound:  # else an earlier attempt did it
                    files.move(f"{path}/{old}", f"{path}/{new}")
            yield batch

    written = materialise(dealt.mapInArrow(write, FILES), "archive-files")
    return materialise(written.mapInArrow(publish, FILES), "archive-manifest").drop("temporary")


def _read_records(stream) -> Iterator[dict]:
    """Records of one archive file in order, each checked against its own digests."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        header, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        whole = fields["WARC-Type"] == "response"
        if stream.read(4) != b"\r\n\r\n" or whole and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", header)[1]), "payload_digest": digest.hex(),
            "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID"), "html": payload.decode() if whole else None,
        }


def read_archive(spark: SparkSession, folder: str, manifest: DataFrame, with_html: bool = False) -> DataFrame:
    """Every record of the files that the manifest names; damaged records raise an error."""
    schema = RECORDS + ", html string" * with_html
    arrow = {"bigint": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, arrow[kind]) for name, kind in (f.split() for f in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows = []
                    for record in _read_records(stream):
                        rows.append({k: record[k] for k in fields.names})
                        if len(rows) >= 200:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, fields)

    return spread_work(manifest.select("name"), "name").mapInArrow(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder and return what can be read from it."""
    folder = work_dir(pages.sparkSession, "archive")
    return read_archive(pages.sparkSession, folder, write_archive(pages, folder)).drop("url")
