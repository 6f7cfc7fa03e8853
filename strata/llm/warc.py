"""WARC archives with an index, read back by coalesced byte ranges.

Every record is a gzip member of its own, so it can be read alone. Writing returns an index row
per record with its place, URL and digest. A reader selects records in the index first, sorts
them by place, joins ranges that lie close together, and fetches each joined range at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import frequent_keys, map_batches, shared_folder, spread_join, stage, text_slices

#: Ranges at most this far apart are read together, up to this many bytes at a time.
GAP_BYTES = 64 << 10
RANGE_BYTES = 8 << 20

INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One compressed record: a revisit without payload if ``refers_to`` is given, else a response."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    packer = zlib.compressobj(3, wbits=31)
    raw = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    return packer.compress(raw) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in ``folder``; one ``INDEX`` row per record.

    Of pages with equal payloads the one with the largest id is a response and the others
    revisit it; rows that share that id are all responses. A null payload is empty, and a page
    without an id gets a random record id. If a task runs twice, only the archive that its
    index rows name counts.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(body).alias("digest"))
    repeated = stage(rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("count"))
                     .filter("count > 1 AND latest IS NOT NULL"), "repeated-pages")
    frequent = frequent_keys(repeated, "digest", repeated.agg(F.sum("count")).first()[0] or 0)
    marked = spread_join(rows, repeated.drop("count"), "digest", frequent, F.struct("page_id", "url"), "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name, at = f"{root}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(name, compression=None) as out:
            for part, texts in text_slices(batches, "html"):
                found = []
                for row, html in zip(part.drop_columns(["html"]).to_pylist(), texts, strict=True):
                    payload, refers_to = html or b"", row["refers_to"]
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    record = _record(row["page_id"], row["url"], digest, len(payload), refers_to, b"" if refers_to is not None else payload, date)
                    out.write(record)
                    found.append((row["page_id"], row["url"], digest, "response" if refers_to is None else "revisit", name, at, len(record)))
                    at += len(record)
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                                                 [c.split()[0] for c in INDEX.split(", ")])

    return map_batches(marked, run, INDEX)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and payload of one compressed record."""
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    return headers, rest[:int(headers["content-length"])].partition(b"\r\n\r\n")[2]


def _page(reference: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", reference)
    return int(found[1]) if found else None


def joined_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (archive, offset, length) into ranges to read: archive, start, end and the records' own places."""
    own: list[tuple[int, int]] = []
    archive, start, end = "", 0, 0
    for name, offset, length in places:
        if own and (name != archive or offset > end + GAP_BYTES or offset + length > start + RANGE_BYTES):
            yield archive, start, end, own
            own = []
        if not own:
            archive, start = name, offset
        end = offset + length
        own.append((offset, length))
    if own:
        yield archive, start, end, own


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of ``selected`` index rows; one ``RECORDS`` row per record.

    A response whose payload does not have its digest fails the job.
    """
    parts = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (selected.select("archive", "offset", "length", F.floor(F.col("offset") / RANGE_BYTES).alias("stretch"))
            .repartition(parts, "archive", "stretch").sortWithinPartitions("archive", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True))
            for archive, start, end, own in joined_ranges(places):
                with source.open_input_file(archive) as file:
                    raw = file.read_at(end - start, start)
                out = []
                for offset, length in own:
                    headers, payload = parse_record(raw[offset - start:offset - start + length])
                    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                    size = int(headers["x-payload-length"])
                    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                        raise ValueError(f"damaged record at {offset} in {archive}")
                    out.append((_page(headers["warc-record-id"]), size, digest, kind, _page(headers.get("warc-refers-to", ""))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 [c.split()[0] for c in RECORDS.split(", ")])

    return map_batches(near.drop("stretch"), run, RECORDS)


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = shared_folder(spark, "warc")
    index = stage(write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder), "warc-index")
    return read_records(index, folder)
