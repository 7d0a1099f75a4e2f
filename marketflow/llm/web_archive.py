"""Web pages as WARC files: a deterministic sharded writer and its reader.

Records are sorted by page within shards whose borders depend on the pages
alone, and files roll by compressed size, so the same pages give the same
bytes on any cluster. A file gets its name only when it is complete, and
only files listed in the manifest are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import read_table, stored
from marketflow.session import new_run_dir

FILE_BYTES = 256 << 20
# A shard holds a 64th of all payloads, within these bounds.
SHARD_BYTES = (8 << 20, 1 << 30)
MAX_SHARDS = 50_000
# Archives carry a fixed date, so that reruns are identical.
ARCHIVE_DATE = "2024-12-13T00:00:00Z"
MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "file string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": ARCHIVE_DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = record_id(refers_to)
        headers["Refers-To-Page-ID"] = refers_to
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class ShardFiles:
    """Files of one shard: written under a temporary name, renamed when full."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.open = shard, file_bytes, 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.open and self.size + len(record) > self.limit:
            yield self.close()
        if not self.open:
            self.name = f"pages-{self.shard:05d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.open, self.size, self.records, self.digest = self.store.open_output_stream(
                self.temporary, compression=None), 0, 0, hashlib.sha256()
            self.number += 1
        self.open.write(record)
        self.digest.update(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def close(self) -> tuple:
        self.open.close()
        self.open = None
        # A repeated task moves the same bytes to the same name.
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return self.name, self.shard, self.records, self.size, self.digest.hexdigest()


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``; returns the manifest.

    Of equal payloads of at least ``revisit_from`` bytes, the page with the
    largest page_id is a response and the others revisit it. A null html is
    an empty payload. Rows without a page_id are always responses. Of rows
    that repeat a page_id and payload, one is the response. Other columns are
    ignored.
    """
    job = "web_archive"
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("size", F.octet_length("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    equal = stored(
        rows.where((F.col("size") >= revisit_from) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1").select("digest", "response"), job)
    # Shard borders: equal steps of page_id, joined until a shard has its bytes. At most MAX_SHARDS steps come back.
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    step = ((high or 0) - (low or 0)) // MAX_SHARDS + 1
    place = F.coalesce(F.expr(f"(page_id - {low or 0}) div {step}"), F.lit(0))
    weights = rows.groupBy(place.alias("place")).agg(F.sum("size").alias("bytes"))
    weights = sorted(map(tuple, weights.collect()))
    full = min(max(sum(size for _, size in weights) // 64, SHARD_BYTES[0]), SHARD_BYTES[1])
    borders, gathered = [], 0
    for at, size in weights:
        if gathered >= full:
            borders.append(at)
            gathered = 0
        gathered += size
    shard = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= place)) if borders else F.lit(0)
    files = min(len(borders) + 1, MAX_SHARDS)
    records = rows.join(equal, "digest", "left").select(
        "page_id", "url", "payload", "size", "response", shard.cast("long").alias("shard"))
    records = records.repartitionByRange(files, "shard").sortWithinPartitions("shard", "page_id", "url", "payload")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, last, done = None, None, []
        for batch in batches:
            for page_id, url, payload, response, shard in batch.itertuples(index=False):
                page_id, response = (None if pd.isna(x) else int(x) for x in (page_id, response))
                if files is None or files.shard != shard:
                    if files is not None:
                        done.append(files.close())
                    files = ShardFiles(folder, shard, file_bytes)
                payload = bytes(payload)
                repeated = (page_id, payload) == last
                revisit = response is not None and page_id is not None and (page_id != response or repeated)
                last = (page_id, payload)
                done += files.add(record_bytes(page_id, url, payload, response, revisit))
            yield pd.DataFrame(done, columns=["file", "shard", "records", "bytes", "sha256"])
            done = []
        if files is not None:
            yield pd.DataFrame([files.close()], columns=["file", "shard", "records", "bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    manifest = records.select("page_id", "url", "payload", "response", "shard").mapInPandas(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(source: Iterator[bytes]) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    for data in source:
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises if a digest doesn't fit."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or not revisit and digest != payload_digest(payload):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = {name: int(headers[name]) if name in headers else None for name in ("Page-ID", "Refers-To-Page-ID")}
    return {
        "page_id": number["Page-ID"], "url": headers["WARC-Target-URI"],
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
        "payload": None if revisit else payload,
    }


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest; a revisit has no payload of its own."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for name in (name for batch in batches for name in batch["file"]):
            with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                found = []
                for record in members(iter(lambda: file.read(1 << 20), b"")):
                    found.append(parse_record(record) | {"file": name})
                    if len(found) == 500:
                        yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        found = []
                yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = manifest.select("file").repartition(max(1, min(manifest.count(), 10_000)), "file")
    return files.mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and list their records."""
    archive = new_run_dir(spark, "web_archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).drop("payload")
