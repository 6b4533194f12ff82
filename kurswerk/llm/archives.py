"""WARC archives of web pages: a sharded writer whose files are the same in every run, and a reader.

Pages are cut into shards by ranges of their id and sorted, so a shard's files don't
depend on how Spark deals out the work. A shard starts a new file once the current
one reaches its compressed size. HTTP and WARC headers and all digests are made
anew. A file is written under a temporary name and renamed when complete; the
manifest, written by Spark last, lists what belongs to the archive, so a repeated
or lost task leaves nothing half done.

Of pages with equal payloads only the one with the smallest id is stored; the others
become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.session import fresh_dir, ship_package
from kurswerk.sources.tables import read_table

SHARD_BYTES = 128 << 20
LEAST_SHARDS = 64
FILE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 100
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time, and the clock would make files differ
_URL_CHARACTERS = "".join(map(chr, range(33, 127)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, number: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record; ``number`` tells rows that share an id apart."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}:{number}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.insert(3, f"WARC-Target-URI: {quote(url, safe=_URL_CHARACTERS)}")
    if refers_to is not None:
        head[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}:0>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class ShardWriter:
    """Files of one shard after the other; finished files are listed in ``done``."""

    def __init__(self, folder: str, file_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.done, self.out = file_bytes, [], None
        self.shard = self.part = -1

    def write(self, shard: int, data: bytes) -> None:
        if self.out and (shard != self.shard or self.size >= self.file_bytes):
            self.close()
        if not self.out:
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.digest = shard, 0, 0, hashlib.sha256()
            self.name = f"pages-{shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{TaskContext.get().taskAttemptId()}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.digest.hexdigest()))
            self.out = None


def _bounds(pages: DataFrame, shards: int, rows: int) -> np.ndarray:
    """Ids that cut the pages into shards of about equal counts, from a sample by hash, the same in every run."""
    every = max(1, rows // (shards * 50))
    sample = pages.where((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull()).select("page_id").distinct()
    ids = np.sort(sample.toArrow()["page_id"].to_numpy())
    return np.unique(ids[np.linspace(0, len(ids), shards, endpoint=False).astype(int)[1:]]) if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder`` all workers share; return the manifest.

    A null page is an empty payload. Rows without an id are stored in full, as are
    repeated rows of the page that others refer to.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id <> refers_to").distinct()
    size, rows = pages.agg(F.sum(F.octet_length("html")), F.count("*")).first()
    shards = max(LEAST_SHARDS, (size or 0) // SHARD_BYTES)
    bounds = spark.sparkContext.broadcast(_bounds(pages, shards, rows))

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, ids.fillna(np.iinfo(np.int64).min).astype("int64"), "right")).astype("int32")

    # what a page refers to is sorted in just before it, which spares a join of whole pages
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), "digest", "refers_to")
    both = pages.select("page_id", "url", F.col("html").alias("text"), F.lit(None).cast("long").alias("refers_to"))
    both = both.union(notes).withColumn("shard", shard_of("page_id"))
    ordered = both.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "url", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, file_bytes)
        page, number, known = None, 0, {}
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, text, refers_to, shard = (c[row].as_py() for c in batch.columns)
                if page_id != page:
                    page, number, known = page_id, 0, {}
                if refers_to is not None:
                    known[text] = refers_to
                    continue
                payload = text.encode()
                digest = hashlib.sha256(payload).hexdigest()
                writer.write(shard, record(page_id, number, url, payload, digest, known.get(digest)))
                number += 1
        writer.close()
        columns = list(zip(*writer.done, strict=True)) or [[], [], [], []]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["file", "records", "bytes", "sha256"])

    files = fs.FileSystem.from_uri(folder)
    files[0].create_dir(files[1], recursive=True)
    ordered.mapInArrow(write, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records_of(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers, by lower-case name, and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))
        stream.read(4)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the files that ``manifest`` lists: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``html`` (null for revisits). A damaged record stops the job."""
    ship_package(manifest.sparkSession)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def page_of(urn: str | None) -> int | None:
        number = (urn or "::none").split(":")[2]
        return None if number == "none" else int(number)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in records_of(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["warc-payload-digest"].removeprefix("sha256:")
                        stored = head["warc-type"] == "response"
                        if stored and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: payload of {head['warc-record-id']} is damaged")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        html = payload.decode() if stored else None
                        rows.append((page_of(head["warc-record-id"]), head.get("warc-target-uri"), length, digest, head["warc-type"], page_of(head.get("warc-refers-to")), html))
                        held += len(block)
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    return manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as WARC archives and list what the archives hold."""
    folder = fresh_dir(spark, "archives")
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder).drop("url", "html")
