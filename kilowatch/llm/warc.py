"""Web archives: a deterministic sharded writer, and a reader.

The writer deals pages out to shards by ranges of their id, sorts each shard
and appends one compressed WARC record per page, starting a new file when the
current one has reached a size.  Record headers and digests are computed anew
from the page.  A file is written under a temporary name and renamed when it
is complete; the manifest, which Spark commits last, lists the files that
count.  The same pages give the same files byte for byte, so a task that runs
again after an executor was lost replaces its files with equal ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.storage import stored

SHARD_BYTES = 128 << 20
FILE_BYTES = 32 << 20
MOST_SHARDS = 10_000
SAMPLED_IDS = 100_000
LEAST_REVISIT_BYTES = 1_000
READ_BYTES = 32 << 10
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {}\r\n\r\n"
MANIFEST = "file string, records long, file_bytes long, file_sha1 string, first_id long, last_id long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string")


def _record_id(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def _sha1_label(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _record(page, copy: int, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC/1.1 record: the page as a response, or a revisit without payload."""
    payload = page.html.encode("utf-8")
    http = HTTP_HEAD.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page.url or "urn:unknown")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", _record_id(page.page_id, page.digest, copy)),
            ("WARC-Date", date), ("WARC-Target-URI", url),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", len(block)),
            ("WARC-Block-Digest", _sha1_label(hashlib.sha1(block).hexdigest())),
            ("WARC-Payload-Digest", _sha1_label(page.digest)),
            ("X-Payload-Length", len(payload))]
    if page.page_id is not None:
        head.append(("X-Page-ID", page.page_id))
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", _record_id(refers_to, page.digest, 0)),
                 ("X-Refers-To-Page-ID", refers_to)]
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode("utf-8") + block + b"\r\n\r\n") + packer.flush()


class _File:
    """An archive file that gets its final name when it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, base = fs.FileSystem.from_uri(folder)
        self.name, self.path = name, f"{base}/{name}"
        self.temporary = f"{self.path}.{uuid4().hex}.tmp"
        self.store.create_dir(base, recursive=True)
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.size, self.records, self.sha1, self.first, self.last = 0, 0, hashlib.sha1(), None, None

    def add(self, record: bytes, page_id: int | None) -> None:
        self.out.write(record)
        self.sha1.update(record)
        self.first = page_id if self.first is None else self.first
        self.last = page_id if page_id is not None else self.last
        self.size, self.records = self.size + len(record), self.records + 1

    def close(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.name, self.records, self.size, self.sha1.hexdigest(), self.first, self.last


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the manifest.

    ``folder`` must be new and reachable by every executor (a path or URI).
    Of pages with equal html of at least 1,000 bytes, the one with the largest
    page_id is stored as a response and the others as revisits of it; rows
    that repeat this id are responses too.  Null html is an empty payload, a
    null url becomes "urn:unknown", and pages with a null page_id come last and
    are always responses.

    A shard holds about ``shard_bytes`` of html, and there are at most 10,000
    shards; their bounds come from the 100,000 ids with the smallest hash.  A
    file ends with the record that takes it to ``file_bytes``, compressed.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    facts = stored(pages.select("page_id", F.octet_length("html").alias("bytes"), F.sha1("html").alias("digest")),
                   "archive-digests")
    # written, so that Spark can divide the copies of a page that very many others equal
    copies = stored(facts.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                    .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"),
                    "archive-copies")
    revisits = (facts.where(F.col("bytes") >= LEAST_REVISIT_BYTES).join(copies, "digest")
                .where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct())

    total = facts.agg(F.sum("bytes")).first()[0] or 0
    shards = max(1, min(MOST_SHARDS, -(-total // shard_bytes)))
    sample = np.sort([row.page_id for row in facts.where("page_id is not null").select("page_id")
                      .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED_IDS).collect()])
    bounds = np.unique([float(sample[len(sample) * i // shards]) for i in range(1, shards)]) if len(sample) else []
    splits = [-float("inf"), *map(float, bounds), float("inf")]
    dealt = (pages.select("page_id", "url", "html", F.sha1("html").alias("digest"),
                          F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("is_page"))
             .unionByName(revisits.select("page_id", F.lit("").alias("url"), F.lit("").alias("html"), "digest",
                                          "refers_to", F.lit(0).alias("is_page")))
             .withColumn("key", F.coalesce(F.col("page_id").cast("double"), F.lit(float("inf")))))
    dealt = (Bucketizer(splits=splits, inputCol="key", outputCol="shard").transform(dealt) if len(splits) > 2
             else dealt.withColumn("shard", F.lit(0)))
    dealt = (dealt.withColumn("shard", F.col("shard").cast("int"))
             .repartitionById(len(splits) - 1, F.col("shard"))
             .sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "digest", "is_page", "url"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[tuple] = []
        out, shard, number, last, copy, refers_to = None, None, 0, None, 0, None
        for batch in batches:
            batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
            for page in batch.where(batch.notna(), None).itertuples(index=False):
                if (page.page_id, page.digest) != last:
                    last, copy, refers_to = (page.page_id, page.digest), 0, None
                if not page.is_page:
                    refers_to = page.refers_to
                    continue
                if out and (page.shard != shard or out.size >= file_bytes):
                    done.append(out.close())
                    out = None
                if page.shard != shard:
                    shard, number = page.shard, 0
                if not out:
                    out = _File(folder, f"part-{shard:05d}-{number:05d}.warc.gz")
                    number += 1
                out.add(_record(page, copy, refers_to, date), page.page_id)
                copy += 1
        if out:
            done.append(out.close())
        yield pd.DataFrame(done, columns=["file", "records", "file_bytes", "file_sha1", "first_id", "last_id"]
                           ).astype({"first_id": "Int64", "last_id": "Int64"})

    dealt.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one after the other."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def _parsed(member: bytes, with_payload: bool) -> dict:
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": number("X-Refers-To-Page-ID"), "payload_bytes": number("X-Payload-Length"),
            "payload_digest": digest} | ({"payload": payload if kind == "response" else None} if with_payload else {})


def read_archive(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the files in the manifest of ``folder``.

    Digests of responses are checked against their payloads; a mismatch or a
    truncated file is an error.  ``with_payload`` adds the payload (null for
    revisits, whose length and digest describe the page they stand for).
    """
    manifest = read_manifest(spark, folder)
    files = max(1, manifest.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(_parsed(member, with_payload))
                        held += len(member) if with_payload else 200
                        if held > 8 << 20:
                            yield _frame(rows)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows)

    return (manifest.select("file").repartition(min(files, MOST_SHARDS), "file")
            .mapInPandas(read, RECORDS + (", payload binary" if with_payload else "")))


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
