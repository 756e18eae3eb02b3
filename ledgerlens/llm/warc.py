"""Writing web pages to WARC archives, and reading them back.

Pages are range-sorted into shards by id. Each shard writes its records, every
one a gzip member of its own, to files that are rolled by compressed size. A
file is written under a temporary name and moved to its final name when it is
complete; the manifest, written last, lists the files that count. Shards, file
names and bytes depend on the pages alone, so a task that runs again replaces a
file with the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import small_batches, splitters, stored

#: Compressed size at which a file is closed, and page bytes of a shard, about.
FILE_BYTES, SHARD_BYTES = 32 << 20, 64 << 20

#: Payloads shorter than this are written out each time.
REVISIT_BYTES = 100

#: Gzip level of the records; higher ones take far longer for a few percent.
COMPRESSION = 4

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload string")


def _record_urn(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a ``response`` record, or a ``revisit`` record that
    has the page's HTTP headers only."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_urn(page_id),
              "WARC-Date": date, "WARC-Target-URI": uri, "Page-ID": page_id, "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_urn(refers_to), "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return gzip.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n", compresslevel=COMPRESSION, mtime=0)


class _RollingFile:
    """The files of one shard, in order."""

    def __init__(self, folder: str, shard: int):
        self.files, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.shard, self.serial, self.out = shard, 0, None

    def write(self, record: bytes) -> dict | None:
        """Add a record; the manifest row of the file that it completed, if any."""
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.serial:05d}.warc.gz"
            self.unfinished = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.unfinished"
            self.out, self.digest, self.size, self.records = self.files.open_output_stream(self.unfinished, compression=None), hashlib.sha256(), 0, 0
        self.out.write(record)
        self.digest.update(record)
        self.size += len(record)
        self.records += 1
        return self.close() if self.size >= FILE_BYTES else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        self.files.move(self.unfinished, f"{self.folder}/{self.name}")
        self.out, self.serial = None, self.serial + 1
        return {"file": self.name, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page with an id to WARC files in ``folder``, which must be
    new, and return the manifest, stored in ``<folder>/manifest``.

    A null html is an empty payload. Of equal payloads of at least
    ``REVISIT_BYTES`` bytes, the page with the smallest id is a response and the
    others revisit it. ``date`` is the capture time that all records carry.
    """
    spark = pages.sparkSession
    rows = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    payloads = stored(rows.select("page_id", "digest", F.octet_length("text").cast("long").alias("size")), "page-digests")
    repeated = (payloads.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisits = payloads.join(repeated, "digest").where("page_id <> first").select("page_id", "digest", "first")
    shards = 1 + (payloads.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    bounds = np.array(splitters(payloads, "page_id", shards), np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, side="right").astype(np.int32))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        page, originals = None, {}
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, originals = row["page_id"], {}
                if row["first"] is not None:
                    originals[row["digest"]] = row["first"]
                    continue
                if out is None or out.shard != row["shard"]:
                    done.append(out and out.close())
                    out = _RollingFile(folder, row["shard"])
                done.append(out.write(warc_record(
                    page, row["url"], row["text"].encode(), row["digest"], originals.get(row["digest"]), date)))
        done.append(out and out.close())
        names = [field.split()[0] for field in MANIFEST_SCHEMA.split(", ")]
        files = [d for d in done if d]
        if files:
            yield pa.record_batch([pa.array([f[name] for f in files]) for name in names], names)

    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    # The payloads move once, to their shard. What a page revisits comes right before it.
    (rows.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard_of("page_id"))
     .repartitionById(shards, "shard").sortWithinPartitions("page_id", F.col("first").asc_nulls_last(), "digest")
     .mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _records(stream: pa.NativeFile) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=stream) as file:
        while line := file.readline():
            head = line
            while (line := file.readline()) != b"\r\n":
                head += line
            fields = _fields(head)
            block = file.read(int(fields["Content-Length"]))
            file.read(4)
            if hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"].removeprefix("sha256:"):
                raise ValueError(f"record {fields['WARC-Record-ID']}: its block does not match its digest")
            http, _, payload = block.partition(b"\r\n\r\n")
            response = fields["WARC-Type"] == "response"
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            yield {"page_id": int(fields["Page-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                   "refers_to": None if response else int(fields["Refers-To-Page-ID"]),
                   "payload_bytes": len(payload) if response else int(_fields(http)["Content-Length"]),
                   "payload_digest": hashlib.sha256(payload).hexdigest() if response else digest,
                   "payload": payload.decode() if response else None}


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest of ``folder``, digests checked.
    A revisit has a null payload; its size and digest are the full payload's."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in _records(stream):
                        rows.append(record)
                        size += record["payload_bytes"] + 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORD_SCHEMA.split(", ")])
    files = manifest.count()
    return manifest.repartition(max(1, files), "file").mapInArrow(read, RECORD_SCHEMA)
