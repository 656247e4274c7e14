"""WARC archives of pages: a deterministic sharded writer, and its reader.

Records are sorted by page id and dealt to shards of about equal size; a shard
is written in files that end at a compressed size.  Each file is written under a
temporary name and then renamed, and a manifest that Spark commits last lists
the files that count.  Equal pages give equal files, so a task that runs again
replaces its files by the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import saved

MANIFEST = "file string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id: int | None) -> str:
    from uuid import NAMESPACE_URL, uuid5

    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit holds only the headers of the response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url) if url is not None else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", IDENTICAL if revisit else None),
        ("WARC-Refers-To", record_name(first) if revisit else None),
        ("X-Refers-To-Page", first if revisit else None),
        ("X-Page", page_id),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def shards(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The first page id of every shard but the first.

    Payload bytes are summed over ranges of ids that share their leading bits.
    Ranges that hold more than a shard are divided again, by 12 more bits."""
    low, high = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return []
    rows, shift, ranges = sizes.where("page_id IS NOT NULL"), max(0, ((low ^ high) & (1 << 64) - 1).bit_length() - 12), []
    while True:
        held = rows.groupBy(F.shiftright("page_id", shift).alias("range")).agg(F.sum("payload_bytes").alias("bytes")).collect()
        heavy = [r["range"] for r in held if r["bytes"] > shard_bytes] if shift else []
        ranges += [(r["range"] << shift, r["bytes"]) for r in held if not shift or r["bytes"] <= shard_bytes]
        if not heavy:
            break
        # each of these holds over a shard's bytes, so there are fewer than shards
        rows = rows.withColumn("range", F.shiftright("page_id", shift)).join(sizes.sparkSession.createDataFrame([(h,) for h in heavy], "range long"), "range").drop("range")
        shift = max(0, shift - 12)
    starts, total = [], 0
    for start, size in sorted(ranges):
        if total and total + size > shard_bytes:
            starts.append(start)
            total = 0
        total += size
    return starts


def write_archive(
    pages: DataFrame, path: str, shard_bytes: int = 64 << 20, file_bytes: int = 8 << 20, least_revisit: int = 0,
    date: str = "2026-01-01T00:00:00Z",
) -> None:
    """Write one record per page (page_id, url, html) below ``path``, a new folder.

    A null html is an empty payload.  Of the pages with equal payloads of at
    least ``least_revisit`` bytes, the one with the smallest id is a response
    and the others are revisits of it; rows that repeat that id are responses
    too.  Pages without an id come first, and are responses only if no page
    with an id has their payload.  A file is closed once it holds
    ``file_bytes`` compressed bytes.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    sizes = saved(pages.select("page_id", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")))
    copies = (
        sizes.where(F.col("payload_bytes") >= least_revisit).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    starts = shards(sizes, shard_bytes)
    first_ids = np.array(starts, np.int64)
    # pages without an id go to the first shard
    shard = F.arrow_udf(lambda ids: pa.array(np.searchsorted(first_ids, ids.fill_null(-(1 << 63)).to_numpy(), "right")), "long")("page_id")
    # Payloads are shuffled once, to their shard. What a page revisits comes as a row of its own just before it.
    links = sizes.join(copies, "digest").select("page_id", "digest", "first", F.lit(False).alias("is_page"))
    dealt = (
        pages.withColumn("is_page", F.lit(True)).unionByName(links, allowMissingColumns=True).withColumn("shard", shard.cast("int"))
        .repartitionById(len(starts) + 1, "shard").sortWithinPartitions("shard", "page_id", "digest", "is_page", "url")
        .withColumns({c: F.col(c).cast("string") for c in ("page_id", "first")})  # a null would turn numbers into floats
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zlib
        from base64 import b32encode
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        store, folder = FileSystem.from_uri(path)
        now, count, out, name, temporary, records, size = None, 0, None, "", "", 0, 0
        copy = origin = None

        def close() -> pd.DataFrame:
            out.close()
            store.move(f"{folder}/{temporary}", f"{folder}/{name}")
            return pd.DataFrame([(name, records, size)], columns=["file", "records", "bytes"])

        for b in batches:
            for page, url, body, digest, first, is_page, shard in zip(*(b[c].tolist() for c in ("page_id", "url", "payload", "digest", "first", "is_page", "shard"))):
                page, first = (None if x is None else int(x) for x in (page, first))
                if not is_page:
                    copy, origin = (page, digest), first
                    continue
                first = origin if copy == (page, digest) else None
                if out is not None and (shard != now or size >= file_bytes):
                    yield close()
                    out = None
                if out is None:
                    now, count = shard, count + 1 if shard == now else 0
                    name = f"pages-{shard:06d}-{count:04d}.warc.gz"
                    temporary = f"{name}.{uuid4().hex}.tmp"
                    out, records, size = store.open_output_stream(f"{folder}/{temporary}", compression=None), 0, 0
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                encoded = b32encode(bytes.fromhex(digest)).decode()
                member = pack.compress(record(page, url, body, encoded, first, first is not None and page != first, date)) + pack.flush()
                out.write(member)
                records, size = records + 1, size + len(member)
        if out is not None:
            yield close()

    dealt.mapInPandas(write, MANIFEST).write.json(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in the manifest, without their payloads.

    Every response is checked against its digest; a difference is an error."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip
        import io
        from base64 import b32encode
        from hashlib import sha1

        from pyarrow.fs import FileSystem

        store, folder = FileSystem.from_uri(path)
        for file in (f for b in batches for f in b.file):
            rows = []
            with store.open_input_stream(f"{folder}/{file}", compression=None) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
                while stream.readline():
                    fields = {}
                    while (line := stream.readline().decode().rstrip("\r\n")):
                        name, _, value = line.partition(": ")
                        fields[name] = value
                    http, _, body = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
                    stream.read(4)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and b32encode(sha1(body).digest()).decode() != digest:
                        raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} doesn't have its digest")
                    page, first = (int(x) if (x := fields.get(k)) else None for k in ("X-Page", "X-Refers-To-Page"))
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((page, fields.get("WARC-Target-URI"), length, digest, fields["WARC-Type"], first))
                    if len(rows) == 10_000:
                        yield table(rows)
                        rows = []
            yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in RECORD.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    files = spark.read.schema(MANIFEST).json(f"{path}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORD)
