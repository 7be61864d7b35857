"""WARC archives of captured pages, and a merged index of what they hold.

Archives are written and read through Spark, so they can lie on any file system the cluster
knows. Each archive yields its captures sorted by URL key and time, like the index file a crawler
leaves beside it. These runs are cut at common boundaries and merged with a tree of losers, one
range of keys per task, which gives one index in global order: all captures of a URL in a row.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch
from panelkit.llm.text import sorted_groups

#: Payload bytes per archive, on average; revisits sent to all tasks at most; captures per merge task.
ARCHIVE_BYTES, BROADCAST_ROWS, RANGE_ROWS = 32_000_000, 500_000, 200_000
CAPTURED_AT = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers write it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), digits, BASE32)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of pages whose payload an earlier page id has as well."""
    digests = pages.select("page_id", F.octet_length("payload").alias("size"),
                           base32_sha1("payload").alias("digest")).filter(F.col("size") >= least_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return digests.join(first.filter("n > 1"), "digest").filter("page_id > refers_to") \
        .select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page: a response with its payload, or a revisit that refers to one.

    `pages` has page_id, url, payload (binary, not null) and captured_at (text as in WARC-Date).
    Control characters in a URL are dropped, since a header ends at a line break.
    """
    scratch = Scratch(pages.sparkSession, "revisits")
    revisits = scratch.save(find_revisits(pages, least_bytes), "revisits")
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_ROWS else revisits
    mean = pages.agg(F.avg(F.octet_length("payload") + 600)).first()[0] or 1
    line = "\r\n"
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
                    F.octet_length("payload"), F.lit(line * 2))
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    size = F.octet_length("http") + F.when(is_revisit, 0).otherwise(F.octet_length("payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"), "page_id", F.lit(f">{line}WARC-Date: "), "captured_at",
        F.lit(f"{line}WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", ""),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), base32_sha1("payload"),
        F.when(is_revisit, F.concat(F.lit(f"{line}WARC-Profile: {REVISIT_PROFILE}{line}WARC-Refers-To: <urn:page:"),
                                    "refers_to", F.lit(">"))).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "), size,
        F.lit(line * 2), "http", body)
    (pages.join(revisits, "page_id", "left").withColumn("http", http).select(record.alias("value"))
     .write.option("lineSep", line * 2).option("maxRecordsPerFile", max(1, int(archive_bytes / mean))).text(folder))
    scratch.drop("revisits")


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the top domain down, then port, path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], int, int, bytes]]:
    """(headers, offset, length, block) of each record in an archive, found by Content-Length."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(headers["Content-Length"])
        if data[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} doesn't end where its length says")
        yield headers, at, end + 4 - at, data[head + 4:end]
        at = end + 4


RUN_SCHEMA = ("archive string, place long, url_key string, captured_at string, page_id long, record_type string, "
              "refers_to long, payload_digest string, payload_bytes long, record_offset long, record_length long")


def _captures(name: str, data: bytes) -> list[tuple]:
    """The captures of an archive in the order of URL key, time and page."""
    rows = []
    for headers, offset, length, block in read_records(data):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, refers_to = headers["WARC-Payload-Digest"].removeprefix("sha1:"), None
        if headers["WARC-Type"] == "revisit":
            refers_to = int(headers["WARC-Refers-To"][10:-1])
        elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{name}: the payload at byte {offset} isn't what its headers say")
        rows.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], int(headers["WARC-Record-ID"][10:-1]),
                     headers["WARC-Type"], refers_to, digest, size, offset, length))
    return [(name, place, *row) for place, row in enumerate(sorted(rows, key=lambda r: r[:3]))]


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted captures of every archive in a folder; `place` counts within an archive."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    types = [pa.string() if " string" in column else pa.int64() for column in RUN_SCHEMA.split(", ")]
    names = [column.split()[0] for column in RUN_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = _captures(path.as_py().rsplit("/", 1)[-1], content.as_py())
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return files.mapInArrow(run, RUN_SCHEMA)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs. Each inner node of the tree keeps the loser of its last match, so the
    next winner takes one comparison per level."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    k = len(sources)
    losers = [-1] * k

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    def play(leaf: int) -> int:
        winner, node = leaf, (leaf + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = winner
                return -1
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    best = -1
    for leaf in range(k):
        best = max(best, play(leaf))
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        best = play(best)


def merge_index(runs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Merge the archives' runs into one index, ordered by URL key, time and page.

    The boundaries between tasks come from a sample of at most about 100,000 captures. They only
    balance the work, and may fall between two captures of one URL, so a URL with very many
    captures is spread as well.
    """
    spark = runs.sparkSession
    n = runs.count()
    key = ["url_key", "captured_at", "page_id"]
    sample = sorted(tuple(r) for r in runs.select(key).sample(min(1.0, 100_000 / max(n, 1)), 1).collect())
    ranges = -(-n // range_rows) or 1
    bounds = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []
    part = F.lit(0)
    if bounds:
        table = spark.sparkContext.broadcast(bounds)

        @F.pandas_udf("int")
        def range_of(urls, times, pages):
            from bisect import bisect_right
            return urls.combine(times, lambda u, t: (u, t)).combine(
                pages, lambda a, p: bisect_right(table.value, (*a, p))).astype("int32")

        part = range_of(*key)
    dealt = runs.withColumn("range", part.cast("int"))
    dealt = dealt.repartitionByRange(len(bounds) + 1, "range").sortWithinPartitions("range", "archive", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["range"]):
            table = table.drop_columns(["range"]).combine_chunks()
            archives = table["archive"].to_numpy()
            cuts = [0, *(np.flatnonzero(archives[1:] != archives[:-1]) + 1).tolist(), len(archives)]
            keys = list(zip(*(table[c].to_pylist() for c in key), range(len(archives)), strict=True))
            order = [row[-1] for row in merge_runs(keys[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))]
            yield from table.take(pa.array(order, pa.int64())).to_batches()

    return dealt.mapInArrow(run, runs.schema)


def archive_pages(pages: DataFrame, captured_at: str = CAPTURED_AT, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to archives, read these back and return their merged index.

    A null html counts as empty, a null url as an empty one. Pages without a column captured_at
    get the given time. Of pages with equal payloads of at least `least_bytes` the one with the
    smallest page_id is the response and the others revisit it. Page ids are unique.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns \
        else F.lit(captured_at)
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                          F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"), time.alias("captured_at"))
    write_archives(source, f"{scratch.folder}/warc", least_bytes)
    return merge_index(scratch.save(read_runs(pages.sparkSession, f"{scratch.folder}/warc"), "runs"))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages; one row per capture from the merged index."""
    index = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "record_offset", "record_length")
