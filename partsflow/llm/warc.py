"""Writes pages as WARC archives and builds one sorted index over them.

A payload that another record has is written once; the others are revisits.
Every archive is read back into a run of captures sorted by URL key and time.
The runs are cut into key ranges, and in each range a loser tree merges them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.session import scratch_path, stored

END = "\r\n"
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
ORDER = ["url_key", "captured_at", "page_id"]
RUN = ("run string, url_key string, captured_at string, page_id long, url string, record_type string, "
       "payload_bytes long, payload_digest string, refers_to long")


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, records_per_file: int = 10_000) -> None:
    """Writes gzipped WARC files.  ``pages`` has page_id, url, html and
    captured_at (text).  Of equal payloads of ``least_bytes`` or more, the one
    with the largest page_id is stored."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", "captured_at").withColumns({"payload": payload, "n": F.octet_length(payload), "digest": F.sha1(payload.cast("binary"))})
    large = pages.where(F.col("n") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    pages = pages.join(large.where("copies > 1").drop("copies"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))), _header("WARC-Date", F.col("captured_at")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), _header("WARC-Payload-Length", F.col("n")),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("original")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http;msgtype=response{END}"), _header("Content-Length", F.octet_length(block)), F.lit(END), block)
    record = record.alias("value")
    pages.select(record).write.option("lineSep", END * 2).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode("utf-8").split(END)[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        end = body + int(headers["Content-Length"])
        yield headers, archive[body:end]
        at = end + 4


def url_key(url: str) -> str:
    """Host parts from the last to the first, then path and query, so that a
    site's pages sort together; scheme, www, case and fragment don't count."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + ("?" + parts.query.lower() if parts.query else "")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of each archive, sorted within it.  Digest and length of a
    response are taken from the payload as read."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for headers, block in records(gzip.decompress(content)):
                    kind, url = headers["WARC-Type"], headers.get("WARC-Target-URI", "")
                    payload = block[len(HTTP):]
                    n, digest = (len(payload), hashlib.sha1(payload).hexdigest()) if kind == "response" else (
                        int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    rows.append((path, url_key(url), headers.get("WARC-Date", ""), _page(headers["WARC-Record-ID"]), url, kind, n, digest, _page(headers.get("WARC-Refers-To"))))
                rows.sort(key=lambda r: (r[1], r[2], r[3] is not None, r[3] or 0))
                run = pd.DataFrame(rows, columns=[x.split()[0] for x in RUN.split(", ")])
                yield run.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content").mapInPandas(read, RUN)


def merged(runs: list[list]) -> Iterator[tuple[int, int]]:
    """(run, position) of all entries in order, by a loser tree: each inner
    node keeps the loser of its match, so the next winner is found along one
    path from leaf to root."""
    k = len(runs)
    at = [0] * k
    # The run's number breaks ties; a finished run loses to every other.
    head = lambda r: (at[r] >= len(runs[r]), runs[r][at[r]] if at[r] < len(runs[r]) else None, r)
    less = lambda a, b: (a[0], a[2]) < (b[0], b[2]) if a[0] or b[0] else a[1:] < b[1:]
    heads = [head(r) for r in range(k)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if less(heads[a], heads[b]) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and not heads[best][0]:
        yield best, at[best]
        at[best] += 1
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if less(heads[losers[node]], heads[best]):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page_id.

    Ranges are cut by all three, so the captures of one much visited URL are
    merged by several tasks."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        own = pd.concat(parts, ignore_index=True)
        slices = [x.index.to_numpy() for _, x in own.groupby("run", sort=False)]
        keys = list(zip(own["url_key"], own["captured_at"], own["page_id"].notna(), own["page_id"].fillna(0)))
        # Blocks of a run arrive in order from each task, but the tasks' blocks may not.
        slices = [sorted(rows, key=keys.__getitem__) for rows in slices]
        order = [slices[r][i] for r, i in merged([[keys[i] for i in rows] for rows in slices])]
        for i in range(0, len(order), 10_000):
            yield own.iloc[order[i:i + 10_000]]

    return runs.repartitionByRange(*ORDER).mapInPandas(merge, RUN)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in the shared folder and returns the index.

    A null html is an empty payload, a null URL an empty one; a repeated
    page_id gives as many records; other columns are ignored."""
    spark = pages.sparkSession
    folder = scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    write_archives(pages, folder)
    return capture_index(stored(capture_runs(spark, folder), "capture-runs"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives the whole ``pages`` table.  It has no capture times, so pages
    count as captured a second apart, in the order of their ids."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    time = F.date_format(F.timestamp_seconds(F.lit(1_704_067_200) + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return archive_pages(pages.withColumn("captured_at", time)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
