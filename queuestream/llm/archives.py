"""Web archives (WARC) written and read with Spark.

Long records are cut into segments, and payloads travel in chunked transfer framing.  The
reader groups continuation records by the record they continue, puts the segments in
order, checks the total length and removes the framing.  Repeated payloads are stored once;
later pages refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.session import new_run_dir

# Characters of a segment; with the number of records it bounds the size of a file, which is read whole.
SEGMENT = 4_096
CHUNK = 2_048
RECORDS_PER_FILE = 10_000
# Characters or bytes gathered before rows are passed on.
HELD = 8_000_000
RECORD_END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORDS = (
    "record_id string, kind string, uri string, page_id long, refers_to long, digest string, "
    "payload_bytes long, segment int, total long, block binary"
)


def payload_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def chunked(text: str) -> str:
    """Chunked transfer framing, cut between characters."""
    parts = (text[i:i + CHUNK] for i in range(0, len(text), CHUNK))
    return "".join(f"{len(part.encode()):x}\r\n{part}\r\n" for part in parts) + "0\r\n\r\n"


def dechunked(data: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken."""
    stream, parts = io.BytesIO(data), []
    while True:
        size = int(stream.readline().split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = stream.read(size)
        if len(part) != size or stream.read(2) != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(part)


def record(headers: dict, block: str) -> str:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def page_records(page_id, url: str, html: str, first, digest: str, segment: int = SEGMENT) -> list[str]:
    """The WARC records of one page: a response in one or more segments, or a revisit."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    headers = {
        "WARC-Record-ID": name,
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Line breaks would end the header.
        "WARC-Target-URI": re.sub(r"\s", "%20", url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        block = f"{HTTP}Content-Length: {len(html.encode())}{RECORD_END}"
        return [record(headers | {"WARC-Refers-To-Page-ID": first}, block)]
    block = f"{HTTP}Transfer-Encoding: chunked{RECORD_END}{chunked(html)}"
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    if len(parts) == 1:
        return [record(headers, block)]
    out = [record(headers | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        out.append(record({
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Type": "continuation",
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block.encode()) if number == len(parts) else None,
        }, part))
    return out


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    is stored and the others refer to it.  Rows that repeat this page_id are stored too.  Null html
    counts as an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("hash")
    )
    repeated = (
        pages.where(F.octet_length("html") >= least_bytes).groupBy("hash")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    )

    def build(batches):
        for batch in batches:
            lines, held = [], 0
            for page_id, url, text, first, hashed in batch.itertuples(index=False):
                page_id = None if pd.isna(page_id) else int(page_id)
                first = None if pd.isna(first) or int(first) == page_id else int(first)
                digest = base64.b32encode(bytes.fromhex(hashed)).decode()
                lines += page_records(page_id, url, text, first, digest)
                held += len(text)
                if held > HELD:
                    yield pd.DataFrame({"value": lines})
                    lines, held = [], 0
            yield pd.DataFrame({"value": lines}, dtype=object)

    (
        pages.join(repeated, "hash", "left").select("page_id", "url", "html", "first", "hash")
        .mapInPandas(build, "value string")
        # Each line of the text writer is a record, and the line separator its end.
        .write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def parse(stream):
    """(headers, block) of every record in a WARC stream; header names in lower case."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("record cut short")
        yield headers, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, segments still apart."""

    def number(headers, name):
        return int(headers[name]) if headers.get(name, "None") != "None" else None

    def read(batches):
        for batch in batches:
            for content in batch.content:
                stream = io.BytesIO(content)
                if content[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, held = [], 0
                for headers, block in parse(stream):
                    rows.append((
                        headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                        headers["warc-type"], headers.get("warc-target-uri"), number(headers, "warc-page-id"),
                        number(headers, "warc-refers-to-page-id"),
                        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        int(m[1]) if (m := re.search(rb"(?i)\r\ncontent-length: *(\d+)", block[:4096])) and headers["warc-type"] == "revisit" else None,
                        number(headers, "warc-segment-number") or 1, number(headers, "warc-segment-total-length"), block,
                    ))
                    held += len(block)
                    if held > HELD:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    names = [part.split()[0] for part in RECORDS.split(", ")]

    def frame(rows):
        whole = {n: "Int64" for n in ("page_id", "refers_to", "payload_bytes", "total")}
        return pd.DataFrame(rows, columns=names).astype(whole)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(read, RECORDS)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, with its payload put together (null for revisits).

    A payload whose segments do not add up to the stated length, or whose digest differs,
    is an error.
    """

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series, totals: pd.Series, digests: pd.Series, kinds: pd.Series) -> pd.Series:
        out = []
        for parts, total, digest, kind in zip(blocks, totals, digests, kinds):
            if kind != "response":
                out.append(None)
                continue
            block = b"".join(parts)
            if not pd.isna(total) and len(block) != total:
                raise ValueError("segments missing")
            head, _, body = block.partition(b"\r\n\r\n")
            data = dechunked(body) if b"chunked" in head.lower() else body
            if digest and payload_digest(data) != digest:
                raise ValueError("payload differs from its digest")
            out.append(data)
        return pd.Series(out, dtype=object)

    own = F.col("kind") != "continuation"

    def of_first(name):
        return F.max(F.when(own, F.col(name))).alias(name)

    grouped = read_records(spark, path).groupBy("record_id").agg(
        *(of_first(n) for n in ("kind", "uri", "page_id", "refers_to", "digest", "payload_bytes")),
        F.max("total").alias("total"),
        F.transform(F.sort_array(F.collect_list(F.struct("segment", "block"))), lambda s: s["block"]).alias("blocks"),
    )
    return grouped.withColumn("payload", payload("blocks", "total", "digest", "kind")).select(
        "page_id", F.col("uri").alias("url"), "payload",
        F.coalesce("payload_bytes", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to archives and read back, one row per page."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_pages(spark, path).drop("url", "payload")
