r"""Web archives of pages: writing, reading back, and one ordered index over all of them.

``write_archives`` stores pages as gzipped WARC/1.1 files. Of pages with equal payloads only
the one with the smallest id keeps its payload (a response record); the others are revisit
records that refer to it. Spark's text writer produces the files: a WARC record ends in
\r\n\r\n, which is the line separator here, so a task that is lost is simply run again.

``read_archives`` parses such files by their content lengths, one record at a time, so neither long
pages nor large archives fill a task's memory. ``capture_history`` orders all
captures by URL key and time: every archive's captures form a locally sorted run; the runs are
cut at common range bounds, and each range is merged from its runs with a loser tree.

Rows without a page id are left out. A null payload is empty; a null URL is stored as an
empty one. Of rows that repeat a page id, each gets its record. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.session import scratch_path

#: Payloads below this many bytes are stored again each time.
REVISIT_BYTES = 100

#: Records in one archive file at most.
RECORDS_A_FILE = 5_000

#: Captures that one task merges, about.
CAPTURES_A_RANGE = 200_000

_END = "\r\n"
_BREAK = b"\r\n\r\n"
CAPTURES = ("page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, archive string, record int")


def _head(*fields: tuple[str, Column | str]) -> Column:
    parts: list[Column] = []
    for name, value in fields:
        parts += [F.lit(f"{_END}{name}: "), F.lit(value) if isinstance(value, str) else value]
    return F.concat(*parts, F.lit(_END * 2))


def write_archives(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each page to gzipped WARC files in the new folder ``path``.

    ``captured_at`` is a timestamp: a column of ``pages`` or a constant.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("url"),
        F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"), payload.alias("payload"),
        F.octet_length(payload).cast("string").alias("bytes"), F.sha2(F.encode(payload, "UTF-8"), 256).alias("digest"))
    repeated = (rows.where(F.col("bytes").cast("long") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes"), F.lit(_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    refers = F.when(revisit, F.concat(F.lit(f"{_END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                            f"{_END}WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))).otherwise("")
    head = F.concat(F.lit("WARC/1.1"), _head(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        ("WARC-Date", F.col("at")), ("WARC-Target-URI", F.col("url")), ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"), refers)), ("Content-Length", F.octet_length(block).cast("string"))))
    (rows.join(repeated, "digest", "left").select(F.concat(head, block).alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every WARC record in a stream that is cut wherever an empty line ends."""
    buffer, head, body, end = bytearray(), None, 0, 0
    for piece in pieces:
        buffer += piece + _BREAK
        while True:
            if head is None:
                if (body := buffer.find(_BREAK) + len(_BREAK)) < len(_BREAK):
                    break
                fields = [line.partition(": ") for line in buffer[:body - len(_BREAK)].decode().split(_END) if ": " in line]
                if not fields:  # empty lines between records
                    del buffer[:body]
                    continue
                head = {name.lower(): value for name, _, value in fields}
                end = body + int(head["content-length"])
            if len(buffer) < end + len(_BREAK):
                break
            yield head, bytes(buffer[body:end])
            del buffer[:end + len(_BREAK)]
            head = None


def url_key(url: str) -> str:
    """A URL for sorting: host parts reversed, no scheme, www, default port or fragment, parameters in order."""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url
    query = urlencode(sorted(parse_qsl(parts.query, keep_blank_values=True)))
    return ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "") + ")" + (parts.path or "/").lower() + f"?{query}" * bool(query)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The captures in all gzipped archives below ``path``.

    Each archive's are sorted by URL key, time and page; with payloads they stay in the order
    stored. A response's size and digest are taken from its payload, a revisit's from its headers.
    """
    schema = CAPTURES + ", payload binary" * with_payload
    names = [x.split()[0] for x in schema.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[x.split()[1]] for x in schema.split(", ")]

    def captures(archive: str, pieces: Iterable[bytes]) -> Iterator[tuple]:
        for n, (head, block) in enumerate(records(pieces)):
            http, _, payload = block.partition(_BREAK)
            revisit = head["warc-type"] == "revisit"
            refers = re.search(r"-?\d+", head.get("warc-refers-to", ""))
            size = int(re.search(rb"(?i)content-length: (\d+)", http)[1]) if revisit else len(payload)
            digest = head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
            yield (int(re.search(r"-?\d+", head["warc-record-id"])[0]), head["warc-target-uri"], url_key(head["warc-target-uri"]), head["warc-date"],
                   head["warc-type"], int(refers[0]) if refers else None, size, digest, archive, n, *[payload] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = ((name.as_py(), piece.as_py()) for batch in batches for name, piece in zip(batch.column(0), batch.column(1), strict=True))
        for archive, rows in groupby(stream, key=itemgetter(0)):
            run = captures(archive, map(itemgetter(1), rows))
            for part in batched(run if with_payload else sorted(run, key=_order), 20 if with_payload else 5000):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)

    # A gzipped file is read from its start by one task, in order.
    files = spark.read.option("lineSep", _BREAK.decode()).option("pathGlobFilter", "*.gz").text(path)
    return files.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(read, schema)


def _order(capture: tuple) -> tuple:
    return capture[2], capture[3], capture[0], capture[8], capture[9]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there."""
    heads = [iter(run) for run in runs]
    front = [next(head, None) for head in heads]
    keys = [None if x is None else _order(x) for x in front]
    k = len(runs)

    def wins(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])

    losers, winner_at = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winner_at[2 * node], winner_at[2 * node + 1]
        winner_at[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    winner = winner_at[1] if k > 1 else 0
    while k and keys[winner] is not None:
        yield front[winner]
        front[winner] = next(heads[winner], None)
        keys[winner] = None if front[winner] is None else _order(front[winner])
        node = (winner + k) // 2
        while node:
            if not wins(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """``read_archives`` rows in one order over all partitions: URL key, time, page.

    The runs are stored first, so finding the range bounds doesn't parse the archives again.
    """
    path = scratch_path(spark, "captures")
    captures.write.parquet(path)
    runs = spark.read.parquet(path)
    ranges = max(1, -(-runs.count() // CAPTURES_A_RANGE))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts.setdefault(row[8], []).append(row)
        out: list[tuple] = []
        for row in merge_runs([sorted(run, key=_order) for run in parts.values()]):  # sorted already, unless a run came in pieces
            out.append(row)
            if len(out) == 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)
                out = []
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURES)


def archive_pages(spark: SparkSession, pages: DataFrame, path: str, captured_at: Column, **columns: str) -> DataFrame:
    """Write ``pages`` as archives to ``path`` and return the capture history read back from them."""
    write_archives(pages, path, captured_at, **columns)
    return capture_history(spark, read_archives(spark, path))
