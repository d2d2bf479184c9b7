"""WARC archives of web pages: written with revisit records for equal payloads, and read in parallel."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import broadcast_if_small, stored

#: What the first line of every record starts with, and how it goes on in the versions that are known.
MAGIC, VERSIONS = b"WARC/1.", (b"0\r\n", b"1\r\n")
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_FIELD = re.compile(rb"(?im)^([a-z-]+): *([^\r\n]*)")
_RECORD = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hexadecimal digits are four of base 32."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _escaped(url: Column) -> Column:
    """Spaces and control characters, which would end or split a header line, as percent codes."""
    code = lambda c: F.when(c <= " ", F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c)
    return F.when(url.rlike(r"[\x00-\x20]"), F.array_join(F.transform(F.regexp_extract_all(url, F.lit("(?s)."), F.lit(0)), code), "")).otherwise(url)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a WARC record for each page to uncompressed archives under `path`, a file for each task.

    Of pages with equal payloads of at least `least_revisit_bytes` bytes, that with the smallest id is
    a response, and the others are revisits that refer to it and hold no payload. A null payload
    is written as an empty one, and a null address as an empty one. A page without an id is
    always a response. Where an id repeats, each of its rows with the payload is a response if the id is the smallest.
    """
    rows = pages.select(F.col(id_col).alias("id"), _escaped(F.coalesce(F.col(url_col), F.lit(""))).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("string").alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    firsts = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(broadcast_if_small(stored(firsts, "repeated-payloads"), 80), "digest", "left")
    revisit = F.coalesce((F.col("first") != F.col("id")) & (F.col("size") >= least_revisit_bytes), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit((MAGIC + VERSIONS[0]).decode()), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.mode("overwrite").option("lineSep", _END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all uncompressed archives under `path`, split over tasks at any size.

    Tasks cut the files wherever a record's first line stands. That line may also stand inside a
    payload, so each piece is only a candidate: its header tells where its successor starts. The
    links from each candidate to its successor are followed from the start of the file, doubled at
    each step, and only what they reach is a record. A record that such a line has cut is put together again.

    Records may be of version 1.0 or 1.1 and of any type. The payload is what follows the headers of an HTTP message, and
    the whole block of a record that holds none, such as the one that describes the archive.

    Returns `page_id` and `refers_to` (the last part of the record ids, as strings), `url`, `record_type`,
    `payload` (null for revisits), and `payload_bytes` and `payload_digest` of the full payload: computed
    from the payload of a response, and as declared for a revisit. No files or empty ones give no rows; a file that
    doesn't start with a record raises a ValueError.
    """
    pieces = spark.read.option("lineSep", MAGIC.decode()).text(path).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    candidates = stored(pieces.mapInArrow(_candidates, "file string, block long, at long, size long, length long"), "record-candidates")
    cut = stored(_cut_records(candidates), "cut-records")
    placed = pieces.mapInArrow(_placed, "file string, block long, at long, value binary").join(broadcast_if_small(cut, 200), ["file", "block", "at"], "left")
    whole = placed.where("owner is null").select("value")
    order = F.array_sort(F.collect_list(F.struct("start", "value")))
    joined = placed.where("owner >= 0").groupBy("file", "owner").agg(F.transform(order, lambda x: x["value"]).alias("values"))
    put_together = joined.select(F.aggregate(F.slice("values", 2, F.greatest(F.size("values") - 1, F.lit(0))), F.element_at("values", 1), lambda a, b: F.concat(a, F.lit(MAGIC), b)).alias("value"))
    found = whole.unionByName(put_together).mapInArrow(_records, _RECORD)
    response = F.col("payload").isNotNull()
    return found.withColumns({"payload_bytes": F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")), "payload_digest": F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest"))})


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the sizes of its pieces and where they start, counted from the first piece of their split."""
    split, at = None, 0
    for batch in batches:
        sizes, places = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for i, (value, file, block) in enumerate(zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            if (file, block) != split:
                split, at = (file, block), 0
            sizes[i], places[i] = value.as_buffer().size, at
            at += int(sizes[i]) + len(MAGIC)
        yield batch, sizes, places


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, places in _with_places(batches):
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(places), batch.column(0)], names=["file", "block", "at", "value"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece the length of the record that starts with it, from one first line to the next, or -1 if it has no such header."""
    for batch, sizes, places in _with_places(batches):
        lengths = np.full(len(batch), -1, np.int64)
        for i, value in enumerate(batch.column(0)):
            header, end, _ = value.as_buffer().to_pybytes().partition(b"\r\n\r\n")
            length = dict((k.lower(), v) for k, v in _FIELD.findall(header)).get(b"content-length", b"")
            if end and header.startswith(VERSIONS) and length.isdigit() and len(length) < 19:
                lengths[i] = len(header) + 8 + int(length) + len(MAGIC)
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(places), pa.array(sizes), pa.array(lengths)], names=["file", "block", "at", "size", "length"])


def _cut_records(candidates: DataFrame) -> DataFrame:
    """Pieces that aren't whole records: file, block, at, start, and as owner the start of the record they belong to, or -1."""
    splits = candidates.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("total"))
    base = splits.select("file", "block", (F.sum("total").over(Window.partitionBy("file").orderBy("block")) - F.col("total")).alias("base"))
    links = candidates.join(base, ["file", "block"]).withColumn("start", F.col("base") + F.col("at"))
    links = stored(links.withColumn("next", F.when(F.col("length") >= 0, F.col("start") + F.col("length")).otherwise(-1)).select("file", "block", "at", "start", "size", "next"), "record-links")
    starts_right = F.max((F.col("start") == len(MAGIC)) & (F.col("next") >= 0))
    foreign = links.groupBy("file").agg(starts_right.alias("right"), F.max("size").alias("longest")).where("not right and longest > 0").limit(3).collect()
    if foreign:
        raise ValueError(f"not a WARC archive of version 1.0 or 1.1: {', '.join(r['file'] for r in foreign)}")
    # Within a split, a task follows the links to the first place beyond it; steps over splits are few.
    leaving = stored(links.groupBy("file", "block").applyInArrow(_leaving, "file string, start long, next long"), "split-links")
    reached = leaving.where(F.col("start") == len(MAGIC)).select("file", "start")
    known, before = stored(reached, "record-starts"), -1
    while (count := known.count()) != before:
        before = count
        ahead = known.join(leaving, ["file", "start"]).select("file", F.col("next").alias("start"))
        known = stored(known.unionByName(ahead).distinct(), "record-starts")
        leaving = stored(leaving.alias("a").join(leaving.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.next") == F.col("b.start"))).select("a.file", "a.start", "b.next"), "split-links")
    marked = links.join(known.withColumn("entry", F.lit(True)), ["file", "start"], "left").groupBy("file", "block").applyInArrow(_marked, "file string, block long, at long, start long, size long, next long, real boolean")
    # A record is whole if the next first line is where it ends.
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    whole = F.col("real") & (F.col("next") == F.col("start") + F.col("size") + len(MAGIC))
    return marked.withColumn("owner", F.coalesce(owner, F.lit(-1))).where(~whole).select("file", "block", "at", "start", "owner")


def _chain(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a split in order, their starts and successors, and the row of each successor or else the number of rows."""
    table = table.sort_by("start")
    start, following = table.column("start").to_numpy(), table.column("next").to_numpy()
    at = np.searchsorted(start, following)
    return table, start, following, np.where(start[np.minimum(at, len(start) - 1)] == following, at, len(start))


def _leaving(table: pa.Table) -> pa.Table:
    """Where the links from each candidate leave the split, by pointer jumping."""
    table, start, following, at = _chain(table)
    last = np.append(np.arange(len(start)), len(start))  # the row from which the chain leaves
    jump = np.append(at, len(start))
    while (jump < len(start)).any():
        inside = jump < len(start)
        last[inside] = last[jump[inside]]
        jump = np.where(inside, jump[jump], jump)
    return pa.table({"file": table.column("file"), "start": start, "next": following[last[:-1]]})


def _marked(table: pa.Table) -> pa.Table:
    """Mark the candidates that links reach from the one at which the file's chain enters the split."""
    table, start, _, at = _chain(table)
    real = np.append(np.array(table.column("entry").fill_null(False).to_numpy(), bool), False)
    for i in np.flatnonzero(real)[:1]:
        while i < len(start):
            real[i] = True
            i = at[i]
    return table.drop_columns(["entry"]).append_column("real", pa.array(real[:-1])).select(["file", "block", "at", "start", "size", "next", "real"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(0):
            header, _, rest = value.as_buffer().to_pybytes().partition(b"\r\n\r\n")
            fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(header)}
            block = rest[: int(fields["content-length"])]
            http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").lower().startswith("application/http") else (b"", b"", block)
            page = lambda name, fields=fields: fields[name].strip("<>").rpartition(":")[2] or None if name in fields else None
            revisit = fields["warc-type"] == "revisit"
            length = {k.lower(): v for k, v in _FIELD.findall(http)}.get(b"content-length")
            rows.append((page("warc-record-id"), fields.get("warc-target-uri"), int(length) if length else None, fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields["warc-type"], page("warc-refers-to"), None if revisit else payload))
        names = [x.split()[0] for x in _RECORD.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
