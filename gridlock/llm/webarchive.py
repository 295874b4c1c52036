"""Write web pages as WARC archives and read such archives back.

Archives are plain text files whose records end with two line breaks, so
Spark's text writer produces them and its reader can split them anywhere. A
reader that starts in the middle of a file cannot tell a record from a payload
that contains one. So each task notes where every "WARC/1.0" line would lead if
it were a record, and only what can be reached from the start of the file
counts. Following one record after the other would take as many steps as there
are records; a task shortens its own part to "who enters here leaves there",
and pointer jumping joins the parts in a logarithmic number of steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlock.session import cut_lineage

MAGIC = "WARC/1.0\r\n"
LEAST_REVISIT = 1000
#: A lookup table of at most this many short rows is sent to all tasks.
SMALL_ROWS = 200_000
_ID = re.compile(rb"<urn:page:(-?\d*)>")
SEGMENT = "file string, block long, place long, size long, page_id long, type string, refers_to long, next long, payload_bytes long, payload_digest string, whole boolean"


def _if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else rows


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Store a record for each page, with the html as payload, in new WARC files under `path`.

    Of pages with equal payloads of `LEAST_REVISIT` bytes or more the one with the
    greatest id is stored in full as a response; the others become revisit
    records that refer to it. A null html is an empty payload, a null url is left out.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.regexp_replace(F.col(url).cast("string"), r"[\r\n]", "").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    large = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    repeated = cut_lineage(large.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(_if_small(repeated), "digest", "left")
    again = (F.octet_length("html") >= LEAST_REVISIT) & (F.col("id") < F.col("first"))
    again = F.coalesce(again, F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    named = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", named(F.col("id"))),
        F.when(again, F.concat(line("WARC-Refers-To", named(F.col("first"))), F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: `page_id`, `record_type`, `payload_bytes`, `payload_digest` (SHA-1, hex) and `refers_to`.

    Length and digest of a revisit are those of the payload it refers to.
    """
    segments = _segments(spark, path)
    noted = cut_lineage(segments.mapInArrow(_note_successors, SEGMENT))
    sizes = noted.groupBy("file", "block").agg(F.sum("size").alias("length"))
    starts = sizes.select("file", "block", F.coalesce(F.sum("length").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"), "length")
    placed = cut_lineage(noted.join(_if_small(starts), ["file", "block"]).withColumn("place", F.col("place") + F.col("base")).withColumn("next", F.col("next") + F.col("base")))
    entries = _entries(placed)
    walked = placed.groupBy("file", "block").cogroup(entries.groupBy("entry_file", "entry_block")).applyInArrow(_walk, SEGMENT + ", base long, length long")
    records = cut_lineage(walked)
    whole, torn = records.where("whole"), records.where("not whole")
    if not torn.isEmpty():
        whole = whole.unionByName(_mend(segments, noted, starts, torn).select(whole.columns))
    full = whole.where("type = 'response'").select(F.col("page_id").alias("target"), F.col("payload_bytes").alias("full_bytes"))
    revisits = whole.where("type = 'revisit'").join(full, F.col("refers_to") == F.col("target"), "left").withColumn("payload_bytes", F.col("full_bytes"))
    columns = ["page_id", F.col("type").alias("record_type"), "payload_bytes", "payload_digest", "refers_to"]
    return whole.where("type = 'response'").select(*columns).unionByName(revisits.select(*columns))


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two magic lines, in file order within each block that a task reads."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For each segment its length with the magic line behind it, and where the magic line before it stands, from the start of its block."""
    block, at = None, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("value")).to_numpy(zero_copy_only=False).astype(np.int64) + len(MAGIC)
        places = np.empty(len(sizes), np.int64)
        for k, key in enumerate(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist())):
            if key != block:
                block, at = key, 0
            places[k] = at - len(MAGIC)
            at += int(sizes[k])
        yield batch, sizes, places


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n"))}


def _read_record(value: bytes) -> tuple[int, int | None, str, int | None, str | None, bytes] | None:
    """Of a record without its magic line: length, page, type, reference, digest and block; None if it has no valid head."""
    head, found, _ = value.partition(b"\r\n\r\n")
    fields = _fields(head) if found else {}
    length, name = fields.get(b"content-length", b""), _ID.fullmatch(fields.get(b"warc-record-id", b""))
    if not length.isdigit() or b"warc-type" not in fields:
        return None
    refers = _ID.fullmatch(fields.get(b"warc-refers-to", b""))
    page, target = (int(m[1]) if m and m[1] else None for m in (name, refers))
    digest = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode() or None
    size = len(head) + 4 + int(length)
    return size, page, fields[b"warc-type"].decode(errors="replace"), target, digest, value[len(head) + 4 : size]


def _payload(kind: str, block: bytes, digest: str | None) -> tuple[int | None, str | None]:
    if kind == "revisit":
        return None, digest
    payload = block.partition(b"\r\n\r\n")[2]
    return len(payload), hashlib.sha1(payload).hexdigest()


def _note_successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SEGMENT.split(", ")]
    for batch, sizes, places in _places(batches):
        rows = []
        for value, place, size in zip(batch.column("value").to_pylist(), places.tolist(), sizes.tolist()):
            record = _read_record(value)
            if record is None:
                rows.append((None, None, None, None, None, None, None))
                continue
            length, page, kind, target, digest, block = record
            whole = len(value) >= length
            rows.append((page, kind, target, place + len(MAGIC) + length + 4, *(_payload(kind, block, digest) if whole else (None, digest)), whole))
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_())
        columns = zip(*rows) if rows else [[]] * 7
        arrays = [batch.column("file"), batch.column("block"), pa.array(places), pa.array(sizes), *(pa.array(c, t) for c, t in zip(columns, types))]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _entries(placed: DataFrame) -> DataFrame:
    """Where the chain of records that starts the file enters each block."""
    exits = placed.groupBy("file", "block").applyInArrow(_leave, "file string, place long, exit long")
    pointers = cut_lineage(exits)
    reached = cut_lineage(placed.select("file").distinct().withColumn("place", F.lit(0).cast("long")))
    known = reached.count()
    while True:
        step = reached.join(pointers, ["file", "place"]).select("file", F.col("exit").alias("place"))
        reached = cut_lineage(reached.union(step).distinct())
        if (now := reached.count()) == known:
            break
        known = now
        onward = pointers.select("file", F.col("place").alias("exit"), F.col("exit").alias("far"))
        pointers = cut_lineage(pointers.join(onward, ["file", "exit"], "left").select("file", "place", F.coalesce("far", "exit").alias("exit")))
    entries = placed.select("file", "block", "place").join(reached, ["file", "place"], "left_semi")
    return entries.select(F.col("file").alias("entry_file"), F.col("block").alias("entry_block"), F.col("place").alias("entry"))


def _leave(table: pa.Table) -> pa.Table:
    """For each candidate of a block the first successor beyond the block."""
    table = table.filter(pc.is_valid(table.column("next")))
    places, onward = table.column("place").to_pylist(), table.column("next").to_pylist()
    exits: dict[int, int] = {}
    for place, successor in sorted(zip(places, onward), reverse=True):
        exits[place] = exits.get(successor, successor)
    return pa.table([table.column("file"), table.column("place"), pa.array([exits[p] for p in places], pa.int64())], names=["file", "place", "exit"])


def _walk(table: pa.Table, entries: pa.Table) -> pa.Table:
    """The candidates of a block that a chain from its entries passes."""
    onward = dict(zip(table.column("place").to_pylist(), table.column("next").to_pylist()))
    passed = set()
    for place in entries.column("entry").to_pylist():
        while place is not None and place in onward and place not in passed:
            passed.add(place)
            place = onward[place]
    return table.filter(pa.array([p in passed and n is not None for p, n in onward.items()], pa.bool_()))


def _mend(segments: DataFrame, noted: DataFrame, starts: DataFrame, torn: DataFrame) -> DataFrame:
    """Put records together whose payload contains magic lines: their text is read again, in all its segments."""
    wanted = _if_small(torn.select("file", F.col("place").alias("record"), "next"))
    places = noted.select("file", "block", F.col("place").alias("within")).join(_if_small(starts), ["file", "block"]).withColumn("place", F.col("within") + F.col("base"))
    held = Window.partitionBy("file").orderBy("place")
    owned = places.join(wanted.withColumn("place", F.col("record")), ["file", "place"], "left")
    owned = owned.withColumn("record", F.last("record", True).over(held)).withColumn("next", F.last("next", True).over(held)).where("place < next")
    texts = segments.mapInArrow(_with_places, "file string, block long, within long, value binary")
    parts = texts.join(_if_small(cut_lineage(owned.select("file", "block", "within", "place", "record"))), ["file", "block", "within"])
    return parts.groupBy("file", "record").applyInArrow(_join_parts, SEGMENT + ", base long, length long")


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, places in _places(batches):
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), pa.array(places), batch.column("value")], names=["file", "block", "within", "value"])


def _join_parts(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    _, page, kind, target, digest, block = _read_record(MAGIC.encode().join(table.column("value").to_pylist()))
    size, digest = _payload(kind, block, digest)
    row = {"file": table.column("file")[0].as_py(), "block": 0, "place": 0, "size": 0, "page_id": page, "type": kind, "refers_to": target, "next": 0, "payload_bytes": size, "payload_digest": digest, "whole": True, "base": 0, "length": 0}
    return pa.table({name: pa.array([value], pa.string() if name in ("file", "type", "payload_digest") else pa.bool_() if name == "whole" else pa.int64()) for name, value in row.items()})
