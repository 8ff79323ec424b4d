"""Web archive (WARC) files: writing pages without repeating payloads, and reading them in parallel.

Archives have no index, and the words that open a record may also stand inside a payload.
To read a file by ranges, each task looks for every place in its range that could open a
record, and notes where the record would end, which is where the next one would open.  From
the start of the file these links are followed by pointer jumping.  What they reach are
records; all other candidates were text inside payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.storage import stored
from trialworks.llm.word_hashes import slices

_MAGIC = b"WARC/1.1\r\n"
_HEAD = re.compile(rb"WARC/1\.1\r\n((?:[^\r\n]+\r\n)+)\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_STEP = 1 << 16


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record: the page as an HTTP response, or a revisit of ``original`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(original) if original is not None else "",
        "WARC-Profile": _PROFILE if original is not None else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return _MAGIC + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _write(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, size, out = f"pages-{uuid.uuid4().hex}.warc", 0, None  # an attempt that is lost leaves a file that no table names
        for piece in slices(batches, "html"):
            if not out:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}")
            for page_id, url, html, sha1, original in zip(*(piece[c].to_pylist() for c in ("page_id", "url", "html", "sha1", "original"))):
                size += out.write(_record(page_id, url, (html or "").encode(), base64.b32encode(bytes.fromhex(sha1)).decode(), original))
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "bytes"])

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` to WARC files in the new folder ``folder``.

    ``folder`` is on storage that all executors share.  The payload is ``html`` in UTF-8.  Of
    rows with equal payloads, the one with the largest page_id is stored in full as a response
    and the others as revisits of it.  Returns ``path`` and ``bytes`` of every file.

    A null html is an empty payload.  Rows without page_id are revisits only if a row with
    one has the same payload.  Rows that repeat the largest page_id are all responses.  An
    empty table gives no files.  Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    copies = rows.groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    rows = rows.join(copies, "sha1", "left").select("page_id", "url", "html", "sha1", original.alias("original"))
    return stored(rows.mapInArrow(_write(folder), "path string, bytes long"), "archive_files")


def _open(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def _head(file: pa.NativeFile, at: int) -> tuple[dict[str, str], int, int] | None:
    """Header fields, start of the block and start of the next record, if a record could open at ``at``."""
    data = b""
    while b"\r\n\r\n" not in data:
        file.seek(at + len(data))
        more = file.read(_STEP)
        if not more or not (data := data + more).startswith(_MAGIC):
            return None
    if not (found := _HEAD.match(data)):
        return None
    fields = dict(line.split(": ", 1) for line in found[1].decode(errors="replace").split("\r\n") if ": " in line)
    length = fields.get("Content-Length", "")
    return (fields, at + found.end(), at + found.end() + int(length) + 4) if re.fullmatch("[0-9]{1,18}", length) else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, begin, end in zip(*(batch[c].to_pylist() for c in ("path", "begin", "end"))):
            rows = []
            with _open(path) as file:
                file.seek(begin)
                data = file.read(end - begin + len(_MAGIC) - 1)
                at = data.find(_MAGIC)
                while at >= 0:
                    if head := _head(file, begin + at):
                        rows.append((path, begin + at, head[2]))
                    at = data.find(_MAGIC, at + 1)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "at", "next"])


def _tasks(spark: SparkSession, ranges: int) -> int:
    """One task for each range, up to four times the session's shuffle partitions; then each reads several."""
    return max(1, min(ranges, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def record_starts(files: DataFrame, range_bytes: int) -> DataFrame:
    """``path`` and ``at`` of every record, found from all ranges of the files at once.

    ``jumps`` leads from each candidate to the one that lies 1, 2, 4, ... records further on.
    With each round twice as many records are known, so few rounds do for long files.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + range_bytes, "bytes").alias("end"))
    ranges = ranges.repartition(_tasks(ranges.sparkSession, ranges.count()), "path", "begin")
    candidates = jumps = stored(ranges.mapInArrow(_candidates, "path string, at long, next long"), "record_candidates")
    reached = jumps.filter("at = 0").select("path", "at")
    known = reached.count()
    while True:
        further = reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.union(further.join(candidates, ["path", "at"], "left_semi")).distinct(), "record_starts")
        before, known = known, reached.count()
        if known == before:
            return reached
        after = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = stored(jumps.join(after, ["path", "next"]).select("path", "at", F.col("then").alias("next")), "record_jumps")


def _page(record_id: str) -> int | None:
    return int(found[1]) if (found := re.fullmatch("<urn:x-page:(-?[0-9]+)>", record_id)) else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places: dict[str, list[int]] = {}
        for path, at in zip(batch["path"].to_pylist(), batch["at"].to_pylist()):
            places.setdefault(path, []).append(at)
        for path, starts in places.items():
            rows = []
            with _open(path) as file:
                for at in sorted(starts):
                    fields, begin, after = _head(file, at)
                    file.seek(begin)
                    http, _, payload = file.read(after - 4 - begin).partition(b"\r\n\r\n")
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
                    if fields["WARC-Type"] == "response" and (size != len(payload) or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                        raise ValueError(f"{path}: the payload of the record at {at} does not match its digest")
                    rows.append((_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To", ""))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in _RECORD.split(", ")])


def read_archives(files: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """Every record of the archives, with its payload checked against its digest.

    ``files`` has ``path`` and ``bytes``.  Returns ``page_id``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in base 32; both of the full payload, also for revisits),
    ``record_type`` and ``refers_to`` (the page that a revisit repeats).
    """
    starts = record_starts(files, range_bytes).withColumn("range", F.floor(F.col("at") / range_bytes))
    ranges = files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0]
    return starts.repartition(_tasks(files.sparkSession, int(ranges or 0)), "path", "range").select("path", "at").mapInArrow(_records, _RECORD)
