"""Records of gzip CSV files, taken apart by the one task that can read a file, to be parsed by all.

A gzip file can only be read from its start.  That task does no more than tell where records end;
fields are parsed wherever Spark sends the records.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = rb'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = re.compile(rb'(?:(?:%b"[^,]*+|[^",][^,]*+|),)*+%b\Z' % (_QUOTED, _QUOTED))


def _lines_with_quotes(lines: pa.BinaryArray) -> list[int]:
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    quotes = np.flatnonzero(data == ord('"')) + offsets[0]
    return np.unique(np.searchsorted(offsets, quotes, "right") - 1).tolist()


def record_ends(lines: pa.BinaryArray, inside: bool) -> tuple[np.ndarray, bool]:
    """Whether a record ends with each line, and whether the last line ends inside quotes.

    ``inside`` says the same of the line before the first.
    """
    ends, after = np.ones(len(lines), bool), 0
    for i in _lines_with_quotes(lines):
        ends[after:i] = not inside
        inside = bool(_ENDS_INSIDE_QUOTES.match(b'"' * inside + lines[i].as_py()))
        ends[i], after = not inside, i + 1
    ends[after:] = not inside
    return ends, inside


def _records(names: Sequence[str], line_end: str) -> Callable:
    """Lists of whole records, numbered; the header of each file is compared with ``names`` and left out."""
    expected, separator = [n.lower() for n in names], line_end.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, inside, open_lines, header, number = None, False, [], True, 0

        def listed(lines: list[pa.Array], ends: np.ndarray) -> pa.RecordBatch:
            nonlocal header, number
            offsets = pa.array(np.append(0, ends), pa.int32())
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, pa.concat_arrays(lines)), separator)
            filled = pc.greater(pc.binary_length(records), 0)
            records = records if pc.all(filled).as_py() else records.filter(filled)
            if header and len(records):
                found = next(csv.reader([records[0].as_py().decode("utf-8", "replace")]))
                if [n.lower() for n in found] != expected:
                    raise ValueError(f"CSV files differ in their header: {found} and {list(names)}")
                records, header = records.slice(1), False
            number += 1
            whole = pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), records)
            return pa.RecordBatch.from_arrays([pa.array([file]), pa.array([number]), whole], ["file", "number", "records"])

        for batch in batches:
            files = batch["file"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if files[begin] != file:
                    if open_lines:
                        yield listed(open_lines, np.array([sum(map(len, open_lines))]))
                    file, inside, open_lines, header = int(files[begin]), False, [], True
                lines = batch["line"].cast(pa.binary()).slice(begin, end - begin)
                ends, inside = record_ends(lines, inside)
                ends = np.flatnonzero(ends) + 1
                if len(ends):
                    yield listed([*open_lines, lines.slice(0, ends[-1])], ends + sum(map(len, open_lines)))
                    open_lines, lines = [], lines.slice(ends[-1])
                if len(lines):
                    open_lines.append(lines)
        if open_lines:
            yield listed(open_lines, np.array([sum(map(len, open_lines))]))

    return run


def parsed_records(spark: SparkSession, path: str, names: Sequence[str], options: dict[str, str]) -> DataFrame:
    """The rows of gzip CSV files whose headers are ``names``, every column as text."""
    first = spark.read.text(path, lineSep="\n").first()
    line_end = "\r\n" if first and first.value.endswith("\r") else "\r" if first and "\r" in first.value else "\n"
    lines = spark.read.text(path, lineSep=line_end)
    file = F.xxhash64("_metadata.file_path") if len(lines.inputFiles()) > 1 else F.lit(0).cast("long")
    lines = lines.select(file.alias("file"), F.col("value").cast("binary").alias("line"))
    records = lines.mapInArrow(_records(names, line_end), "file long, number long, records array<binary>").repartition("file", "number")
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    row = F.from_csv(F.col("record").cast("string"), schema, options | {"lineSep": "\n"}).alias("row")
    return records.select(F.explode("records").alias("record")).select(row).select("row.*")
