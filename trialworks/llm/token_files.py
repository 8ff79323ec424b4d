"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A corpus folder holds numbered parts.  ``part-N.ids`` is nothing but little-endian unsigned
integers, ``part-N.offsets`` holds one 64-bit integer for each document and one for the end,
and ``part-N.docs`` the documents' ids.  Readers map the files into memory.

The parts are written by tasks that know nothing of each other, so offsets count from the
start of their part.  A part's base, the sum of all ids in the parts before it, turns them
into places in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import stored
from trialworks.llm.tokens import TextEncoder, encoder
from trialworks.llm.word_hashes import slices

_PART = "part long, path string, documents long, ids long"
_NO_ID = np.iinfo(np.int64).min


def _write(folder: str, path: str, end_id: int, dtype: str) -> Callable:
    def written(encode: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if encode.tokenizer.get_vocab_size() - 1 > np.iinfo(dtype).max:
            raise ValueError(f"{dtype} doesn't hold every id of the tokenizer")
        ending = int(end_id).to_bytes(4, "little")
        part, ends, documents = None, [0], []
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{uuid.uuid4().hex}"  # an attempt that is lost leaves a file that no table names
        for piece in slices(batches):
            if part is None:
                part = piece["part"][0].as_py()
                store.create_dir(root)
                out = store.open_output_stream(f"{name}.ids")
            for text in piece["text"].to_pylist():
                ids = np.frombuffer(encode.ids(text) + ending, "<u4").astype(dtype)
                out.write(ids.tobytes())
                ends.append(ends[-1] + len(ids))
            documents += piece["doc_id"].fill_null(_NO_ID).to_pylist()
        if part is None:
            return
        out.close()
        for kind, values in (("offsets", ends), ("docs", documents)):
            with store.open_output_stream(f"{name}.{kind}") as file:
                file.write(np.array(values, "<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, name, len(documents), ends[-1])], ["part", "path", "documents", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(path) as encode:
            yield from written(encode, batches)

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Write the token ids of ``documents`` in ascending doc_id order to the new folder ``folder``.

    ``folder`` is on storage that all executors share.  Each text is encoded as a whole and
    closed by ``end_id``; ``dtype`` must hold every id of the tokenizer.  Returns the table of
    parts: ``part``, ``path`` (without the endings), ``documents``, ``ids`` and ``base`` (the
    ids in all parts before).

    A null or empty text has its end id only.  Rows without doc_id come first; rows that repeat
    one are ordered by a hash of their text.  An empty table gives no parts.  Other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id().cast("long"))
    parts = stored(rows.mapInArrow(_write(folder, tokenizer, end_id, dtype), _PART), "token_parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    return parts.withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def _read(dtype: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                ids = np.memmap(f"{path}.ids", dtype, "r")
                ends = np.memmap(f"{path}.offsets", "<i8", "r")
                documents = np.memmap(f"{path}.docs", "<i8", "r")
                for first in range(0, len(documents), 10_000):
                    some = documents[first : first + 10_000]
                    at = ends[first : first + len(some) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, mask=some == _NO_ID), pa.array(at[:-1] + base), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return run


def read_token_files(parts: DataFrame, dtype: str = "<u2") -> DataFrame:
    """Every document as it stands in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``parts`` is the table that ``write_token_files`` returns.  ``start`` counts the ids of all
    documents before, ``ids_crc32`` is the checksum of the ids as little-endian unsigned
    32-bit integers.  The files are mapped into memory, never read as a whole.
    """
    spread = parts.select("path", "base").repartition(max(1, parts.count()), "path")
    return spread.mapInArrow(_read(dtype), "doc_id long, start long, n_tokens long, ids_crc32 long")
