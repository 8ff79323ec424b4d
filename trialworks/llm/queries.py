"""Jobs over a folder of tables: each applies one operator to its whole table.

``spark`` is the session and ``folder`` the place of the Parquet tables ``documents``,
``embeddings``, ``pages`` and ``labels``.  The tokenizer's file lies in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.bit_sliced_search import bit_sliced_index, top_matches, whole_vectors
from trialworks.llm.importance import importance_sample
from trialworks.llm.mixing import mixed_sources
from trialworks.llm.near_duplicates import near_duplicates
from trialworks.llm.packing import packed_sequences
from trialworks.llm.quality_outliers import quality_verdicts
from trialworks.llm.repeated_passages import without_repeated_passages
from trialworks.llm.repeated_strings import without_repeated_strings
from trialworks.llm.sharding import interleaved_shards
from trialworks.llm.storage import shared_folder, stored
from trialworks.llm.token_files import read_token_files, write_token_files
from trialworks.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """Byte-level BPE vocabulary of about 50,000 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def select_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn by importance resampling towards the texts labelled good, with their weights."""
    sample = importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return sample.filter("kept").select("doc_id", "log_weight", "sample_key")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, by source weights of 3, 1 and 2."""
    return mixed_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "shard")


def export_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as binary token files and returns where each document lies in them."""
    return read_token_files(write_token_files(_table(spark, folder, "documents"), shared_folder(spark, "token_files"), tokenizer_file(), end_id=2))


def judge_text_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether they are usual for its language and source."""
    return quality_verdicts(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that stood before, with the places of what was removed."""
    return without_repeated_passages(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document go in training sequences of 1,024 tokens."""
    return packed_sequences(_table(spark, folder, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every 50th vector among all others."""
    vectors = stored(whole_vectors(_table(spark, folder, "embeddings")), "whole_vectors")
    return top_matches(bit_sliced_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), 5)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which document of it stays."""
    return near_duplicates(_table(spark, folder, "documents"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, for 40 shards with the mixture of the corpus."""
    rows = interleaved_shards(_table(spark, folder, "documents"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages to web archives, each payload once, and returns the records read back from them."""
    return read_archives(write_archives(_table(spark, folder, "pages"), shared_folder(spark, "web_archives")))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that stand anywhere else too."""
    rows = without_repeated_strings(_table(spark, folder, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return rows.select("doc_id", n_bytes, removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
