"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame: all but the last return
the documents that go on, with the same columns.  ``run`` stores each stage's result in the
shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.importance import importance_sample
from trialworks.llm.mixing import mixed_documents
from trialworks.llm.near_duplicates import near_duplicates
from trialworks.llm.packing import packed_sequences
from trialworks.llm.queries import tokenizer_file
from trialworks.llm.repeated_passages import without_repeated_passages
from trialworks.llm.storage import stored


def _without_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return docs.join(decisions.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards the good labels leaves out."""
    return _without_rejected(docs, importance_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without_rejected(docs, near_duplicates(docs, percent=80, width=5))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that stood before."""
    cut = without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the pieces of packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
