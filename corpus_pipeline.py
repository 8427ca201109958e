"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as stored Parquet, and drops or packs documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontamination, packing, quality, simhash, toxicity
from paddock.llm.jobs import documents, table, word_bpe
from paddock.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.drop_low_quality(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, word_bpe(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over ``documents.parquet`` in ``folder``; returns the token ids and the place of every piece of text.

    ``packing.assemble_sequences`` joins these into sequences.
    """
    space = Workspace(spark, "corpus")
    docs = documents(spark, folder)
    for n, (name, stage) in enumerate(STAGES):
        path = space.path(f"{n}-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
