"""The text operators as jobs over a folder of corpus tables (documents, labels, benchmark, ...)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment, decontamination, embeddings, filter_audit, language, packing, quality, quality_rules, simhash,
    token_counts, toxicity, urls)

#: Hosts and paths with a fixed verdict.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents. Those in fewer parts than there are cores are dealt out, as texts take long to process."""
    docs, cores = table(spark, folder, "documents"), spark.sparkContext.defaultParallelism
    return docs if docs.rdd.getNumPartitions() >= cores else docs.repartition(cores)


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_bpe() -> str:
    """The tokenizer file of the packing and counting jobs."""
    return tokenizer("word_bpe_49k.json")


def fold(n: int, id_col: str = "doc_id") -> Column:
    """The fold of a document, from 0 to n - 1: one of them is kept out of training for tests."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), word_bpe())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out."""
    docs, labels = documents(spark, folder), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold(4) != 2))
    return toxicity.score_toxicity(docs, model).withColumn("held_out", fold(4) == 2)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    return token_counts.count_tokens(documents(spark, folder), word_bpe())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out."""
    docs = documents(spark, folder)
    model = language.fit_language(docs.where(fold(4) != 2))
    return language.identify_languages(docs, model).withColumn("held_out", fold(4) == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out."""
    docs, labels = documents(spark, folder), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(fold(5) != 0))
    return quality.score_quality(docs, model).withColumn("held_out", fold(5) == 0)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item."""
    return decontamination.find_contamination(documents(spark, folder), table(spark, folder, "benchmark"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules and read like those labelled as good."""
    docs, labels = documents(spark, folder), table(spark, folder, "labels")
    return quality_rules.judge_texts(docs, quality_rules.fit_ratios(docs, labels.where("quality = 1")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, in each of their 120 orders."""
    failures = filter_audit.document_failures(documents(spark, folder), table(spark, folder, "labels"))
    return filter_audit.audit_filters(failures, "part", ["A", "B", "C", "D", "E"], ["good", "toxic"])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, with a digest of the groups."""
    aligned = alignment.align_texts(
        documents(spark, folder), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
