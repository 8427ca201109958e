"""Rules for the quality of whole texts, and how much their n-grams look like those of trusted texts.

A text that passes the rules is judged by the mean, over its words and pairs of words, of the logarithm of
how much more frequent each is in trusted texts than in the whole corpus. N-grams are counted by hash in a
fixed number of buckets, so the model has the same size for any corpus. Everything is computed by Spark
SQL expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.sampling import sample_by_class, with_texts
from paddock.llm.words import BLANKS, hits, words

#: Number of hash buckets for n-grams.
BUCKETS = 1 << 16
#: Texts whose mean log ratio is lower are dropped.
LEAST_SCORE = -0.25
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The buckets of all words and of all pairs of neighbours, from the hashes of the words.

    The last word is paired with nothing.
    """
    following = F.slice(hashes, F.lit(2), F.size(hashes))
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    return F.concat(F.transform(hashes, bucket), F.zip_with(hashes, following, lambda a, b: bucket(F.xxhash64(a, b))))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def bucket_counts(texts: DataFrame, buckets: int, name: str) -> DataFrame:
    """How many n-grams of all ``text`` values fall into each bucket."""
    hashed = texts.select(word_hashes(F.col("text")).alias("hashes"))
    found = hashed.select(F.explode(ngram_buckets(F.col("hashes"), buckets)).alias("bucket"))
    return found.groupBy("bucket").agg(F.count("*").alias(name))


def fit_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = 20_000, id_col: str = "doc_id",
               text_col: str = "text") -> list[float]:
    """By bucket, the log of its share in trusted texts over its share in all texts.

    ``trusted`` names trusted documents by id; about ``most`` of them are used, chosen by a hash of the id.
    The corpus is counted whole. One is added to every count, so unseen n-grams weigh little. Without
    trusted texts all ratios are 0 and no text is dropped for its n-grams.
    """
    chosen = sample_by_class(trusted.select(id_col).distinct().withColumn("trusted", F.lit(1)), "trusted", id_col, most)
    target = bucket_counts(with_texts(docs, chosen.select(id_col), id_col, text_col), buckets, "target")
    corpus = bucket_counts(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), buckets, "corpus")
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(target, "bucket", "left").join(corpus, "bucket", "left").na.fill(0)
    rows = counts.orderBy("bucket").collect()  # as many as there are buckets, whatever the corpus
    targets, all_ = sum(r["target"] for r in rows), sum(r["corpus"] for r in rows)
    if not targets:
        return [0.0] * buckets
    return [log((r["target"] + 1) / (targets + buckets)) - log((r["corpus"] + 1) / (all_ + buckets)) for r in rows]


def repeated_words(rows: DataFrame, size: int = WINDOW) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of ``size`` words that the row's ``hashes`` hold more than once.

    Windows are compared by hash. Sorted by hash, equal windows are neighbours; sorted by place, each repeated
    window adds the words up to the next one. The work grows with the length of the text times its logarithm.
    """
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(size)])
    last = F.size("hashes") - size
    rows = rows.withColumn("_windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)))
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda w, j: F.coalesce(F.get("_sorted", j - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(
        F.get("_sorted", j + 1)["h"] == w["h"], F.lit(False))
    rows = rows.withColumn("_places", F.sort_array(F.transform(F.filter("_sorted", same), lambda w: w["i"])))
    covered = F.transform("_places", lambda p, j: F.least(
        F.lit(size), F.coalesce(F.get("_places", j + 1) - p, F.lit(size))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop(
        "_windows", "_sorted", "_places")


def judge_texts(docs: DataFrame, ratios: list[float], least_score: float = LEAST_SCORE,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, rule verdict, n-gram score and final verdict of every whole text.

    ``base_failed``: fewer than 10 words, or over 20 % of them repeated. ``kept``: the rules passed and ``score``
    is at least ``least_score``. One row per input row; other columns of ``docs`` are ignored. A NULL text counts
    as empty: no words, score 0, dropped by the rules.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words(text))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")))
    rows = rows.select(
        id_col, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), hits(text, "[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")  # a constant of the plan
    total = F.aggregate(ngram_buckets(F.col("hashes"), len(ratios)), F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
    rows = rows.withColumn("score", total / F.greatest(2 * F.size("hashes"), F.lit(1)))
    rows = repeated_words(rows)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("score") >= least_score)).alias("kept"), "score")
