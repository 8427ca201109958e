"""URL filtering: rules for hosts and paths, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path. Everything runs as
DataFrame operations inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.sampling import sample_by_class

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: What blocked and allowed sites are about; with ``SITES`` this makes a small labelled table to start from.
BLOCKED_TOPICS = """
casino poker slots roulette blackjack jackpot bets betting gambling lottery pills viagra pharmacy steroids diet-pills
porn xxx sex adult escorts singles webcams nude ads ad-server ad-track track-ads click-track banners popups spam
link-farm content-farm warez cracks keygen torrents prizes giveaway payday quick-loans easy-money get-rich replicas
"""
ALLOWED_TOPICS = """
news times post herald guardian tribune wiki encyclopedia dictionary library museum university college school academy
research science physics chemistry biology medicine hospital health clinic weather maps travel trains airport hotel
recipes cooking garden farming nature birds photography film cinema music soundtrack theatre opera books poetry history
archive government city council parliament court law police taxes bank insurance charity church sport football tennis
cycling running chess games puzzles toys kids family parents jobs careers business finance economy market shop store
clothing shoes furniture cars bikes software docs developer python java database cloud security networks forum community
blog diary stories essays language english spanish alphabet mathematics statistics astronomy space ocean mountain island
river roads bridges architecture design art painting drawing crafts energy climate recycling water food coffee tea
bread fishing sussex threads downloads broadcasting telegraph journal magazine radio television institute federation
society adult-education clicks-and-mortar trackers-guide
monde nouvelles ecole recherche sante voyage welt zeitung nachrichten schule forschung reise mundo noticias escuela salud viaje
"""
#: Where such a site may be found. Each is combined with each topic and start, so none of them speaks for or against a site.
SITES = """
{}.com/ {}.org/en/12 {}.net/news/today {}.co.uk/2021/05/post.html the-{}.info/about my{}.net/fr/77 {}-online.org/wiki/rome
{}world.com/watch/9 best-{}.de/de/index.html big{}.io/play {}-club.example/es/4 free-{}.com/en/5821 super-{}.net/join
hot-{}-site.com/video/1 {}-shop.net/order cheap-{}.biz/get {}24.org/fr/1175.html grand{}77.com/table {}-x.net/en/1
"""
STARTS = ["", "www.", "m.", "blog."]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def parent_hosts(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def apply_rules(urls: DataFrame, rules: DataFrame, shares: int = 16) -> DataFrame:
    """Adds ``rule`` (host and path of the rule) and ``rule_verdict`` to rows with ``host`` and ``path``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the path starts with the
    rule's; the longest rule wins, then the first by name. Only distinct hosts are joined with the rules, so
    a host of millions of pages is looked up once. What is found goes out under ``shares`` keys a host, among
    which its pages are divided, so that no task gets all pages of a frequent host.
    """
    hosts = urls.select("host").distinct().withColumn("rule_host", F.explode(parent_hosts(F.col("host"))))
    rule = F.concat("rule_host", "rule_path")
    fitting = hosts.join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), "rule_host")
    by_host = fitting.groupBy("host").agg(F.collect_set(F.struct(
        (-F.length(rule)).alias("order"), rule.alias("rule"), "verdict", "rule_path")).alias("rules"))
    by_share = by_host.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    divided = urls.withColumn("share", F.pmod(F.xxhash64(*urls.columns), F.lit(shares)).cast("int"))
    chosen = F.array_min(F.filter("rules", lambda r: F.startswith("path", r["rule_path"])))
    ruled = divided.join(by_share, ["host", "share"], "left").withColumn("rules", chosen)
    return ruled.withColumns({"rule": F.col("rules.rule"), "rule_verdict": F.col("rules.verdict")}).drop("rules", "share")


def char_ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, told apart by their first character."""

    def grams(text: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substring(text, i, n))

    marked = [F.transform(grams(F.concat(F.lit("^"), part, F.lit("$")), n), lambda g, m=mark: F.concat(F.lit(m), g))
              for mark, part in (("h", host), ("p", path)) for n in sizes]
    return reduce(F.concat, marked)


def fit_url_classifier(labelled: DataFrame, features: int = 1 << 16, per_label: int = 2000):
    """Logistic regression from a small table of host, path and verdict (``block`` or ``allow``).

    Of more than about ``per_label`` distinct URLs of a verdict a sample by hash is used. Weights are kept small as they
    are, not by how rare an n-gram is, so a rare one can't decide alone. Returns None for an empty table.
    """
    urls = labelled.select("host", "path", "verdict").distinct().withColumn("url", F.concat("host", "path"))
    chosen = sample_by_class(urls, "verdict", "url", per_label)
    rows = chosen.select(char_ngrams(F.col("host"), F.col("path")).alias("ngrams"),
                         (F.col("verdict") == "block").cast("double").alias("label")).coalesce(1)
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.001, maxIter=30, standardization=False)]).fit(rows)


def starter_labels(spark: SparkSession) -> DataFrame:
    """The small labelled table as host, path and verdict: every topic at every kind of site."""
    rows = [(*f"{start}{site.format(topic)}".partition("/"), verdict) for topics, verdict in ((BLOCKED_TOPICS, "block"), (ALLOWED_TOPICS, "allow"))
            for topic in topics.split() for site in SITES.split() for start in STARTS]
    return spark.createDataFrame([(host, slash + path, verdict) for host, slash, path, verdict in rows],
                                 "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, labelled: DataFrame | None = None, limit: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, rule and verdict of every URL; the classifier's ``score`` (block) where no rule fits.

    ``labelled`` (host, path, verdict) trains the classifier; left out, ``starter_labels`` does. URLs without
    host are judged like any other. One row per input row. Without training rows the verdict is allow.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    model = fit_url_classifier(starter_labels(pages.sparkSession) if labelled is None else labelled)
    # Scored where the pages are read: after the join few partitions may be left, small in bytes but long to score.
    if model is None:
        scored = parts.withColumn("score", F.lit(0.0))
    else:
        rows = parts.withColumn("ngrams", char_ngrams(F.col("host"), F.col("path")))
        scored = model.transform(rows).select("id", "host", "path", vector_to_array("probability")[1].alias("score"))
    by_score = F.when(F.col("score") >= limit, "block").otherwise("allow")
    return apply_rules(scored, rules).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("rule_verdict", by_score).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
