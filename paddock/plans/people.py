"""Which driver records mean the same person.

Numbers are shared and reused, and a name is spelt in several ways. Names are therefore compared without case, accents and
word order, and may differ by one character. Similar names are found by looking up each name with one character left out,
so no name is compared with all others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.operators.components import connected_components
from paddock.workspace import ensure_checkpoint_dir


def plain_name(name: str) -> str:
    """The name in lower case without accents, its words in the order of the alphabet."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(sorted("".join(letters).lower().split()))


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def similar_texts(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts in column ``text`` that differ by one inserted, deleted or replaced character.

    ``texts`` holds no text twice. Texts that are equal but for the character at one place are all linked to the least of them,
    not each to each; there are no more of them than characters to choose from.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("text"))).alias("place")
    shorter = texts.where("text <> ''").select("text", place).withColumn(
        "rest", F.expr("concat(substr(text, 1, place - 1), substr(text, place + 1))"))
    least = F.min("text").over(Window.partitionBy("rest", "place"))
    replaced = shorter.select(F.col("text").alias("a"), least.alias("b")).where("a <> b")
    deleted = shorter.join(texts.select(F.col("text").alias("b")), F.col("rest") == F.col("b")).select(F.col("text").alias("a"), "b")
    return replaced.unionByName(deleted)


def people(records: DataFrame) -> DataFrame:
    """One row per spelling in ``name``, with its person and what all records of that person hold.

    ``person`` is the least spelling by code point, ``driver_numbers`` the person's numbers in ascending order and ``session_count``
    the number of their sessions. Two spellings are the same person if they are similar, directly or through others.
    Records without a name are left out.
    """
    ensure_checkpoint_dir(records.sparkSession)
    records = records.where("name IS NOT NULL").select("name", "driver_number", "session_key").distinct()
    names = records.select("name").distinct().withColumn("text", plain_names("name")).checkpoint()
    groups = connected_components(similar_texts(names.select("text").distinct()))
    names = names.join(groups.withColumnRenamed("id", "text"), "text", "left").select(
        "name", F.coalesce("component", "text").alias("group"))
    persons = records.join(names, "name").groupBy("group").agg(
        F.min("name").alias("person"), F.sort_array(F.collect_set("driver_number")).alias("driver_numbers"),
        F.count_distinct("session_key").alias("session_count"))
    return names.join(persons, "group").drop("group")
