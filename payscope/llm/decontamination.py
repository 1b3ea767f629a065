"""Benchmark decontamination by winnowing.

Each text is reduced to the smallest hash in every run of ``PICK`` successive
``GRAM``-word hashes.  Two texts that share ``WINDOW`` successive words share
all hashes of that span, so they share its smallest: joining these fingerprints
finds every shared span of that length.  A hit is then extended over the words
themselves, which rules out hash collisions and tells which words are covered.

Everything is built-in DataFrame functions.  The join is left to Spark, which
broadcasts the benchmark's fingerprints only while they are small.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.tables import read_table

WINDOW = 10
GRAM = 4
PICK = WINDOW - GRAM + 1
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), _GAPS), "")


def grams(items: Column, n: int) -> Column:
    """Hash of every ``n`` successive words; none if there are fewer."""
    last = F.size(items) - n
    return F.when(last >= 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(items, i, n)))).otherwise(F.array().cast("array<bigint>"))


def _with_later(items: Column, steps: list[int], join: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of an array with the one ``step`` places later, for each step in turn.

    Steps 1, 2, 4 combine runs of eight elements.  Near the end of the array the
    later element is null and the runs are shorter; callers cut these off.
    """

    def shifted(step: int) -> Callable[[Column], Column]:
        return lambda x: F.zip_with(x, F.slice(x, F.lit(1 + step), F.size(x)), lambda a, b: join(a, b))

    for step in steps:  # the array is bound to a lambda's name, so that it is computed once for both uses
        items = F.get(F.transform(F.array(items), shifted(step)), F.lit(0))
    return items


def fingerprints(items: Column) -> Column:
    """The smallest hash of every ``PICK`` successive ``GRAM``-word hashes; none for a text shorter than a window."""
    hashes = _with_later(F.transform(items, lambda w: F.xxhash64(w)), [1, 2], F.xxhash64)
    smallest = _with_later(hashes, [1, 2, 3], F.least)
    return F.array_distinct(F.slice(smallest, F.lit(1), F.greatest(F.size(items) - (WINDOW - 1), F.lit(0))))


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document that shares a span with the benchmark: the covered words and the items.

    A span is ``WINDOW`` successive words of an item, or a whole item of fewer
    words.  ``docs`` has doc_id and text, ``benchmark`` item_id and text; null
    texts have no words and never match.  Returns doc_id, ``hit`` (positions of
    covered words, from 1) and ``items`` (item ids as text, sorted).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item")).filter(F.size("item") > 0).distinct()
    lengths = sorted(r.n for r in items.filter(F.size("item") < WINDOW).select(F.size("item").alias("n")).distinct().collect())
    marks = fingerprints(F.col("words"))
    for n in lengths:  # whole items that are shorter than a window
        marks = F.array_union(marks, grams(F.col("words"), n))
    marked = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.explode(marks).alias("mark"))
    own = F.when(F.size("item") < WINDOW, F.array(F.xxhash64("item"))).otherwise(fingerprints(F.col("item")))
    known = items.select("item_id", F.explode(own).alias("mark"))
    pairs = marked.join(known, "mark").select("doc_id", "item_id").distinct()
    span = F.least(F.size("item"), F.lit(WINDOW))
    windows = items.select(
        "item_id", span.alias("span"), F.transform(F.sequence(F.lit(1), F.size("item") - span + 1), lambda i: F.slice("item", i, span)).alias("windows")
    ).withColumn("firsts", F.array_distinct(F.transform("windows", lambda w: F.get(w, F.lit(0)))))

    def starts(text: Column) -> Column:
        """Places where a window of the item begins; the first word is compared before the whole window, which is dearer."""
        found = lambda i: F.array_contains("firsts", F.get(text, i - 1)) & F.array_contains("windows", F.slice(text, i, F.col("span")))
        return F.when(F.size(text) >= F.col("span"), F.filter(F.sequence(F.lit(1), F.size(text) - F.col("span") + 1), found))

    both = pairs.join(windows, "item_id").join(docs.select("doc_id", "text"), "doc_id")
    hits = (
        both.select("doc_id", "item_id", "span", F.explode(F.transform(F.array(words(F.col("text"))), starts)).alias("starts"))
        .filter(F.size("starts") > 0)
        .select("doc_id", "item_id", F.flatten(F.transform("starts", lambda i: F.sequence(i, i + F.col("span") - 1))).alias("hit"))
    )
    return hits.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.array_distinct("hit")))).alias("hit"), F.sort_array(F.collect_set("item_id")).alias("items")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items.

    Returns doc_id, n_words, n_hit (words inside a shared span), n_items,
    items_sha256 (of the comma-joined item ids) and contaminated.
    """
    docs = read_table(spark, data_dir, "documents")
    found = contaminated_words(docs, read_table(spark, data_dir, "benchmark"))
    counts = found.select(
        "doc_id", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("names")
    )
    n_words = F.size(words(F.col("text"))).cast("long")
    return docs.select("doc_id", n_words.alias("n_words")).join(counts, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.sha2(F.coalesce("names", F.lit("")).cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that share no span with the benchmark, with all their columns."""
    found = contaminated_words(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
