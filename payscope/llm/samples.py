"""Folds and bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, parts: int) -> Column:
    """The fold of a row, 0 to ``parts`` - 1: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """About ``size`` labelled documents at most: one partition of ``text`` and ``label``.

    ``labels`` has one row per ``doc_id`` with a ``label``; rows without one are
    left out.  The sample is taken by a hash of the id, so it is the same in
    every run and does not depend on how the tables are stored.  Its ids number
    about ``size`` whatever the tables hold; they are broadcast, so that the
    documents are filtered where they are read.
    """
    usable = labels.select("doc_id", "label").filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    total = usable.count()
    if total > size:
        cut = int(size / total * 2**32)
        usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < cut)
    texts = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
    return texts.select("text", "label", F.xxhash64("doc_id").alias("at")).repartition(1).sortWithinPartitions("at")
