"""From raw documents to packed training sequences, one written table after the other.

Toxic documents go first, then all but one document of each near-duplicate
group, then strings that earlier documents hold, then documents that repeat
benchmark items.  What remains is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.llm.decontamination import drop_contaminated
from payscope.llm.near_duplicates import drop_near_duplicates
from payscope.llm.packing import pack_corpus
from payscope.llm.repeated_spans import cut_repeats
from payscope.llm.toxicity import drop_toxic
from payscope.session import run_dir
from payscope.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeats),
    ("benchmark_overlap", drop_contaminated),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the packed sequences.

    Each stage's result is written to the shared work folder and read again, so
    a lost executor never repeats an earlier stage.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
