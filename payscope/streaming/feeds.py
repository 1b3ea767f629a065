"""CSV score feeds scored as their files arrive.

Each micro-batch holds whole files (the file source never splits a file
across batches), so a file's header and its lines are parsed together with
the batch parser of :mod:`payscope.sources.csv_feed`.  Scored rows and
quarantined lines are written per batch id with overwrite, and the file
source's checkpoint records which files were consumed, so every file is
scored once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources import bundles as bundle_io
from payscope.sources import csv_feed

LINES_SCHEMA = "file_id string, line_no bigint, line string"


def run_score_feed_stream(
    spark: SparkSession,
    source: str,
    bundles: DataFrame,
    work_dir: str,
    bundle_id: str = "card-logreg-0001",
    files_per_batch: int | None = None,
    bytes_per_batch: int = 64 << 20,
):
    """Score every valid feed line under ``source`` with a logistic bundle; quarantine the rest.

    A micro-batch takes waiting files up to ``bytes_per_batch``, but at least one, so that many small files don't
    each pay for a batch of their own.  ``files_per_batch`` limits their number instead.

    Fails before scoring a batch whose files' headers lack a bundle feature,
    naming every missing feature.
    """
    bundle = bundle_io.load_bundle(bundles, bundle_id)
    features = list(bundle["features"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = csv_feed.classify_lines(batch).persist()
        try:
            headers = classified.filter(F.col("kind") == "header").select("names")
            wanted = F.array(*[F.lit(f) for f in features])
            gaps = headers.select(F.explode(F.filter(wanted, lambda f: ~F.array_contains("names", f))).alias("f"))
            missing = {r["f"] for r in gaps.distinct().collect()}
            if missing:
                ordered = ", ".join(f for f in features if f in missing)
                raise bundle_io.BundleError(f"missing feature columns in feed headers: {ordered}")
            rows = csv_feed.typed_rows(classified)
            scored = bundle_io.score_rows(rows, bundle, ["file_id", "line_no"])
            scored.write.mode("overwrite").parquet(f"{work_dir}/scored/batch_id={batch_id}")
            csv_feed.quarantine(classified).write.mode("overwrite").parquet(
                f"{work_dir}/quarantine/batch_id={batch_id}"
            )
        finally:
            classified.unpersist()

    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    query = (
        reader.parquet(source).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def scored_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/scored").select("file_id", "line_no", "score", "pred")


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/quarantine").select("file_id", "line_no", "line", "reason")
