"""Land raw CSV exports continuously as files arrive in a folder.

A ``binaryFile`` stream over the folder tracks which files have arrived; only
their paths are selected, so file contents are not read by the stream itself.
Structured Streaming records the files of every micro-batch in its checkpoint,
so each file belongs to exactly one batch, also across restarts.  Each batch
reads its files with the declared types, binding columns by each file's own
header, and writes them as the partition ``batch_id=<n>`` of the landed
table, replacing that partition: a batch replayed after a failure rewrites the
same rows instead of appending them twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelstar.schemas import RAW_TYPES
from parcelstar.sources.csv import read_raw_csv
from parcelstar.sources.tables import BATCH, table_path

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table landed by the stream, with its declared columns only."""
    return spark.read.parquet(table_path(root, table)).select(*RAW_TYPES[table])


def start_landing_stream(
    spark: SparkSession,
    table: str,
    source_dir: str,
    target_root: str,
    checkpoint: str,
    max_files_per_batch: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending every CSV file arriving in ``source_dir`` to the landed table ``table``.

    At most ``max_files_per_batch`` files form one micro-batch, which bounds the
    file list each batch handles on the driver.
    """
    target = table_path(target_root, table)

    def land(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.select("path").collect())
        if not paths:
            return
        # Files are read one by one so each binds columns by its own header.
        frames = [read_raw_csv(spark, p, table) for p in paths]
        rows = reduce(DataFrame.unionByName, frames).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(target)
        )

    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .load(source_dir)
        .select("path")
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
