"""An upsert sink for streaming aggregates, and the batch view over it.

Each micro-batch of changed rows is written to ``<sink>/level=batch/batch_id=<n>`` with
overwrite: replaying a batch after a restart rewrites the same folder, so the
sink never double counts.  The current table is, per key, the row of the
highest batch id.

Every ``COMPACT_EVERY`` batches the current table is written as a base,
``<sink>/level=base/batch_id=<n>``.  Readers take the newest finished base and the
batches after it, so reading doesn't grow with the number of batches ever written.
Older folders stay, and can be deleted when no reader uses them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 20


def upsert_batches(sink: str, keys: Sequence[str], every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch of changed rows idempotently, and a base now and then."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/level=batch/batch_id={batch_id}")
        if batch_id % every == every - 1:
            current_table(batch.sparkSession, sink, keys, batch.columns).write.mode("overwrite").parquet(
                f"{sink}/level=base/batch_id={batch_id}")
    return write


def current_table(spark: SparkSession, sink: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest row per key over all written batches.

    A base counts once a later batch is there: the stream goes on only when the base is complete.
    """
    rows = spark.read.parquet(sink)
    folders = {re.search(r"level=(\w+)/batch_id=(\d+)/", file).groups() for file in rows.inputFiles()}  # names only, no file is read
    newest = max((int(n) for level, n in folders if level == "batch"), default=-1)
    base = max((int(n) for level, n in folders if level == "base" and int(n) < newest), default=-1)
    recent = rows.where(((F.col("level") == "base") & (F.col("batch_id") == base)) | ((F.col("level") == "batch") & (F.col("batch_id") > base)))
    latest = recent.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return latest.select("_row.*")


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; resumes from ``checkpoint``."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_pattern(data_dir: str, name: str) -> str:
    """A glob naming exactly ``<name>.parquet`` under ``data_dir``.

    A file stream source treats a plain path as its base directory; a glob
    lets a single-file table (or a folder of parts) be streamed alike.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
