"""The right edge of the triangles, kept up to date as submitted cells arrive.

State is one row per slice and period: the cell with the greatest
evaluation date, then the latest receipt, then the larger row id.  ``max``
over that ordered struct is order-free, so an older evaluation that arrives
late never replaces a newer one, and the finished stream equals the batch
result.  There is no watermark, so state grows with the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, output_folder
from tessera.sources.schemas import TRIANGLE_CELLS
from tessera.streaming.sinks import current_table, run_to_end, table_pattern, upsert_batches

KEYS = ["cedent", "risk_basis", "period_start"]
VALUES = ["earned_premium", "paid_loss", "reported_loss"]
COLUMNS = [*KEYS, "evaluation_date", *VALUES, "received_ts"]


def cell_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Cell files under ``path`` as a stream, oldest first, at most ``max_files`` in a micro-batch."""
    reader = spark.readStream.schema(TRIANGLE_CELLS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def right_edge_updates(cells: DataFrame) -> DataFrame:
    """Per slice and period, the latest evaluation so far (works on batch and stream alike)."""
    valid = cells.where(F.col("evaluation_date") >= F.col("period_end"))
    best = F.max(F.struct("evaluation_date", "received_ts", "cell_row_id", *VALUES)).alias("_b")
    return valid.groupBy(*KEYS).agg(best).select(
        *KEYS, "_b.evaluation_date", *[F.col(f"_b.{v}") for v in VALUES], "_b.received_ts")


def stream_right_edge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      source: str | None = None, max_files: int = 1000) -> DataFrame:
    """Stream the submitted cells, upsert each changed period into the sink and return the sink table."""
    folder = output_folder(spark, "stream_right_edge", out_dir)
    checkpoint = f"{folder}/_checkpoint" if out_dir else f"{checkpoint_root(spark)}/streams/{folder.rsplit('/', 1)[-1]}"
    stream = right_edge_updates(cell_stream(spark, source or table_pattern(data_dir, "triangle_cells"), max_files))
    builder = stream.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{folder}/sink", KEYS))
    run_to_end(builder, checkpoint)
    return current_table(spark, f"{folder}/sink", KEYS, COLUMNS)
