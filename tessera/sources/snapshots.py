"""Downloaded traffic snapshots: CSV files with a header, one file (or folder) per label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import SNAPSHOT_CSV
from tessera.sources.triangle_files import CSV_OPTIONS


def read_snapshots(spark: SparkSession, paths_by_label: Mapping[str, str],
                   schema: T.StructType = SNAPSHOT_CSV) -> DataFrame:
    """Read each labelled CSV snapshot with a declared schema and tag its rows with the label.

    ``source_file`` keeps the file each row came from, for tracing a listing
    back to its download, unless the file tells it itself.  Quoted text may hold anything, also line breaks.
    CSV has no null text, so a listing without a domain has the empty one.
    """
    parts = []
    for label, path in paths_by_label.items():
        rows = (spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path))
        rows = rows.withColumn("domain", F.coalesce("domain", F.lit("")))
        if "source_file" not in schema.names:
            rows = rows.withColumn("source_file", F.input_file_name())
        parts.append(rows.withColumn("snapshot", F.lit(label)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
