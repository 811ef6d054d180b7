"""Intermediate tables of long jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import output_folder
from tessera.sources.tables import write_table

#: Release shuffle files when a write ends; compress intermediate tables well.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder (or to the new ``path``) and return it read back.

    Later steps start from the files, so a lost executor never repeats the work behind them.  The shuffle
    files of the write are released as soon as it ends.
    """
    spark = df.sparkSession
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return write_table(df, path or output_folder(spark, f"llm/{name}"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
