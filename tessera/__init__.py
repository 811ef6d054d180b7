"""tessera: composable Spark DataFrame jobs for loss triangles, traffic snapshots and studies.

Every operator takes DataFrames and returns a DataFrame, so jobs are plain
``df.transform`` chains that Catalyst can optimise end to end.
"""

__version__ = "0.1.0"
