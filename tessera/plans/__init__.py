"""Ready jobs: functions of (spark, data_dir) that read the input tables and return a DataFrame.

Each module also keeps the DuckDB SQL that states the result of its jobs where SQL can, for tests.
"""
