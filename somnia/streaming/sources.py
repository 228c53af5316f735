"""Streaming readers over Parquet tables stored as a folder or as one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``: its last character as a one-character class.

    The file stream source expands globs and then lists what matched, so the
    same pattern streams a single Parquet file or every file below a folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table stored as one file or as a flat folder watched for new files.

    Files are matched by path, so sub-folder names are not turned into
    partition columns; landing folders for streams hold plain files.
    """
    schema = spark.read.parquet(exact_glob(path)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))
