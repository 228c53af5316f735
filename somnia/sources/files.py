"""Readers of file collections: raw device files, per-subject result files, training shards.

Each reader lists files with Spark's file sources, so listing, splitting and
decoding run on the executors, and takes the subject from the file name
where the files carry it only there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from somnia.functions.text import text_between

# Device recordings are named ``AX3_<subject>_<k>.cwa``.
DEVICE_PREFIX, DEVICE_SUFFIX = "AX3_", "_"

Decoder = Callable[[str, bytes], pa.Table]


def ingest_device_files(
    spark: SparkSession,
    path: str,
    decoder: Decoder,
    schema: StructType | str,
    glob: str = "*.cwa",
    prefix: str = DEVICE_PREFIX,
    suffix: str = DEVICE_SUFFIX,
) -> DataFrame:
    """Decode every raw device file below ``path`` into readings, in parallel.

    ``decoder(file_path, content)`` turns one file's bytes into an Arrow
    table with the columns of ``schema`` (for example ``time``, ``x``, ``y``,
    ``z``, ``temperature``); the binary format itself is the caller's.  Files
    are spread over tasks by Spark's binary file source and decoded with
    ``mapInArrow``, so only one file's bytes are in a worker at a time.  The
    result gains ``file_name`` (the base name) and ``subject_id`` (the text
    between ``prefix`` and ``suffix`` in it).  A file must fit in one binary
    value (2 GiB).
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    full = StructType([*out_schema.fields]).add("file_path", "string")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for file_path, content in zip(paths, contents):
                table = decoder(file_path, content)
                table = table.append_column("file_path", pa.array([file_path] * table.num_rows, pa.string()))
                yield from table.select(full.fieldNames()).to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    readings = files.mapInArrow(decode, full)
    name = F.element_at(F.split("file_path", "/"), -1)
    return readings.select(
        text_between(name, prefix, suffix).alias("subject_id"),
        name.alias("file_name"),
        *out_schema.fieldNames(),
    )


def read_result_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    prefix: str,
    suffix: str,
    fmt: str = "csv",
    options: dict | None = None,
) -> DataFrame:
    """Stack per-subject (or per-fold) result files and add the subject from each file name.

    ``path`` may be a folder or a glob; the file name comes from the file
    source's hidden ``_metadata`` column, so no file is opened on the driver.
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    name = F.col("_metadata.file_name")
    return df.select(text_between(name, prefix, suffix).alias("subject_id"), name.alias("file_name"), *df.columns)


def read_training_set(
    spark: SparkSession,
    path: str,
    filters: Sequence[Column] = (),
    maps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Training shards (a folder, a file or a glob) with the caller's row filters and transformations.

    Filters are plain column predicates, so the ones on stored columns reach
    the Parquet scan; maps are ``DataFrame -> DataFrame`` steps applied in order.
    """
    df = spark.read.parquet(path)
    for f in filters:
        df = df.where(f)
    for m in maps:
        df = df.transform(m)
    return df


def _subject_table(spark: SparkSession, subjects: DataFrame | Iterable[str]) -> DataFrame:
    if isinstance(subjects, DataFrame):
        return subjects.select("subject_id").distinct()
    return spark.createDataFrame([(s,) for s in subjects], "subject_id string")


def keep_subjects(rows: DataFrame, subjects: DataFrame | Iterable[str]) -> DataFrame:
    """Rows of the listed subjects (a list of ids or a table with ``subject_id``)."""
    return rows.join(_subject_table(rows.sparkSession, subjects), "subject_id", "left_semi")


def drop_subjects(rows: DataFrame, subjects: DataFrame | Iterable[str]) -> DataFrame:
    """Rows of every subject not listed."""
    return rows.join(_subject_table(rows.sparkSession, subjects), "subject_id", "left_anti")
