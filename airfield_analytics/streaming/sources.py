"""Streaming sources: folders of Parquet files that grow as data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airfield_analytics.sources.raw import is_folder, table_path


def file_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` whose names match ``glob``.

    The schema is taken from the files already present (one footer read),
    so the folder must hold at least one file when the stream starts. New
    files are picked up in order of arrival, ``max_files_per_trigger`` at
    a time when given.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern to stream table ``name`` of a data folder.

    A table written by Spark is a folder of part files and is streamed as
    such; a table stored as the single file ``<name>.parquet`` is streamed
    from the data folder with a file-name filter, since a stream must watch
    a folder.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return path, "*.parquet"
    return data_dir, f"{name}.parquet"
