"""Raw table sources: Parquet or CSV files read as text columns by header name.

Columns are always bound by their header names, never by position, so a
file with reordered or extra columns gives the same table. A missing header
fails the read with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airfield_analytics.schemas import MissingHeaderError, require_headers

__all__ = [
    "MissingHeaderError",
    "create_marker",
    "is_folder",
    "path_exists",
    "read_table",
    "require_headers",
    "scan_csv",
    "table_exists",
    "table_path",
    "write_csv",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than one file.

    Asks the path's Hadoop file system, so it works on HDFS, object stores
    and local disks alike.
    """
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a folder has the raw table ``name``, as Parquet or CSV."""
    return any(path_exists(spark, p) for p in (table_path(data_dir, name), _csv_path(data_dir, name)))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, on the path's Hadoop file system."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, False).close()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<name>.parquet`` or else ``<name>.csv`` in a folder."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path) and path_exists(spark, _csv_path(data_dir, name)):
        return scan_csv(spark, _csv_path(data_dir, name))
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row into text columns named by the header.

    Quoted fields may hold commas, doubled quotes and line breaks. With
    ``multi_line`` (the default) a file cannot be split between tasks, so
    large inputs should come as many files, or set it to False when no field
    spans lines. Every file must carry the same header: a file whose header
    differs from the first one fails the read instead of being misread.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a text table as CSV with a header, keeping edge spaces.

    The target must not exist yet. Round trips through ``scan_csv`` keep
    every value except that null and ``""`` both come back as null.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .mode("errorifexists")
        .csv(path)
    )
