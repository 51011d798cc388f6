"""Versioned outputs: a rerun replaces what readers see without deleting older files.

Each write lands in a new folder ``<base>/v=<run id>``; Spark marks it complete
with ``_SUCCESS``. Readers take the newest complete version, so a job that dies
half-way never exposes partial output, and older versions stay for audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from parity.session import new_run_id


def new_version(base: str) -> str:
    return f"{base.rstrip('/')}/v={new_run_id()}"


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, the path as it knows it, and its class of paths."""
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    name = kind(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name, kind


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders in ``path`` whose name starts with ``prefix``; none where ``path`` does not exist."""
    fs, root, _ = file_system(spark, path)
    found = fs.listStatus(root) if fs.exists(root) else []
    names = (status.getPath().getName() for status in found if status.isDirectory())
    return sorted(f"{path.rstrip('/')}/{name}" for name in names if name.startswith(prefix))


def versions(spark: SparkSession, base: str) -> list[str]:
    """The complete version folders under ``base``, oldest first."""
    fs, _, kind = file_system(spark, base)
    return [folder for folder in child_folders(spark, base, "v=") if fs.exists(kind(f"{folder}/_SUCCESS"))]


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base``, or None."""
    return next(reversed(versions(spark, base)), None)


def publish(writer: DataFrameWriter, base: str, fmt: str) -> str:
    """Writes to a fresh version folder under ``base`` and returns its path."""
    path = new_version(base)
    writer.mode("errorifexists").format(fmt).save(path)
    return path


def publish_df(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    return publish(df.write.options(**options), base, fmt)
