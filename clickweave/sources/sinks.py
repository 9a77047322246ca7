"""Batch sinks with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickweave.sources.tables import write_events_by_day


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def create_table_if_missing(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Creates an empty Parquet table with the declared schema unless one exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Appends rows cast to the declared schema, by column name and in the
    declared order; rows already in the table are never touched."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
    df.select(*cols).write.mode("append").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _version_path(table_dir: str, version: int) -> str:
    """Where a version lies: in a folder that readers of ``table_dir`` itself pass over, so versions never mix."""
    return f"{table_dir}/_versions/version={version}"


def table_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers written under ``table_dir`` (``_versions/version=<n>`` folders)."""
    hpath, fs = _fs(spark, f"{table_dir}/_versions")
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            out.append(int(name[8:]))
    return sorted(out)


def finished_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """The versions whose write ended well."""
    marker = lambda n: _fs(spark, f"{_version_path(table_dir, n)}/_SUCCESS")
    return [n for n in table_versions(spark, table_dir) if (lambda path, fs: fs.exists(path))(*marker(n))]


def write_new_version(df: DataFrame, table_dir: str, by_day: bool = False) -> str:
    """Writes a table as a new version that replaces the previous one for
    readers, without deleting anything; returns the version's path. Events may be partitioned ``by_day``."""
    spark = df.sparkSession
    versions = table_versions(spark, table_dir)
    path = _version_path(table_dir, versions[-1] + 1 if versions else 1)
    if by_day:
        write_events_by_day(df, path, mode="errorifexists")
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest finished version of a table written with :func:`write_new_version`."""
    versions = finished_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no version of {table_dir}")
    return spark.read.parquet(_version_path(table_dir, versions[-1]))


def name_current(spark: SparkSession, table_dir: str, name: str) -> None:
    """Lets the session read the newest finished version as ``name``, which until then may have meant an older one."""
    read_current(spark, table_dir).createOrReplaceTempView(name)
