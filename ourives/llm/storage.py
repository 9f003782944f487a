"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ourives.session import shared_work_dir


def new_folder(spark: SparkSession) -> str:
    """The path of a folder that doesn't exist yet."""
    return f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Let a folder that this run has made go when the application ends."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)


_made: set[str] = set()  # names of the folders that materialize wrote


def discard(table: DataFrame) -> None:
    """Delete a table that ``materialize`` wrote, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
        if folder.rsplit("/", 1)[1] in _made:
            jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute
    it nor depend on the executors that made it. The folder goes when the
    application ends."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    _made.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)
