"""Tables that grow by batches, one folder for each.

What a batch contributes is written to ``{table}/{stream}/{batch}``. A batch that was written whole is never
written again, and one that was cut short is overwritten when it is repeated, so rows count once whatever
stops in between. Readers take the whole batches and combine them: sums are added, newer rows win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ourives.sources.fs import FileSystem

DONE = "_SUCCESS"  # Spark puts this file into a folder once it is whole


def put_batch(rows: DataFrame, table: str, stream: str, batch: int | str = 0, by: str | None = None) -> bool:
    """Write a batch's rows, in a folder for each value of the column ``by``; False if the stream's batch was already in."""
    folder = f"{table.rstrip('/')}/{stream}/{batch}"
    if FileSystem(rows.sparkSession).exists(f"{folder}/{DONE}"):
        return False
    rows.write.mode("overwrite").parquet(folder, partitionBy=by)
    return True


def _whole_batches(fs: FileSystem, table: str) -> list[str]:
    return [b.path for s in fs.children(table) for b in fs.children(s.path) if fs.exists(f"{b.path}/{DONE}")]


def stored_bytes(spark: SparkSession, table: str) -> int:
    """The size of all whole batches' files."""
    fs = FileSystem(spark)
    return sum(f.length for b in _whole_batches(fs, table) for f in fs.children(b))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all whole batches; none if the table doesn't exist yet."""
    batches = _whole_batches(FileSystem(spark), table)
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)
