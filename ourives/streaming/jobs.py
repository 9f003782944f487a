"""Structured Streaming jobs that keep tables current as rows arrive.

Sources are folders where new Parquet files land (any order, any batch
split); other tables are static. Each micro-batch is handled in
``foreachBatch`` and adds a folder to stored tables (:mod:`ourives.streaming.batch_folders`): the
streaming checkpoint records which files were consumed, and a batch repeated after a stop finds its
folder, so no rows are lost or counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ourives.functions import to_date, trim_text
from ourives.operators import latest_per_key
from ourives.plans.sales import build_sales
from ourives.plans.sales_analytics import daily_store_sales
from ourives.sources.fs import FileSystem
from ourives.sources.schemas import SOURCE_SCHEMAS
from ourives.sources.tables import SourceTables, conform
from ourives.streaming import sales_table
from ourives.streaming.batch_folders import put_batch, read_batches

DAILY_COLUMNS = ["tenant", "Empresa", "Data", "qty", "net", "cost", "gross", "operations",
                 "customer_days"]
FX_COLUMNS = ["tenant", "cmoes", "datas", "valos"]


def landing_stream(spark: SparkSession, landing: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, read with the
    table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream when its checkpoint began. Batch numbers start anew with
    every checkpoint, so they only count together with it."""
    return json.loads(FileSystem(spark).read_text(f"{checkpoint}/metadata"))["id"]


def _run(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool):
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def stream_sales_snapshot(spark: SparkSession, src: SourceTables, landing: str, table: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Merge streamed movement lines into the stored sales table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sales_table.merge_lines(src, table, conform(batch, "movement_lines"), _stream_id(spark, checkpoint), batch_id)

    return _run(landing_stream(spark, landing, "movement_lines", max_files_per_trigger),
                handle, checkpoint, "sales_snapshot", available_now)


def stream_daily_store_sales(spark: SparkSession, src: SourceTables, landing: str, table: str,
                             sales_state: str, checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Keep daily store totals current while movement lines arrive.

    Each batch is first merged into a stored sales table (``sales_state``);
    then the days the batch touched are computed anew from it and take the place of
    their earlier rows. A late, back-dated line thus updates its own
    day; a repeated line counts again, as in a batch build.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, stream = conform(batch, "movement_lines"), _stream_id(spark, checkpoint)
        sales_table.merge_lines(src, sales_state, lines, stream, batch_id)
        days = lines.where("tipoops < 90").select("tenant", trim_text("emps").alias("Empresa"), to_date("datas").alias("Data")).distinct()
        fresh = daily_store_sales(sales_table.read_sales_table(spark, sales_state, src, days))
        put_batch(fresh.withColumn("_written", F.current_timestamp()), table, stream, batch_id)

    return _run(landing_stream(spark, landing, "movement_lines", max_files_per_trigger),
                handle, checkpoint, "daily_store_sales", available_now)


def read_daily_table(spark: SparkSession, table: str, src: SourceTables) -> DataFrame:
    """The newest row of every store and day."""
    schema = daily_store_sales(build_sales(src)).withColumn("_written", F.current_timestamp()).schema
    rows = read_batches(spark, table, schema)
    keys = ["tenant", "Empresa", "Data"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in DAILY_COLUMNS if c not in keys)), "_written").alias("row"))
    return newest.select(*keys, "row.*").select(*DAILY_COLUMNS)


def stream_latest_fx_rates(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Maintain every distinct value at each currency's newest date.

    An older quote changes nothing, a newer one replaces the currency's
    rows, an equal date adds its value.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(conform(batch, "fx_quotes"), "cmoes", "datas", "valos")
        put_batch(newest.select(*FX_COLUMNS), table, _stream_id(spark, checkpoint), batch_id)

    return _run(landing_stream(spark, landing, "fx_quotes", max_files_per_trigger),
                handle, checkpoint, "latest_fx_rates", available_now)


def read_fx_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest quotes among those that were the newest of their batch."""
    schema = StructType([SOURCE_SCHEMAS["fx_quotes"][c] for c in FX_COLUMNS])
    return latest_per_key(read_batches(spark, table, schema), "cmoes", "datas", "valos").select(*FX_COLUMNS)
