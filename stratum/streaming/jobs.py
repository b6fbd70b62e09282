"""Restartable Structured Streaming jobs over arriving files.

Both jobs read new files from a folder with a declared schema, apply a
stateless per-row transformation and append to a Parquet sink.  The
checkpoint records which files each micro-batch read and the file sink
commits each batch's output atomically, so stopping the job at any point and
starting it again from the same checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratum.plans.warehouse import DEFAULT_LOAD_TS, silver_crm_sales
from stratum.plans.warehouse_build import SOURCE_SCHEMAS
from stratum.sources.delimited import as_schema
from stratum.sources.store import TableStore

STAFF_SCHEMA = ("emp_id bigint, full_name string, dept_id int, salary decimal(10,2), "
                "hire_date date, mgr_id bigint")


def _source(spark: SparkSession, source_dir: str, schema: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(as_schema(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _sink(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str,
          available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_sales_silver_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                              checkpoint_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                              available_now: bool = True, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleanse raw sales files as they arrive and append them to the silver sales table.

    The silver sales rules are per-row expressions, so the same function that
    cleanses the batch table cleanses each micro-batch.
    """
    raw = _source(spark, source_dir, SOURCE_SCHEMAS["crm_sales_details"], max_files_per_trigger)
    return _sink(silver_crm_sales(raw, load_ts), sink_dir, checkpoint_dir, "sales_silver",
                 available_now, processing_time)


def start_staff_audit_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log every staff row that arrives with the time its micro-batch ran."""
    staff = _source(spark, source_dir, STAFF_SCHEMA, max_files_per_trigger)
    audit = staff.select("emp_id", "full_name", "hire_date",
                         F.current_timestamp().alias("insert_time"))
    return _sink(audit, sink_dir, checkpoint_dir, "staff_audit", available_now, processing_time)


def append_new_files(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str,
                     checkpoint_dir: str) -> StreamingQuery:
    """Append the rows of files that have not been read yet, as they are."""
    return _sink(spark.readStream.schema(schema).parquet(source_dir), sink_dir, checkpoint_dir, "append_files", True, None)


def start_daily_sales_stream(spark: SparkSession, source_dir: str, products: DataFrame, parts: TableStore,
                             checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep sales per order date and product category up to date while raw sales files arrive.

    ``products`` has the ``category`` of each ``product_number``.  Every micro-batch stores its own sums under
    its number, so one that is repeated after a stop replaces itself; ``daily_sales`` adds them up.  A late line counts
    on its own date.
    """
    def add(lines: DataFrame, number: int) -> None:
        sums = lines.groupBy("order_date", "category").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("sales"))
        parts.replace_batches("daily_sales", sums.withColumn("batch", F.lit(f"micro-{number}")))

    raw = _source(spark, source_dir, SOURCE_SCHEMAS["crm_sales_details"], max_files_per_trigger)
    lines = silver_crm_sales(raw).filter("sls_order_dt IS NOT NULL").withColumnRenamed("sls_order_dt", "order_date")
    joined = lines.join(products, lines.sls_prd_key == products.product_number, "left")
    writer = joined.writeStream.foreachBatch(add).queryName("daily_sales").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_sales(parts: TableStore) -> DataFrame:
    """The stored daily sales: the sums of all micro-batches so far."""
    return parts.read("daily_sales").groupBy("order_date", "category").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has processed every file present at its start.

    A stream that is still running after ``timeout_s`` seconds is stopped and a ``TimeoutError`` is raised,
    so a caller never takes part of the rows for all of them.  Starting it again goes on where it stopped.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name} has not finished after {timeout_s} seconds")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
