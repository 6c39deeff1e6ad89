"""Exports of the reports and the partitioned cycle store."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from haulage.sources.io import read_dataset, write_dataset


def export_reports_csv(spark: SparkSession, reports: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Write each report as headed CSV partitioned by CustomerCode, replacing earlier exports.

    Returns ``(report, customer_code, rows)`` counted from the written files.
    """
    parts = []
    for name, df in reports.items():
        path = f"{output_root}/{name}"
        write_dataset(df, path, "csv", ("CustomerCode",))
        written = read_report_csv(spark, path, df).groupBy(F.col("CustomerCode").alias("customer_code"))
        parts.append(written.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "customer_code", "rows"))
    return reduce(DataFrame.unionByName, parts)


def read_report_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an exported report back with its types, in the report's column order."""
    return read_partitioned(spark, path, "csv", like, "CustomerCode")


def read_partitioned(spark: SparkSession, path: str, fmt: str, like: DataFrame, partition_col: str) -> DataFrame:
    """Read a table stored by one column, with the columns and types of ``like``."""
    # The files lack the partition column, so it comes last in what they are checked against.
    schema = like.drop(partition_col).schema.add(like.schema[partition_col])
    return read_dataset(spark, path, fmt, schema).select(like.columns)


def store_cycles_partitioned(cycles: DataFrame, path: str) -> DataFrame:
    """Store haul cycles partitioned by customer and work date (date of the shift start).

    Only the partitions present in ``cycles`` are replaced (dynamic
    partition overwrite); returns ``(customer_code, work_date, rows)`` for
    the partitions written, counted from storage.
    """
    run = uuid.uuid4().hex  # tells the partitions of this run from those that stay
    dated = cycles.withColumns({"work_date": F.to_date("shift_start_time"), "stored_by": F.lit(run)})
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("customer_code", "work_date").parquet(path)
    written = _cycle_store(cycles.sparkSession, path).where(F.col("stored_by") == run)
    return written.groupBy("customer_code", "work_date").agg(F.count("*").alias("rows"))


def _cycle_store(spark: SparkSession, path: str) -> DataFrame:
    # Customer codes may all be digits, which Spark would take for numbers.
    schema = read_dataset(spark, path).schema
    schema["customer_code"].dataType = StringType()
    schema["work_date"].dataType = DateType()
    return read_dataset(spark, path, schema=schema)


def read_cycle_partition(spark: SparkSession, path: str, customer_code: str | None, work_date) -> DataFrame:
    """One customer's cycles of one work date; partition pruning reads only that folder."""
    wanted = F.col("customer_code").eqNullSafe(F.lit(customer_code)) & (F.col("work_date") == F.lit(work_date))
    return _cycle_store(spark, path).where(wanted).drop("stored_by")


def format_roundtrip(
    spark: SparkSession, df: DataFrame, output_root: str, formats=("parquet", "csv", "xlsx"), partition_col: str = "customer_code"
) -> DataFrame:
    """Write and read ``df`` back in each named format, partitioned; unknown formats are rejected unwritten.

    Returns ``(format, outcome, rows_read, same)``; ``same`` compares the
    rows read with ``df`` as multisets, timestamps to the second.
    """
    rows = []
    for fmt in formats:
        path = f"{output_root}/{fmt}"
        try:
            write_dataset(df, path, fmt, (partition_col,))
        except ValueError:
            rows.append((fmt, "rejected", None, None))
            continue
        back = read_partitioned(spark, path, fmt, df, partition_col)
        a, b = _to_second(df), _to_second(back)
        same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((fmt, "ok", back.count(), same))
    return spark.createDataFrame(rows, "format string, outcome string, rows_read bigint, same boolean")


def _to_second(df: DataFrame) -> DataFrame:
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    return df.withColumns({c: F.date_trunc("second", F.col(c)) for c in times})
