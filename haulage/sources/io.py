"""Reading and writing tables by format name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulage.sources.schemas import raw_schema

# Options of each format, the same for reading and writing.  CSV has a header
# row, doubles quotes inside quoted values, and tells null (an empty field)
# from empty text ("").
FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# What the CSV reader returns for "" until it is turned back into empty text.
EMPTY_MARK = "\u0001"


def format_options(fmt: str) -> dict[str, str]:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {sorted(FORMATS)}")
    return FORMATS[fmt]


def read_dataset(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", schema: StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read a stored table; unknown formats raise ``ValueError``.

    With a schema, CSV headers are checked and partition values keep their
    declared type: ``007`` stays text.  Types are never guessed from CSV
    values, which would turn the clock ``9.50`` into a number.  Set
    ``line_breaks`` only for CSV values that hold some: each file is then one
    task.
    """
    reader = spark.read.format(fmt).options(**format_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt != "csv":
        return reader.load(path)
    return reader.options(emptyValue=EMPTY_MARK, enforceSchema=schema is None, multiLine=line_breaks).load(path).replace(EMPTY_MARK, "")


def write_dataset(
    df: DataFrame, path: str, fmt: str = "parquet", partition_cols: tuple[str, ...] = (), mode: str = "overwrite", compression: str | None = None
) -> None:
    """Write a table, optionally partitioned; an unknown format raises ``ValueError`` before anything is written.

    ``compression`` names a codec of the format, such as ``gzip``; readers find out by themselves.
    """
    options = format_options(fmt) | ({"compression": compression} if compression else {})
    df.write.options(**options).partitionBy(*partition_cols).save(path, fmt, mode)


def stored(df: DataFrame, folder: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written to a new folder and read back from there, with its own columns and types."""
    write_dataset(df, folder, partition_cols=partition_cols, mode="errorifexists")
    return read_dataset(df.sparkSession, folder, schema=df.schema).select(df.columns)


def read_raw_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export and return its declared columns, matched ignoring case and spaces.

    Text columns are returned as text and the calendar hours as integers,
    whatever type the stored file gives them.  A missing expected header
    raises ``ValueError``.
    """
    from haulage.operators.columns import select_by_header

    schema = raw_schema(table)
    df = select_by_header(read_dataset(spark, path, fmt), {name: name for name in schema.names}, required=True)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{table}.{fmt}")
