"""Raw table schemas, readers and writers."""

from haulage.sources.schemas import RAW_TABLES, RAW_SCHEMAS, raw_schema
from haulage.sources.io import read_dataset, read_raw_table, stored, write_dataset

__all__ = [
    "RAW_TABLES",
    "RAW_SCHEMAS",
    "raw_schema",
    "read_dataset",
    "read_raw_table",
    "stored",
    "write_dataset",
]
