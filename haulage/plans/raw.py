"""Loading the five raw exports from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulage.sources.io import raw_table_path, read_raw_table

@dataclass(frozen=True)
class RawTables:
    """The five raw exports as text tables with their export headers."""

    unit_register: DataFrame
    crew_roster: DataFrame
    refuel_log: DataFrame
    truck_readings: DataFrame
    shift_calendar: DataFrame


def load_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawTables:
    """Read ``<source_dir>/<table>.<fmt>`` for each raw export under its declared schema."""

    def rd(name: str) -> DataFrame:
        return read_raw_table(spark, raw_table_path(source_dir, name, fmt), name, fmt)

    return RawTables(
        unit_register=rd("unit_register"),
        crew_roster=rd("crew_roster"),
        refuel_log=rd("refuel_log"),
        truck_readings=rd("truck_readings"),
        shift_calendar=rd("shift_calendar"),
    )


def load_one(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    return read_raw_table(spark, raw_table_path(source_dir, table, fmt), table, fmt)
