"""Declared schemas of the raw exports.

Every value is read as text exactly as exported, except the two hour
columns of the shift calendar, which are whole numbers.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Header names of each raw export, in export order.
RAW_SCHEMAS: dict[str, StructType] = {
    "unit_register": StructType(
        _text("UnitCode", "UnitModel", "SerialNumber", "CustomerName", "CustomerCode")
    ),
    "crew_roster": StructType(
        _text("Date", "Shift", "ExcavatorCode", "DumptruckCode", "DumptruckModel", "SourceCustomer")
    ),
    "refuel_log": StructType(
        _text(
            "DumptruckCode", "RefuelDate", "RefuelTime", "RefuelShift",
            "RefuelQuantity", "SourceCustomer", "source_file",
        )
    ),
    "truck_readings": StructType(
        _text(
            "CustomerName", "SerialNumber", "UnitModel", "ValueDate",
            "ParameterName", "ParameterValues", "source_file",
        )
    ),
    "shift_calendar": StructType(
        _text("customer")
        + [StructField("shift_1_hour", IntegerType(), True), StructField("shift_2_hour", IntegerType(), True)]
    ),
    "crew_logons": StructType(_text("CustomerName", "SerialNumber", "LogonTime")),
}

# The exports that the fleet tables are built from; log-ons only tell when shifts start.
RAW_TABLES = ("unit_register", "crew_roster", "refuel_log", "truck_readings", "shift_calendar")


def raw_schema(table: str) -> StructType:
    try:
        return RAW_SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown raw table {table!r}; expected one of {tuple(RAW_SCHEMAS)}") from None
