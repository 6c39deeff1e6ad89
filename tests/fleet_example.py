"""A small fleet, built row by row, covering the boundary cases of the daily job.

Two sites, one registered truck per site, two excavators, a model alias, two
excavators in one night shift, an unknown shift label, corrected and
duplicate refuel entries, a cycle that spans a refuel, a cycle ending exactly
at a refuel and an unregistered telemetry unit.  All rows are made up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.plans.raw import RawTables
from haulage.sources.schemas import RAW_SCHEMAS

CALENDAR = [("north pit", 6, 18), ("south pit", 7, 19)]

REGISTER = [
    ("101", "HD785-7", "9001", "North Pit", "NP"),
    ("202", "HD785-7", "9002", "South Pit", "SP"),
    ("EX1", "Dig-20", "E1", "North Pit", "NP"),
    ("EX2", "Unknown", "E2", "North Pit", "NP"),
]

ROSTER = [
    ("2024-03-01", "DS", "EX1", "101.0", "HD 785", "North_Pit"),
    ("2024-03-01", "Night", "EX1", "101", "HD785-7", "North_Pit"),
    ("2024-03-01", "Shift 2", "EX2", "101", "HD785-7", "North_Pit"),
    ("2024-03-01", "swing", "EX1", "101", "HD785-7", "North_Pit"),
]

REFUELS = [
    ("101", "2024-03-01", "6.00", "1", "-500", "North_Pit", "fuel_issue_20240301.csv"),
    ("101", "2024-03-01", "12.00", "1", "50", "North_Pit", "fuel_issue_20240301.csv"),
    ("101", "2024-03-01", "18.30", "2", "-200", "North_Pit", "fuel_issue_20240301.csv"),
    ("101", "2024-03-01", "18.30", "2", "-900", "North_Pit", "fuel_issue_20240301.csv"),
    ("101.0", "2024-03-01", "18.30", "2", "-100", "North_Pit", "fuel_issue_20240301.csv"),
    ("101", "2024-03-02", "5.00", "2", "-120", "North_Pit", "fuel_issue_20240302.csv"),
    ("101", "2024-03-02", "", "2", "-70", "North_Pit", "fuel_issue_20240302.csv"),
]

# Wide telemetry rows: customer, serial, model, start, then eight measures (None: no reading).
PARAMETERS = [
    "Empty Drv.Time",
    "Empty Stop Time",
    "Loaded Drv.Time",
    "Loaded Stop Time",
    "LoadingStopTime",
    "Empty Drv.Dist.",
    "Loaded Drv.Dist.",
    "Payload",
]
TELEMETRY = [
    ("North Pit", "9001", "HD785-7", "2024-03-01 06:00:00", [10, 2, 12, 3, 3, 4, 4, 90]),
    ("North Pit", "9001.0", "HD785-7", "2024-03-01 08:00:00", [20, 4, 24, 6, 6, 6, 8, 100]),
    ("North Pit", "9001", "HD785-7", "2024-03-01 18:00:00", [10, 2, 12, 3, 3, 4, 4, 80]),
    ("North Pit", "9001", "HD785-7", "2024-03-02 02:00:00", [None, 5, 12, 3, 0, None, 4, 70]),
    ("North Pit", "9001", "HD785-7", "2024-03-02 05:00:00", [10, 2, 12, 3, 3, 4, 4, 60]),
    ("South Pit", "9002", "HD785-7", "2024-03-01 06:30:00", [10, 2, 12, 3, 3, 4, 4, 50]),
    ("North Pit", "9999", "HD785-7", "2024-03-01 07:00:00", [10, 2, 12, 3, 3, 4, 4, 40]),
]


def readings_rows() -> list[tuple]:
    rows = []
    for customer, serial, model, start, values in TELEMETRY:
        for name, value in zip(PARAMETERS, values):
            if value is not None:
                rows.append((customer, serial, model, start, name, str(value), "haul_log_20240302.csv"))
    return rows


def example_raw(spark: SparkSession) -> RawTables:
    def df(name: str, rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables(
        unit_register=df("unit_register", REGISTER),
        crew_roster=df("crew_roster", ROSTER),
        refuel_log=df("refuel_log", REFUELS),
        truck_readings=df("truck_readings", readings_rows()),
        shift_calendar=df("shift_calendar", CALENDAR),
    )
