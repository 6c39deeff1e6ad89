"""Cleaning the raw exports into typed, normalised, duplicate-free tables.

Each raw table has a declaration for :func:`haulage.operators.standard.clean_declared`:
headers matched ignoring case and spaces, the text rule or a declared parse
for every value, blank rows dropped, then one row per distinct row or, for the
refuel log, one row per key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.operators import select_by_header
from haulage.operators.dedupe import dealt_by_folder
from haulage.operators.standard import Declaration, clean_declared, raw_columns, select_typed

# Raw header -> clean column, in output order, per table.
UNIT_REGISTER_COLUMNS = {
    "UnitCode": "unit_code",
    "UnitModel": "unit_model",
    "SerialNumber": "unit_serial_number",
    "CustomerName": "customer_name",
    "CustomerCode": "customer_code",
}
CREW_ROSTER_COLUMNS = {
    "Date": "date",
    "Shift": "shift",
    "ExcavatorCode": "excavator_code",
    "DumptruckCode": "dumptruck_code",
    "DumptruckModel": "dumptruck_model",
    "SourceCustomer": "customer",
}
REFUEL_LOG_COLUMNS = {
    "DumptruckCode": "dumptruck_code",
    "RefuelDate": "refuel_date",
    "RefuelTime": "refuel_time_offset",
    "RefuelShift": "refuel_shift",
    "RefuelQuantity": "refuel_qty",
    "SourceCustomer": "customer",
}
TRUCK_READINGS_COLUMNS = {
    "CustomerName": "customer_name",
    "SerialNumber": "dumptruck_serial_number",
    "UnitModel": "dumptruck_model",
    "ValueDate": "cycle_start_time",
    "ParameterName": "parameter_name",
    "ParameterValues": "parameter_values",
}
SHIFT_CALENDAR_COLUMNS = {
    "customer": "customer",
    "shift_1_hour": "shift_1_hour",
    "shift_2_hour": "shift_2_hour",
}

REFUEL_KEYS = ("dumptruck_code", "refuel_date", "refuel_time_offset")
# Order that picks the surviving refuel row of a key: greatest first, nulls lowest.
REFUEL_SURVIVOR_ORDER = ("customer", "refuel_qty", "refuel_shift")


def _declare(names: dict[str, str], **rest) -> Declaration:
    return Declaration(names, keep=tuple(names.values()), **rest)


UNIT_REGISTER = _declare(UNIT_REGISTER_COLUMNS)
CREW_ROSTER = _declare(CREW_ROSTER_COLUMNS, types={"date": "datetime64[ns]"}, formats={"date": "yyyy-M-d"})
REFUEL_LOG = _declare(REFUEL_LOG_COLUMNS, types={"refuel_date": "datetime64[ns]", "refuel_qty": "float64"}, keys=REFUEL_KEYS, order=REFUEL_SURVIVOR_ORDER)
# Refuel exports taken together: codes are numbers, and the newest file's correction wins.
REFUEL_PARTS = _declare(
    REFUEL_LOG_COLUMNS | {"source_file": "source_file"},
    types=REFUEL_LOG.types | {"dumptruck_code": "int64"},
    keys=REFUEL_KEYS,
    order=("source_file", *REFUEL_SURVIVOR_ORDER),
)
TRUCK_READINGS = _declare(
    TRUCK_READINGS_COLUMNS,
    types={"cycle_start_time": "datetime64[ns]", "parameter_values": "float64"},
    formats={"cycle_start_time": "yyyy-M-d H:m:s"},
    two_steps=True,
)
SHIFT_CALENDAR = _declare(SHIFT_CALENDAR_COLUMNS, types={"shift_1_hour": "int64", "shift_2_hour": "int64"})


def clean_unit_register(raw: DataFrame) -> DataFrame:
    """Machine register: text rule on all five columns, blank rows dropped, distinct rows."""
    return clean_declared(raw, UNIT_REGISTER)


def clean_crew_roster(raw: DataFrame) -> DataFrame:
    """Crew roster: text rule, ``date`` parsed as ``yyyy-M-d`` (else null), blank rows dropped, distinct rows."""
    return clean_declared(raw, CREW_ROSTER)


def typed_refuel_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Refuel rows after the text rule and parses, before any row is dropped.

    ``keep`` names raw columns carried along unchanged as ``_raw_<name>``
    (the quarantine report lists rejected rows with their raw values).
    """
    headers = {h: h for h in REFUEL_LOG_COLUMNS}
    headers.update({c: c for c in keep if c not in headers})
    canon = select_by_header(raw, headers, required=True)
    return select_typed(canon, REFUEL_LOG, raw_columns(canon, REFUEL_LOG), {f"_raw_{c}": F.col(c) for c in keep})


def clean_refuel_log(raw: DataFrame) -> DataFrame:
    """Refuel log: one row per truck code, date and clock text.

    The survivor of a key has the greatest customer, then quantity, then
    shift label, nulls lowest, so of two corrected entries -200 beats -900.
    ``101`` and ``101.0`` are different keys here.
    """
    return clean_declared(raw, REFUEL_LOG)


def typed_readings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Telemetry rows after the text rule and parses; ``extra`` raw columns pass through."""
    return select_typed(raw, TRUCK_READINGS, raw_columns(raw, TRUCK_READINGS), {c: F.col(c) for c in extra})


def says_something() -> Column:
    """Whether a typed reading has any value.

    Aggregated with the rows' repeats, it drops blank rows after the shuffle.
    A filter on it would be moved to the scan with a second copy of every
    parse, which is more code than the JVM compiles.
    """
    return reduce(or_, (F.col(c).isNotNull() for c in TRUCK_READINGS_COLUMNS.values()))


def clean_truck_readings(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Telemetry readings: text rule, start time and value parsed, blank rows dropped, distinct rows.

    The same reading uploaded in two files counts once; two different values
    for one reading both stay.  With ``distinct=False`` the duplicate removal
    is left to a consumer that is insensitive to repeats (the pivot takes a
    maximum), which saves a shuffle of the largest table.
    """
    return clean_declared(raw, TRUCK_READINGS, distinct)


def clean_readings_by_file(raw: DataFrame) -> DataFrame:
    """Telemetry cleaned within each export file: one row per distinct (file, reading), dealt out to be stored by file."""
    dealt = dealt_by_folder(typed_readings(raw, extra=("source_file",)), "source_file", "cycle_start_time")
    columns = ["source_file", *TRUCK_READINGS_COLUMNS.values()]
    return dealt.groupBy(*columns, "_task").agg(F.bool_or(says_something()).alias("says")).where("says").select(*columns)


def clean_shift_calendar(raw: DataFrame) -> DataFrame:
    """Shift calendar: customer through the text rule, hours as integers, distinct rows."""
    df = clean_declared(raw, SHIFT_CALENDAR, distinct=False)
    return df.withColumns({h: F.col(h).try_cast("int") for h in ("shift_1_hour", "shift_2_hour")}).distinct()


def store_readings_by_file(cleaned_by_file: DataFrame, path: str) -> None:
    """Store per-file cleaned telemetry as one table partitioned by export file.

    Rewriting replaces only the files present in ``cleaned_by_file``, so a
    re-delivered export replaces its own partition.
    """
    (
        cleaned_by_file.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(path)
    )
