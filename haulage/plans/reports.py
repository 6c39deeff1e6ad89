"""The three published reports, with optional interquartile trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators import iqr_filter

# Source column -> report column, in report order.
FUEL_RATIO_REPORT = {
    "customer_code": "CustomerCode",
    "dumptruck_serial_number": "DumptruckSerialNumber",
    "dumptruck_model": "DumptruckModel",
    "dumptruck_code": "DumptruckCode",
    "excavator_serial_number": "ExcavatorSerialNumber",
    "excavator_model": "ExcavatorModel",
    "excavator_code": "ExcavatorCode",
    "refuel_round_start_time": "RefuelRoundStartTime",
    "refuel_round_end_time": "RefuelRoundEndTime",
    "num_cycles": "NumCycles",
    "payload_sum": "PayloadSum",
    "refuel_qty_sum": "RefuelingQuantitySum",
    "distance_sum": "DistanceSum",
}
PAYLOAD_REPORT = {
    "customer_code": "CustomerCode",
    "shift_start_time": "ShiftStartTime",
    "shift_end_time": "ShiftEndTime",
    "excavator_serial_number": "ExcavatorSerialNumber",
    "excavator_model": "ExcavatorModel",
    "excavator_code": "ExcavatorCode",
    "dumptruck_serial_number": "DumptruckSerialNumber",
    "dumptruck_model": "DumptruckModel",
    "dumptruck_code": "DumptruckCode",
    "shift": "Shift",
    "num_cycles": "NumCycles",
    "payload_sum": "PayloadSum",
}
REFUEL_REPORT = {
    "customer_code": "CustomerCode",
    "dumptruck_serial_number": "DumptruckSerialNumber",
    "dumptruck_model": "DumptruckModel",
    "dumptruck_code": "DumptruckCode",
    "excavator_serial_number": "ExcavatorSerialNumber",
    "excavator_model": "ExcavatorModel",
    "excavator_code": "ExcavatorCode",
    "refuel_round_start_time": "RefuelRoundStartTime",
    "refuel_round_end_time": "RefuelRoundEndTime",
    "num_cycles": "NumCycles",
    "refuel_qty": "RefuelingQuantitySum",
}

# Report columns shown in upper case (CustomerCode keeps its case).
UPPER_CASE_COLUMNS = (
    "DumptruckSerialNumber",
    "DumptruckModel",
    "DumptruckCode",
    "ExcavatorSerialNumber",
    "ExcavatorModel",
    "ExcavatorCode",
)
# Placeholder model that the reports show as null.
UNKNOWN_MODEL = "UNKNOWN"


def format_report(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rename to report names, upper-case the machine columns, blank the placeholder model."""
    exprs = []
    for src, dst in columns.items():
        c = F.col(src)
        if dst in UPPER_CASE_COLUMNS:
            c = F.upper(c)
        if dst == "ExcavatorModel":
            c = F.nullif(c, F.lit(UNKNOWN_MODEL))
        exprs.append(c.alias(dst))
    return df.select(*exprs)


def fuel_ratio_report(round_metrics: DataFrame, trim: bool = False) -> DataFrame:
    """Allocated fuel, payload, distance and cycles per truck, excavator and round."""
    src = iqr_filter(round_metrics, "refuel_qty") if trim else round_metrics
    return format_report(src, FUEL_RATIO_REPORT)


def payload_report(shift_metrics: DataFrame, trim: bool = False) -> DataFrame:
    """Cycles and payload per truck, excavator and shift, over all cycles."""
    src = iqr_filter(shift_metrics, "payload_sum") if trim else shift_metrics
    return format_report(src, PAYLOAD_REPORT)


def refuel_report(round_metrics: DataFrame, trim: bool = False) -> DataFrame:
    """Each round's whole quantity, repeated for every excavator that worked in it."""
    src = iqr_filter(round_metrics, "refuel_qty") if trim else round_metrics
    return format_report(src, REFUEL_REPORT)
