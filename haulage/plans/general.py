"""General table operators applied to the fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import bool_text
from haulage.functions.measures import total_cycle_time
from haulage.operators import filter_by_conditions, replace_patterns, replace_values, stack_tables

# Register selection used by the register_filter job: two customer codes and one model.
REGISTER_CONDITIONS = {"customer_code": ["amr", "bsf"], "unit_model": "hd785-7"}

# The truck event table.
EVENT_COLUMNS = {
    "event_type": "string",
    "dumptruck_code": "string",
    "customer_name": "string",
    "event_time": "timestamp_ntz",
    "refuel_qty": "double",
    "payload": "double",
}

# Whole-value model rules, applied in order (later rules see earlier results).
MODEL_RULES = [("hd 785", "hd785"), ("hd785", "hd785-7")]

# Pattern rules for roster codes, applied in order: drop a trailing ".0", then "ex" -> "ex-".
CODE_RULES = [(r"\.0$", ""), (r"^ex", "ex-")]


def register_filter(register: DataFrame, conditions: dict | None = None) -> DataFrame:
    return filter_by_conditions(register, conditions or REGISTER_CONDITIONS)


def model_name_replacement(roster: DataFrame, rules: list | None = None) -> DataFrame:
    return replace_values(roster, {"dumptruck_model": rules or MODEL_RULES})


def code_pattern_replacement(roster: DataFrame, rules: list | None = None) -> DataFrame:
    r = rules or CODE_RULES
    return replace_patterns(roster, {"excavator_code": r, "dumptruck_code": r})


def cycle_flags_as_text(cycles: DataFrame) -> DataFrame:
    """Zero-time and no-payload flags of each cycle as ``True``/``False`` text."""
    return cycles.select(
        "customer_code",
        "dumptruck_serial_number",
        "dumptruck_code",
        "dumptruck_model",
        "cycle_start_time",
        bool_text(total_cycle_time() == 0).alias("zero_time"),
        bool_text(F.col("payload") == 0).alias("no_payload"),
    )


def stack_truck_events(events: DataFrame, cycles: DataFrame) -> DataFrame:
    """Refuel events and cycle starts stacked by column name; missing columns are null."""
    r = events.select(
        F.lit("refuel").alias("event_type"),
        "dumptruck_code",
        "customer_name",
        F.col("refuel_round_end_time").alias("event_time"),
        "refuel_qty",
    )
    c = cycles.select(
        F.lit("cycle").alias("event_type"), "dumptruck_code", F.col("cycle_start_time").alias("event_time"), "payload"
    )
    return stack_tables([r, c], EVENT_COLUMNS)


def distinct_truck_sightings(trucks: DataFrame, windows: DataFrame, events: DataFrame) -> DataFrame:
    parts = [d.select("dumptruck_code", "customer_name") for d in (trucks, windows, events)]
    return stack_tables(parts, {"dumptruck_code": "string", "customer_name": "string"}).distinct()


def payload_quartiles_approx(cycles: DataFrame) -> DataFrame:
    from haulage.operators import approx_quantiles

    return approx_quantiles(cycles, ["dumptruck_model"], "payload", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def payload_outlier_filter(cycles: DataFrame) -> DataFrame:
    from haulage.operators import iqr_filter

    cols = ["customer_code", "dumptruck_serial_number", "dumptruck_code", "dumptruck_model", "cycle_start_time", "shift_start_time", "payload"]
    return iqr_filter(cycles.select(*cols), "payload", group=["dumptruck_model"], exact=True)
