"""What machines were doing: working spells, and which sources know a unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import hours_between
from haulage.functions.times import minutes_between
from haulage.operators import merge_tables, with_neighbour
from haulage.plans.refuels import TRUCK_KEYS


def truck_operating_spells(cycles: DataFrame, gap_minutes: int = 120) -> DataFrame:
    """Each truck's working spells and the downtime after them.

    A cycle that starts more than ``gap_minutes`` after the truck's previous
    one opens a spell.  Cycles with one start count once, with the greatest
    payload.  Windows run within a truck's day; the spell that a day begins in
    comes from a summary of the days before, so no task holds a whole truck.
    """
    # A struct is never null, so trucks with null columns join like any other.
    starts = cycles.groupBy(F.struct(*TRUCK_KEYS).alias("truck"), "cycle_start_time").agg(F.max("payload").alias("payload"))
    starts = with_neighbour(starts.where("cycle_start_time is not null"), ["truck"], "cycle_start_time", "previous", "previous")
    opens = F.coalesce(minutes_between("previous", "cycle_start_time") > gap_minutes, F.lit(True))
    starts = starts.withColumns({"opened": F.when(opens, F.col("cycle_start_time")), "day": F.to_date("cycle_start_time")})

    days_before = Window.partitionBy("truck").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.groupBy("truck", "day").agg(F.max("opened").alias("last")).select("truck", "day", F.max("last").over(days_before).alias("carried"))
    so_far = Window.partitionBy("truck", "day").orderBy("cycle_start_time").rowsBetween(Window.unboundedPreceding, 0)
    spell = F.coalesce(F.max("opened").over(so_far), F.col("carried"))
    spells = starts.join(carried, ["truck", "day"]).withColumn("spell_start", spell).groupBy("truck", "spell_start")
    spells = spells.agg(F.max("cycle_start_time").alias("last_cycle_start"), F.count("*").alias("cycles"), F.sum("payload").alias("payload_tonnes"))
    followed = with_neighbour(spells, ["truck"], "spell_start", "next_start")
    return followed.select(
        "truck.*", "spell_start", "last_cycle_start", "cycles", "payload_tonnes", hours_between("last_cycle_start", "next_start").alias("downtime_hours")
    )


def unit_activity_coverage(trucks: DataFrame, windows: DataFrame, events: DataFrame, wide: DataFrame) -> DataFrame:
    """How often the register, roster, refuel log and telemetry know each unit at each site.

    Zeros show idle, unregistered and wrongly sited units.  Rostered shifts
    and haul cycles count once however often they are listed.
    """
    identity = ["dumptruck_serial_number", "dumptruck_model", "customer_name"]
    cycles = wide.select(*identity, "cycle_start_time").join(trucks.select(*identity, "dumptruck_code"), identity)

    def counted(table: DataFrame, unit: str, name: str, once: tuple[str, ...] = ()) -> DataFrame:
        rows = table.select(F.col(unit).alias("unit_code"), "customer_name", *once).dropna()
        return (rows.distinct() if once else rows).groupBy("unit_code", "customer_name").agg(F.count("*").alias(name))

    counts = [
        counted(trucks, "dumptruck_code", "registered"),
        counted(windows, "dumptruck_code", "truck_shifts", ("date", "shift")),
        counted(windows, "excavator_code", "excavator_shifts", ("date", "shift")),
        counted(events, "dumptruck_code", "refuels"),
        counted(cycles, "dumptruck_code", "cycles", ("cycle_start_time",)),
    ]
    return merge_tables(counts, ["unit_code", "customer_name"], fill=0)
