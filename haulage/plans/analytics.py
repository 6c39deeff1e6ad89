"""Fleet analytics built on the fuel, cycle and round tables.

Every function is a grouped aggregate or window over a table the daily
job already produces; none collects data to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import hours_between
from haulage.functions.measures import CYCLE_TIME_COLUMNS, speed, total_cycle_time
from haulage.functions.times import minutes_between

TRUCK_KEYS = ["customer_code", "dumptruck_serial_number", "dumptruck_code", "dumptruck_model"]
SHIFT_HOURS = 12.0


def fuel_per_tonne_by_excavator(round_metrics: DataFrame) -> DataFrame:
    """Allocated litres per tonne hauled for each excavator (unassigned cycles form one group per customer)."""
    keys = ["customer_code", "excavator_code", "excavator_model", "excavator_serial_number"]
    g = round_metrics.groupBy(*keys).agg(
        F.sum("refuel_qty_sum").alias("fuel_litres"),
        F.sum("payload_sum").alias("payload_tonnes"),
        F.sum("num_cycles").alias("cycles"),
    )
    return g.withColumn("litres_per_tonne", F.try_divide(F.col("fuel_litres"), F.col("payload_tonnes")))


def fuel_rate_by_truck_day(fuel: DataFrame) -> DataFrame:
    """Allocated litres per hour of cycle time per truck and calendar day.

    A cycle worked with two excavators appears twice in the fuel table; its
    hours count once (first per truck and start), its fuel is already split.
    """
    day = F.to_date("cycle_start_time")
    f = fuel.withColumn("day", day)
    fuel_sum = f.groupBy(*TRUCK_KEYS, "day").agg(F.sum("fuel_consumption").alias("fuel_litres"))
    hours = (
        f.groupBy(*TRUCK_KEYS, "day", "cycle_start_time")
        .agg(F.first("cycle_time_hours", ignorenulls=True).alias("_h"))
        .groupBy(*TRUCK_KEYS, "day")
        .agg(F.sum("_h").alias("cycle_hours"))
    )
    j = fuel_sum.join(hours, _null_safe(fuel_sum, hours, [*TRUCK_KEYS, "day"]), "inner")
    j = j.select(*[fuel_sum[c] for c in [*TRUCK_KEYS, "day", "fuel_litres"]], hours["cycle_hours"])
    return j.withColumn("litres_per_hour", F.try_divide(F.col("fuel_litres"), F.col("cycle_hours")))


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def site_daily_kpis(cycles: DataFrame, fuel: DataFrame) -> DataFrame:
    """Trucks, cycles, tonnes and allocated fuel per customer and work date."""
    c = cycles.withColumn("work_date", F.to_date("shift_start_time"))
    k = c.groupBy("customer_code", "work_date").agg(
        F.count_distinct("dumptruck_serial_number").alias("trucks"),
        F.count_distinct(F.struct(*TRUCK_KEYS, "cycle_start_time")).alias("cycles"),
        F.sum("payload").alias("payload_tonnes"),
    )
    fz = (
        fuel.withColumn("work_date", F.to_date("shift_start_time"))
        .groupBy("customer_code", "work_date")
        .agg(F.sum("fuel_consumption").alias("_fuel"))
    )
    fz = fz.select(F.col("customer_code").alias("_cc"), F.col("work_date").alias("_wd"), "_fuel")
    j = k.join(fz, k["customer_code"].eqNullSafe(fz["_cc"]) & k["work_date"].eqNullSafe(fz["_wd"]), "left")
    return j.select(
        "customer_code", "work_date", "trucks", "cycles", "payload_tonnes", F.coalesce(F.col("_fuel"), F.lit(0.0)).alias("fuel_litres")
    )


def excavator_shift_productivity(cycle_rows: DataFrame) -> DataFrame:
    """Trucks served, cycles loaded and tonnes per shift hour for each excavator and shift."""
    keys = ["customer_code", "excavator_code", "excavator_model", "shift_start_time", "shift_end_time"]
    g = (
        cycle_rows.where(F.col("excavator_code").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("dumptruck_serial_number").alias("trucks"),
            F.count("cycle_id").alias("cycles"),
            F.sum("payload").alias("payload_tonnes"),
        )
    )
    return g.withColumn("tonnes_per_hour", F.col("payload_tonnes") / F.lit(SHIFT_HOURS))


def idle_share_by_truck(cycles: DataFrame) -> DataFrame:
    """Share of cycle time each truck spends stopped, loaded or empty."""
    g = cycles.groupBy(*TRUCK_KEYS).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum(total_cycle_time()).alias("total_minutes"),
        F.sum(F.col("loaded_stop_time") + F.col("empty_stop_time")).alias("idle_minutes"),
    )
    return g.withColumn("idle_share", F.try_divide(F.col("idle_minutes"), F.col("total_minutes")))


def truck_speed_profile(cycles: DataFrame) -> DataFrame:
    """Mean and top empty and loaded speed per truck and day."""
    c = cycles.select(
        *TRUCK_KEYS,
        F.to_date("cycle_start_time").alias("day"),
        speed("empty_drive_distance", "empty_drive_time").alias("_es"),
        speed("loaded_drive_distance", "loaded_drive_time").alias("_ls"),
    )
    return c.groupBy(*TRUCK_KEYS, "day").agg(
        F.avg("_es").alias("avg_empty_speed"),
        F.avg("_ls").alias("avg_loaded_speed"),
        F.max("_es").alias("max_empty_speed"),
        F.max("_ls").alias("max_loaded_speed"),
    )


def top_trucks_by_payload(cycles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` trucks with the most payload at each customer.

    The window ranks per-truck totals (one row per truck), so its partitions
    hold a customer's trucks, not its cycles; Spark keeps only the top rows
    per partition while sorting.
    """
    tot = cycles.groupBy(*TRUCK_KEYS).agg(F.sum("payload").alias("payload_tonnes"))
    w = Window.partitionBy("customer_code").orderBy(
        F.col("payload_tonnes").desc_nulls_last(),
        F.col("dumptruck_serial_number").asc_nulls_last(),
        F.col("dumptruck_code").asc_nulls_last(),
        F.col("dumptruck_model").asc_nulls_last(),
    )
    return tot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def overload_overspeed_counts(wide: DataFrame) -> DataFrame:
    """Cycles flagged for overload or overspeed per telemetry unit and day."""
    keys = ["dumptruck_serial_number", "dumptruck_model", "customer_name"]
    return (
        wide.where(F.col("cycle_start_time").isNotNull())
        .withColumn("day", F.to_date("cycle_start_time"))
        .groupBy(*keys, "day")
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            F.count_if(F.col("over_load") > 0).alias("overload_cycles"),
            F.count_if(F.col("over_speed") > 0).alias("overspeed_cycles"),
            F.max("payload").alias("max_payload"),
        )
    )


def rolling_weekly_fuel(rounds: DataFrame, days: int = 7) -> DataFrame:
    """Trailing seven-day litres and rounds per truck, for each day a round closes.

    Rounds are first totalled per truck and day, then a range window over
    the day number sums the trailing week; the window sees one row per
    truck and day, not one per round.
    """
    d = rounds.withColumn("day", F.to_date("refuel_round_end_time"))
    per_day = d.groupBy(*TRUCK_KEYS, "day").agg(F.sum("refuel_qty").alias("_l"), F.count(F.lit(1)).alias("_n"))
    per_day = per_day.withColumn("_dn", F.unix_date("day"))
    w = Window.partitionBy(*TRUCK_KEYS).orderBy("_dn").rangeBetween(-(days - 1), 0)
    return per_day.select(
        *TRUCK_KEYS, "day", F.sum("_l").over(w).alias("litres_7d"), F.sum("_n").over(w).alias("rounds_7d")
    )


def refuel_interval_stats(rounds: DataFrame) -> DataFrame:
    """Hours between refuels and litres taken, per truck."""
    r = rounds.withColumn("_h", hours_between("refuel_round_start_time", "refuel_round_end_time"))
    g = r.groupBy(*TRUCK_KEYS).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("_h").alias("mean_hours"),
        F.min("_h").alias("min_hours"),
        F.max("_h").alias("max_hours"),
        F.sum("refuel_qty").alias("total_litres"),
        F.sum("_h").alias("_sum_h"),
    )
    return g.withColumn("litres_per_hour", F.try_divide(F.col("total_litres"), F.col("_sum_h"))).drop("_sum_h")


def cycle_time_histogram(cycles: DataFrame, width: int = 5) -> DataFrame:
    """Cycles per truck model and five-minute bucket of cycle time."""
    b = (F.floor(total_cycle_time() / F.lit(float(width))) * F.lit(width)).cast("int")
    return cycles.select("dumptruck_model", b.alias("bucket")).groupBy("dumptruck_model", "bucket").agg(
        F.count(F.lit(1)).alias("cycles")
    )


def fuel_allocation_check(rounds: DataFrame, fuel: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Whether each round's allocated fuel adds up to its quantity, and why not otherwise."""
    keys = [*TRUCK_KEYS, "refuel_round_start_time", "refuel_round_end_time"]
    a = fuel.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("fuel_consumption").alias("allocated"))
    a = a.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "rows", "allocated")
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_a_{k}"))
        cond = e if cond is None else cond & e
    j = rounds.join(a, cond, "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (
        F.when(rows == 0, F.lit("no_cycles"))
        .when(F.col("allocated").isNull(), F.lit("zero_time"))
        .when(
            F.abs(F.col("refuel_qty") - F.col("allocated")) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("refuel_qty")),
            F.lit("balanced"),
        )
        .otherwise(F.lit("unbalanced"))
    )
    return j.select(*keys, "refuel_qty", rows.alias("rows"), "allocated", status.alias("status"))


def cycles_outside_rounds(cycles: DataFrame, rounds: DataFrame, paired: DataFrame) -> DataFrame:
    """Why registered trucks' cycles get no fuel: no end, spanning a refuel, or no covering round."""
    from haulage.operators import contained_join

    keys = [*TRUCK_KEYS, "cycle_start_time"]
    c = cycles.select(*keys, "cycle_end_time", "payload").dropDuplicates(keys)
    inside = paired.select(*keys).distinct()
    unpaired = c.join(inside, keys, "left_anti")
    # A cycle start that falls inside some round of its truck (both ends inclusive).
    starts = unpaired.select(*TRUCK_KEYS, "cycle_start_time").withColumn("_p", F.col("cycle_start_time"))
    covering = contained_join(
        rounds.select(*TRUCK_KEYS, "refuel_round_start_time", "refuel_round_end_time"),
        starts,
        TRUCK_KEYS,
        "refuel_round_start_time",
        "refuel_round_end_time",
        "cycle_start_time",
        "_p",
    ).select(*keys).distinct().withColumn("_covered", F.lit(True))
    j = unpaired.join(covering, keys, "left")
    reason = (
        F.when(F.col("cycle_end_time").isNull(), F.lit("no_end"))
        .when(F.col("_covered"), F.lit("spans_refuel"))
        .otherwise(F.lit("no_round"))
    )
    return j.select(*TRUCK_KEYS, "cycle_start_time", "cycle_end_time", "payload", reason.alias("reason"))


def unassigned_cycle_share(cycle_rows: DataFrame) -> DataFrame:
    """Per site and work day, how many cycles have no roster assignment."""
    keys = [*TRUCK_KEYS, "cycle_start_time"]
    per_cycle = cycle_rows.groupBy(*keys, F.to_date("shift_start_time").alias("work_date")).agg(
        F.max(F.col("excavator_code").isNotNull().cast("int")).alias("_assigned")
    )
    # A cycle can carry two work dates only through a repeated calendar row; count it once per date.
    g = per_cycle.groupBy("customer_code", "work_date").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("_assigned") == 0).alias("unassigned"),
    )
    return g.withColumn("share", F.col("unassigned") / F.col("cycles"))


def shift_crossing_cycles(cycles: DataFrame) -> DataFrame:
    """Cycles that end after the end of the shift they start in."""
    c = cycles.where(F.col("cycle_end_time").isNotNull() & (F.col("cycle_end_time") > F.col("shift_end_time")))
    return c.select(
        *TRUCK_KEYS,
        "cycle_start_time",
        "cycle_end_time",
        "shift_end_time",
        minutes_between("shift_end_time", "cycle_end_time").alias("minutes_over"),
    )


def idle_assignments(assignments: DataFrame, cycles: DataFrame) -> DataFrame:
    """Roster assignments whose truck logged no cycle in that shift."""
    keys = [*TRUCK_KEYS, "shift_start_time", "shift_end_time"]
    a = assignments.where(F.col("shift_start_time").isNotNull())
    return a.join(cycles.select(*keys).distinct(), keys, "left_anti")


def truck_day_summary(events: DataFrame, cycles: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per truck code and day: refuels, litres, cycles, payload and rostered shifts."""
    keys = ["dumptruck_code", "day"]
    r = (
        events.withColumn("day", F.to_date("refuel_round_end_time"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("refuels"), F.sum(F.abs("refuel_qty")).alias("refuel_litres"))
    )
    c = (
        cycles.withColumn("day", F.to_date("cycle_start_time"))
        .groupBy("dumptruck_code", "day", "cycle_start_time")
        .agg(F.first("payload", ignorenulls=True).alias("_p"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cycles"), F.sum("_p").alias("payload"))
    )
    s = (
        windows.withColumn("day", F.to_date("date"))
        .groupBy(*keys)
        .agg(F.count_distinct("shift").alias("rostered_shifts"))
    )
    nn = F.col("dumptruck_code").isNotNull() & F.col("day").isNotNull()
    j = r.where(nn).join(c.where(nn), keys, "full").join(s.where(nn), keys, "full")
    return j.select(
        *keys,
        F.coalesce("refuels", F.lit(0)).cast("long").alias("refuels"),
        F.coalesce("refuel_litres", F.lit(0.0)).alias("refuel_litres"),
        F.coalesce("cycles", F.lit(0)).cast("long").alias("cycles"),
        F.coalesce("payload", F.lit(0.0)).alias("payload"),
        F.coalesce("rostered_shifts", F.lit(0)).cast("long").alias("rostered_shifts"),
    )
