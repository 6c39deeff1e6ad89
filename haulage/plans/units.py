"""The machine register in its two roles: trucks and excavators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions import strip_trailing_zero

TRUCK_COLUMNS = ("dumptruck_code", "dumptruck_model", "dumptruck_serial_number", "customer_name", "customer_code")
EXCAVATOR_COLUMNS = ("excavator_code", "excavator_model", "excavator_serial_number", "customer_name")


def truck_dimension(register: DataFrame) -> DataFrame:
    """One row per distinct truck identity and customer of the cleaned register.

    Codes and serials lose one trailing ``.0``.  The register does not say
    which units are trucks, so every unit appears.
    """
    return register.select(
        strip_trailing_zero(F.col("unit_code")).alias("dumptruck_code"),
        F.col("unit_model").alias("dumptruck_model"),
        strip_trailing_zero(F.col("unit_serial_number")).alias("dumptruck_serial_number"),
        "customer_name",
        "customer_code",
    ).distinct()


def excavator_dimension(register: DataFrame) -> DataFrame:
    """One row per distinct excavator identity and customer of the cleaned register."""
    return register.select(
        strip_trailing_zero(F.col("unit_code")).alias("excavator_code"),
        F.col("unit_model").alias("excavator_model"),
        strip_trailing_zero(F.col("unit_serial_number")).alias("excavator_serial_number"),
        "customer_name",
    ).distinct()


def register_conflicts(trucks: DataFrame) -> DataFrame:
    """Codes the register ties to more than one (serial, model, customer) combination."""
    # After the distinct projection each row is one (serial, model, customer)
    # combination, nulls counted as values.
    return (
        trucks.where(F.col("dumptruck_code").isNotNull())
        .select("dumptruck_code", "dumptruck_serial_number", "dumptruck_model", "customer_name")
        .distinct()
        .groupBy("dumptruck_code")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("dumptruck_serial_number").alias("serials"),
            F.count_distinct("dumptruck_model").alias("models"),
            F.count_distinct("customer_name").alias("customers"),
        )
        .where(F.col("variants") > 1)
    )
