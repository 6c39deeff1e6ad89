"""Haul-fleet fuel analytics on Apache Spark.

The package turns the raw daily exports of a haul-truck fleet (machine
register, crew roster, refuel log, on-board telemetry and shift calendar)
into refuel rounds, haul cycles and shift assignments, shares each round's
fuel among the cycles inside it, and publishes fuel, payload and distance
reports.  Every step is a lazy ``DataFrame -> DataFrame`` function built on
the public PySpark API, so Catalyst plans and Spark executes the work.

Layout:

* ``haulage.functions``  -- column expressions (text rules, clocks, shifts).
* ``haulage.operators``  -- reusable table operators (cleaning, dedupe,
  pivot, interval joins, proportional allocation, quantiles, graphs, fits).
* ``haulage.sources``    -- raw table schemas, readers and writers.
* ``haulage.plans``      -- the fleet jobs built from the operators.
* ``haulage.streaming``  -- the same jobs kept current as export files land.
* ``haulage.jobs``       -- one entry point per published table or report,
  each taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
