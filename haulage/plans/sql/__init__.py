"""Reference SQL (DuckDB dialect) for core tables, used to cross-check the Spark jobs.

Each file states the same rules as the job of the same name over the raw
tables registered as views under their own names.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()


REFERENCE_SQL_NAMES = ("clean_unit_register", "truck_dimension", "refuel_rounds", "haul_cycles")
