"""Export files cleaned one by one and stored under names of their own."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators.standard import Declaration, clean_declared
from haulage.sources.io import read_dataset, write_dataset

PARTITION = "partition_name"


def snake_case(name: str) -> str:
    """``FuelIssue-2025.csv`` as ``fuel_issue_2025_csv``."""
    humps = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"[^a-z0-9]+", "_", humps.lower()).strip("_")


def partition_names(files: Iterable[str], names: Mapping[str, str] | None = None) -> dict[str, str]:
    """The partition of each file to take: by ``names``, else every file under its name in snake case.

    Two files of one partition raise ``ValueError``: one would hide the other.
    """
    taken = {f: names[f] if names is not None else snake_case(f) for f in sorted(files) if f and (names is None or f in names)}
    owner: dict[str, str] = {}
    for file, partition in taken.items():
        if owner.setdefault(partition, file) != file:
            raise ValueError(f"files {owner[partition]!r} and {file!r} both get the name {partition!r}")
    return taken


def store_named_files(raw: DataFrame, declared: Declaration, folder: str, names: Mapping[str, str] | None = None, file_col: str = "source_file") -> DataFrame:
    """Clean each chosen file of ``raw`` by itself, store it as a partition of ``folder`` and return all of them.

    All files are cleaned in one job: the partition is part of every key, so
    an entry that another file repeats or corrects stays in both.
    """
    found = [r[0] for r in raw.select(file_col).distinct().collect()]
    taken = partition_names([f for f in found if f is not None], names)
    chosen = raw.sparkSession.createDataFrame(list(taken.items()), f"_file string, {PARTITION} string")
    rows = raw.join(chosen, F.col(file_col) == F.col("_file")).drop("_file")
    by_file = replace(declared, keep=(PARTITION, *declared.keep), keys=(PARTITION, *declared.keys) if declared.keys else ())
    cleaned = clean_declared(rows, by_file)
    write_dataset(cleaned, folder, partition_cols=(PARTITION,), mode="errorifexists")
    return read_dataset(raw.sparkSession, folder, schema=cleaned.schema).select(cleaned.columns)
