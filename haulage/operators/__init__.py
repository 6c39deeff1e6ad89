"""Reusable table operators.

Each operator is a lazy ``DataFrame -> DataFrame`` function that takes
column names as arguments, so the fleet jobs in :mod:`haulage.plans` only
bind them to their tables.
"""

from haulage.operators.columns import select_by_header
from haulage.operators.dedupe import keep_greatest
from haulage.operators.tables import (
    bools_as_text,
    filter_by_conditions,
    merge_tables,
    replace_patterns,
    replace_values,
    stack_tables,
)
from haulage.operators.sequence import with_neighbour
from haulage.operators.intervals import contained_join
from haulage.operators.allocation import share_by_weight
from haulage.operators.quantiles import approx_quantiles, exact_quantiles, iqr_filter
from haulage.operators.pivot import long_to_wide
from haulage.operators.standard import Declaration, clean_declared, stack_parts

__all__ = [
    "select_by_header",
    "keep_greatest",
    "bools_as_text",
    "filter_by_conditions",
    "merge_tables",
    "replace_patterns",
    "replace_values",
    "stack_tables",
    "with_neighbour",
    "contained_join",
    "share_by_weight",
    "approx_quantiles",
    "exact_quantiles",
    "iqr_filter",
    "long_to_wide",
    "Declaration",
    "clean_declared",
    "stack_parts",
]
