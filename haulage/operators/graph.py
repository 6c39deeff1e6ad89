"""Connected components of a two-sided link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` value with the least ``left`` value of its connected component.

    ``links`` holds edges between two separate namespaces (``left`` and
    ``right``, both non-null).  Labels spread by alternating minimum
    passes, left -> right -> left, until no label changes; components are
    found through chains of any length.  Each pass is two joins and an
    aggregate; the label table is checkpointed every pass so the plan does
    not grow with the number of passes.  Returns ``(left, group_id)``.
    """
    from haulage.session import checkpoint_root

    checkpoint_root(links.sparkSession)
    edges = links.select(left, right).distinct().checkpoint()
    labels = edges.groupBy(left).agg(F.min(F.col(left)).alias("_g")).checkpoint()
    while True:
        right_labels = edges.join(labels, left).groupBy(right).agg(F.min("_g").alias("_g"))
        new_labels = edges.join(right_labels, right).groupBy(left).agg(F.min("_g").alias("_g")).checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("_g", "_old"), left).where(F.col("_g") != F.col("_old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    return labels.withColumnRenamed("_g", "group_id")
