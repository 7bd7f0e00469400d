"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(labelled: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every label, chosen by a hash of ``doc_id`` and ``text``.

    Rows without a label or a text are left out.  A label with fewer rows keeps
    them all.  Copies of a text are chosen singly, as their ``doc_id`` differs;
    in a table without that column rows are chosen by chance.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled.limit(0)
    kept = F.lit(False)
    place = F.rand(7)
    if "doc_id" in labelled.columns:
        place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    for value, count in counts:
        kept |= (F.col(label) == F.lit(value)) & (place < rows_per_label / count)
    return labelled.where(kept)
