"""Relevance grades of judgment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade of each label, compared case-insensitively and without trimming.
EXACT_GRADE = 1.0
PARTIAL_GRADE = 0.75
OTHER_GRADE = 0.0
KNOWN_LABELS = ("exact", "partial", "irrelevant")


def label_score(label: Column | str) -> Column:
    """1.0 for 'exact', 0.75 for 'partial', else 0.0 (NULL and unknown labels included).

    Case does not matter, surrounding spaces do: ' Exact' grades 0.0.
    """
    low = F.lower(F.col(label) if isinstance(label, str) else label)
    return (
        F.when(low == F.lit("exact"), F.lit(EXACT_GRADE))
        .when(low == F.lit("partial"), F.lit(PARTIAL_GRADE))
        .otherwise(F.lit(OTHER_GRADE))
        .cast("double")
    )


def is_known_label(label: Column | str) -> Column:
    """True when the lower-cased label is exactly one of the three known labels."""
    low = F.lower(F.col(label) if isinstance(label, str) else label)
    return F.coalesce(low.isin(*KNOWN_LABELS), F.lit(False))
