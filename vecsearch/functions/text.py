"""Text columns: the searchable text of a product and blank-text checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A text is blank when it consists of white space and separator characters only.
BLANK_PATTERN = r"^[\s\p{Z}\x0B]*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_text(description: Column | str = "product_description", name: Column | str = "product_name") -> Column:
    """The description, or the name where the description is NULL; blank descriptions stay."""
    return F.coalesce(_c(description), _c(name))


def is_blank(text: Column | str) -> Column:
    """True for a non-NULL text that holds nothing or only white space (Unicode spaces too)."""
    return F.regexp_like(_c(text), F.lit(BLANK_PATTERN))
