"""Default labels for missing grouping keys, so their revenue is reported in every total."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsift.functions.numbers import as_column

# The labels shown for a missing region ("unknown") and a missing category ("unclassified").
UNKNOWN_REGION = "미상"
UNKNOWN_CATEGORY = "미분류"
DEFAULT_LABELS = {"region": UNKNOWN_REGION, "category": UNKNOWN_CATEGORY}


def has_text(value: Column | str) -> Column:
    """Return true unless the value is null or empty. Whitespace counts as text."""
    value = as_column(value)
    return value.isNotNull() & (value != "")


def fill_missing_label(value: Column | str, label: str) -> Column:
    """Replace null or empty values with `label`."""
    return F.when(has_text(value), as_column(value)).otherwise(label)
