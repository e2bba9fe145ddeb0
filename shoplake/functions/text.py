"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(col: Column | str) -> Column:
    """Trim surrounding spaces and lower-case a label; NULL stays NULL."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
