"""Parse and classify force levels from free-text incident types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, nullif, regexp_extract

from blotter.functions.text import WHITE_SPACE

# Default for incident types with no level, and the minimum level that counts as serious force.
UNCLASSIFIED_LEVEL = 0
SERIOUS_LEVEL = 2

_STATED_LEVEL = f"(?i)level[{WHITE_SPACE}]*+([0-9]+)"


def stated_level(incident_type: Column) -> Column:
    """Extract the first number following the substring ``level``. Return null on no match or overflow."""
    return nullif(regexp_extract(incident_type, _STATED_LEVEL, 1), lit("")).try_cast(
        "long"
    )


def level_label(level: Column) -> Column:
    """Format a level as a label such as ``Level 2``, preserving nulls."""
    return concat(lit("Level "), level.cast("string"))


def is_classified() -> Column:
    """Check whether a stored record's incident type specifies a force level."""
    return col("force_level") > UNCLASSIFIED_LEVEL


def is_serious() -> Column:
    """Check whether a stored record meets the serious force threshold."""
    return col("force_level") >= SERIOUS_LEVEL
