"""Unicode-aware versions of ``trim`` and ``initcap``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, regexp_replace, when

# Unicode White_Space plus the separators U+001C to U+001F. The last such character is U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Remove outer white space of every kind; ``trim`` removes only the plain space."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``o'dell-park 9a`` becomes ``O'Dell-Park 9A``.

    ``initcap`` starts a word only after a space, so one is put behind each uncased character for
    the duration of the call. Plain words, the usual case, are spared that detour.
    """
    spaced = regexp_replace(text, _UNCASED, "$0 ")
    by_detour = regexp_replace(initcap(spaced), f"({_UNCASED}) ", "$1")
    return when(text.rlike(r"\A[A-Za-z ]*+\z"), initcap(text)).otherwise(by_detour)
