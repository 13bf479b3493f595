"""Helpers for modus operandi (MO) codes, stored as one space-separated string per incident."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, lit, sort_array, split

# A code is a weapon code if its description contains any of these keywords.
WEAPON_KEYWORDS = ("gun", "weapon")


def code_pieces(mocodes: Column) -> Column:
    """Split MO codes on spaces, keeping duplicate and empty tokens."""
    return split(mocodes, " ")


def code_set(mocodes: Column) -> Column:
    """Return the distinct, non-empty codes in ascending order, or null for null input."""
    return sort_array(array_distinct(array_remove(code_pieces(mocodes), "")))


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring."""
    if not keywords:
        return lit(False)
    return text.isNotNull() & text.rlike("(?iu)" + "|".join(map(re.escape, keywords)))
