"""Text normalization helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented letters and their ASCII equivalents, matched by position.
ACCENTED = "áàâãéêíóôõúüç"
UNACCENTED = "aaaaeeiooouuc"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without(text: Column | str, substring: str) -> Column:
    return F.replace(text, F.lit(substring))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's case, accents and spacing to remove data entry variations."""
    source_chars = string.ascii_uppercase + ACCENTED + ACCENTED.upper()
    replacement_chars = string.ascii_lowercase + UNACCENTED + UNACCENTED
    return F.trim(
        F.regexp_replace(F.translate(name, source_chars, replacement_chars), " +", " ")
    )
