"""Text folding and list splitting.

Spark has no Unicode normalisation function, so folding runs as a vectorised
pandas UDF.  Callers apply it to distinct values (titles, countries) after
an aggregation, so it touches far fewer rows than the fact table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.shipping import ship_by_value

ship_by_value(__name__)

# Genre text that means "no genres".
NO_GENRES = "(no genres listed)"


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip().lower())


def _fold_spacing(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).lower().split())


@pandas_udf(StringType())
def fold_value(s: pd.Series) -> pd.Series:
    """Strip surrounding white space, lower-case, then Unicode NFC."""
    return s.map(_fold, na_action="ignore")


@pandas_udf(StringType())
def fold_title(s: pd.Series) -> pd.Series:
    """NFC, lower-case, strip, and make inner runs of white space one space."""
    return s.map(_fold_spacing, na_action="ignore")


def split_genres(c: Column | str, sep: str = "|") -> Column:
    """The genre list of a ``|``-joined genres text.

    Pieces are stripped of surrounding white space; empty pieces, the
    ``(no genres listed)`` marker and repeats are dropped; case is kept.
    NULL text gives an empty list.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), "\\" + sep), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    kept = F.filter(pieces, lambda x: (x != "") & (x != NO_GENRES))
    return F.array_distinct(kept)
