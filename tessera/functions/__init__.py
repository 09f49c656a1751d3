"""Column expressions: typed parsing of raw text and text folding."""

from tessera.functions.columns import (
    apply_scalar_udf,
    as_double,
    as_int,
    as_timestamp,
    difference,
    epoch_seconds,
    epoch_to_timestamp,
    format_iso_date,
    parse_short_date,
    parse_timestamp,
    split_field,
    strip_ws,
)
from tessera.functions.text import fold_title, fold_value, split_genres

__all__ = [
    "apply_scalar_udf",
    "as_double",
    "as_int",
    "as_timestamp",
    "difference",
    "epoch_seconds",
    "epoch_to_timestamp",
    "fold_title",
    "fold_value",
    "format_iso_date",
    "parse_short_date",
    "parse_timestamp",
    "split_field",
    "split_genres",
    "strip_ws",
]
