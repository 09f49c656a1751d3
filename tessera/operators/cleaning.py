"""Projections, filters and value repair.

Repair rules are data: a :class:`RepairRules` maps a column to exact
replacements and an optional default for NULL.  All rules compile into one
projection, so cleaning a table is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename one or more columns, keeping their positions."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns by name."""
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append columns, or replace existing ones in place."""
    return df.withColumns(dict(exprs))


def replace_column_last(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Replace a column with ``expr`` and move it to the end."""
    return df.select(*[c for c in df.columns if c != col], expr.alias(col))


def project_joined(joined: DataFrame, star_alias: str, extra: Iterable[Column | str]) -> DataFrame:
    """All columns of one aliased join side plus chosen columns of the other."""
    return joined.select(f"{star_alias}.*", *extra)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a literal exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def correct_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive bad values; everything else, NULL included, passes."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for bad, good in mapping.items():
        out = F.when(c == F.lit(bad), F.lit(good)) if out is None else out.when(c == F.lit(bad), F.lit(good))
    return c if out is None else out.otherwise(c)


def repair_ids(col: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Correct known bad ids, give NULL ids a default, keep the rest."""
    c = F.col(col) if isinstance(col, str) else col
    out = correct_values(c, mapping)
    if default is None:
        return out
    return F.when(c.isNull(), F.lit(default)).otherwise(out)


def fill_text(df: DataFrame, cols: Iterable[str], value: str) -> DataFrame:
    """Fill missing text in chosen columns."""
    return df.fillna(value, subset=list(cols))


def fill_numeric(df: DataFrame, cols: Iterable[str], value=0) -> DataFrame:
    """Fill missing numbers (NULL and NaN) in chosen numeric columns."""
    return df.fillna(value, subset=list(cols))


@dataclass(frozen=True)
class ColumnRule:
    """Exact replacements for one column, and a default for NULL."""

    replace: Mapping[str, str] = field(default_factory=dict)
    null_default: str | None = None

    def apply(self, col: Column | str) -> Column:
        return repair_ids(col, self.replace, self.null_default)

    def changes(self, col: Column | str) -> Column:
        """True on values this rule changes."""
        c = F.col(col) if isinstance(col, str) else col
        hit = F.lit(False)
        for bad in self.replace:
            hit = hit | (c == F.lit(bad))
        if self.null_default is not None:
            hit = hit | c.isNull()
        return F.coalesce(hit, F.lit(False))


@dataclass(frozen=True)
class RepairRules:
    """Column name -> rule.  Rules change values only; rows are never removed."""

    columns: Mapping[str, ColumnRule]

    @classmethod
    def from_dict(cls, rules: Mapping[str, Mapping]) -> "RepairRules":
        """Build from plain data, e.g. parsed from JSON or a config file:
        ``{"Country": {"replace": {"Japane": "Japan"}}, ...}``."""
        return cls({name: ColumnRule(dict(r.get("replace", {})), r.get("null_default")) for name, r in rules.items()})

    def apply(self, df: DataFrame, move_last: bool = True) -> DataFrame:
        """Repair every ruled column; with ``move_last`` they go to the end, in rule order."""
        if move_last:
            kept = [F.col(c) for c in df.columns if c not in self.columns]
            fixed = [rule.apply(name).alias(name) for name, rule in self.columns.items()]
            return df.select(*kept, *fixed)
        return df.withColumns({name: rule.apply(name) for name, rule in self.columns.items()})
