"""Helpers that keep an operator's own columns apart from whatever columns its input has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame, dropping: tuple[str, ...] = ()) -> Column:
    """All columns of ``df`` as one struct, except those named in ``dropping``."""
    return F.struct(*[column(c) for c in df.columns if c not in dropping])


def text_or_empty(name: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(column(name).cast("string"), F.lit(""))
