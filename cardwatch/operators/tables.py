"""Column and row-set helpers used while preparing training data.

These are the small reshaping steps of the feature scripts - projecting
with or without tolerance for absent columns, splitting off the label,
placing a column, renaming by position, appending rows - expressed as
DataFrame operations so they stay lazy and distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in list order; absent names are ignored."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])


def select_strict(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The listed columns in list order; an absent name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*names)


def split_label(df: DataFrame, label: str, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(features, labels) by label name; both carry ``key`` when given so they can be rejoined."""
    keep = [key] if key else []
    return df.drop(label), df.select(*keep, label)


def split_label_first(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, labels) of a positional matrix whose first column is the label."""
    return df.select(*df.columns[1:]), df.select(df.columns[0])


def insert_column_at(df: DataFrame, position: int, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name`` at 0-based ``position``."""
    cols = [F.col(c) for c in df.columns]
    return df.select(*cols[:position], value.alias(name), *cols[position:])


def rename_like(df: DataFrame, template: DataFrame) -> DataFrame:
    """``df`` with the column names of ``template``, matched by position."""
    if len(df.columns) != len(template.columns):
        raise ValueError("column counts differ")
    return df.toDF(*template.columns)


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both, columns aligned by name, absent columns null, duplicates kept."""
    return a.unionByName(b, allowMissingColumns=True)


def union_new_rows(new: DataFrame, old: DataFrame, origin: str = "origin") -> DataFrame:
    """New rows ahead of existing ones, aligned by position; ``origin`` (0 new,
    1 existing) records the order, since a union has none of its own."""
    return (rename_like(new, old).withColumn(origin, F.lit(0))
            .unionByName(old.withColumn(origin, F.lit(1))))


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a per-partition top-n merged once)."""
    return df.orderBy(*order).limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))
