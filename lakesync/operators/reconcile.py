"""Compare a copied table with its source, column by column, without a key.

Rows are matched by what the copy should hold for them: the source row with its decimals cast as the
copy casts them. Equal rows of either side are counted together, so duplicates match one to one and
a row repeated many times reaches the shuffle once per map task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators.schema import decimals_to_float
from lakesync.sinks.tables import quote


@F.pandas_udf(T.BooleanType())
def _equal_exactly(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether a decimal and a binary float are the same number, compared without rounding."""
    for decimals, floats in pairs:
        yield pd.Series([None if d is None else d == f for d, f in zip(decimals, floats.astype(object))], dtype=object)


def _keeps_value(column: Column, dtype: T.DecimalType, float_type: str) -> Column:
    """Whether a decimal survives the cast. Up to 15 digits and 8 decimals, comparing doubles is exact."""
    copied = column.cast(float_type).cast("double")
    if float_type == "float" and dtype.precision <= 15 and dtype.scale <= 8:
        return column.cast("double") == copied
    return _equal_exactly(column, copied)


def _grouped_by_value(df: DataFrame) -> DataFrame:
    """Maps as sorted entries, so that rows can be grouped by all their values."""
    return df.select(*[F.sort_array(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in df.schema.fields])


def compare_copy(source: DataFrame, copy: DataFrame, float_type: str = "float") -> DataFrame:
    """``column_name, n_rows, n_null, n_changed`` for every column of ``source``.

    ``n_rows`` counts the source's rows, ``n_null`` its nulls, and ``n_changed`` the values that the
    copy holds differently or not at all. A source row without a counterpart in the copy counts as
    changed in every column that has a value. Columns are matched by name, ignoring case; one that
    the copy lacks reads as null. Tables without rows give zeros.
    """
    fields = source.schema.fields
    # Columns by position, so that no name can clash with those added here.
    values, changes = [f"v{i}" for i in range(len(fields))], [f"c{i}" for i in range(len(fields))]
    plain = source.toDF(*values)
    changed = [
        (F.col(v).isNotNull() & ~_keeps_value(F.col(v), f.dataType, float_type)).cast("int") if isinstance(f.dataType, T.DecimalType) else F.lit(0)
        for v, f in zip(values, fields)
    ]
    ours = decimals_to_float(plain.select("*", *[c.alias(name) for c, name in zip(changed, changes)], F.lit(1).alias("ours")), float_type)
    held = {name.lower(): F.col(quote(name)) for name in copy.columns}
    copied = [held.get(f.name.lower(), F.lit(None)).cast(ours.schema[v].dataType).alias(v) for v, f in zip(values, fields)]
    theirs = copy.select(*copied, *[F.lit(0).alias(c) for c in changes], F.lit(0).alias("ours"))
    rows = _grouped_by_value(ours).unionAll(_grouped_by_value(theirs))
    classes = rows.groupBy(*values).agg(F.sum("ours").alias("n"), F.sum(1 - F.col("ours")).alias("copied"), *[F.sum(c).alias(c) for c in changes])
    missing = F.greatest(F.col("n") - F.col("copied"), F.lit(0))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    nulls = [total(F.when(F.col(v).isNull(), F.col("n"))).alias(f"null{v}") for v in values]
    altered = [total(F.when(F.col(v).isNotNull(), F.least("n", F.col(c) + missing))).alias(c) for v, c in zip(values, changes)]
    report = [
        F.struct(F.lit(f.name).alias("column_name"), F.col("n_rows"), F.col(f"null{v}").alias("n_null"), F.col(c).alias("n_changed"))
        for f, v, c in zip(fields, values, changes)
    ]
    return classes.agg(total(F.col("n")).alias("n_rows"), *nulls, *altered).select(F.inline(F.array(*report)))


def column_fill(table: DataFrame, schema: T.StructType) -> DataFrame:
    """``column_name, is_required, n_filled, n_rows`` for every column of a table; ``schema`` says which are required."""
    filled = table.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[F.count(F.col(quote(f.name))) for f in schema.fields]).alias("filled"))
    report = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(not f.nullable).alias("is_required"), F.col("filled")[i].alias("n_filled"), F.col("n_rows"))
        for i, f in enumerate(schema.fields)
    ]
    return filled.select(F.inline(F.array(*report)))
