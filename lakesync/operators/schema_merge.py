"""Merging the inferred schemas of successive batches of JSON records.

Each batch of issues is typed on its own, so a table and a new batch can disagree: a field
only the batch has, a number typed ``bigint`` in one and ``double`` in the other, a field that
is text in one batch and a number in the other. The merged schema keeps every field (the
table's order first), widens numbers and turns every other conflict into text, objects and
arrays into their JSON text, as typing both batches together would. :func:`conform` then rebuilds
a column, at any depth, into the merged type so the two sides can be unioned by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.timestamps import instant_to_utc_ntz, utc_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def merge_types(old: T.DataType, new: T.DataType) -> T.DataType:
    if old == new:
        return old
    if isinstance(old, T.NullType):
        return new
    if isinstance(new, T.NullType):
        return old
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return merge_structs(old, new)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merge_types(old.elementType, new.elementType), True)
    if isinstance(old, _INTEGRAL) and isinstance(new, _INTEGRAL):
        return T.LongType()
    if isinstance(old, _NUMERIC) and isinstance(new, _NUMERIC):
        return T.DoubleType()
    return T.StringType()


def merge_structs(old: T.StructType, new: T.StructType) -> T.StructType:
    """Fields of ``old`` in order (merged), then the fields only ``new`` has. Names match exactly."""
    new_by_name = {f.name: f for f in new.fields}
    fields = []
    for f in old.fields:
        g = new_by_name.get(f.name)
        dtype = merge_types(f.dataType, g.dataType) if g else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    old_names = {f.name for f in old.fields}
    fields.extend(T.StructField(g.name, g.dataType, True) for g in new.fields if g.name not in old_names)
    return T.StructType(fields)


def conform(col: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Rebuild ``col`` of type ``src`` as type ``dst`` (a merge of ``src`` with something)."""
    if src == dst:
        return col
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        have = {f.name: f for f in src.fields}
        parts = [
            (conform(col.getField(f.name), have[f.name].dataType, f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in dst.fields
        ]
        return F.when(col.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*parts))
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return F.transform(col, lambda e: conform(e, src.elementType, dst.elementType))
    if isinstance(dst, T.StringType) and isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    if isinstance(dst, T.StringType) and isinstance(src, T.TimestampType):
        # Back to the text the records carried: UTC, six fractional digits, any session zone.
        return utc_text(instant_to_utc_ntz(col))
    if isinstance(dst, T.StringType) and isinstance(src, T.TimestampNTZType):
        return utc_text(col)
    return col.cast(dst)


def conform_frame(df, schema: T.StructType):
    """Select ``df`` as ``schema``: columns in schema order, missing ones null, types rebuilt."""
    have = {f.name: f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(conform(F.col(f"`{f.name}`"), have[f.name].dataType, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
