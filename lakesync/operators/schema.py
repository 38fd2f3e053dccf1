"""DataFrame schema transforms applied before a copy: type coercion and column dropping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type classes dropped by the strict copy variant.
UNSUPPORTED_CLASSES = (T.BinaryType, T.ArrayType, T.MapType)


def decimals_to_float(df: DataFrame, target: str = "float") -> DataFrame:
    """Cast every top-level decimal column to ``target`` (32-bit float by default).

    Names and positions are kept and nested decimals (inside arrays, maps, structs) are left
    alone. One ``select``, so the plan has a single projection whatever the column count.
    """
    cols = [
        F.col(f"`{f.name}`").cast(target).alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def drop_unsupported(df: DataFrame, classes: tuple = UNSUPPORTED_CLASSES) -> DataFrame:
    """Drop top-level columns whose type is one of ``classes`` (binary, array, map by default)."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, classes)])
