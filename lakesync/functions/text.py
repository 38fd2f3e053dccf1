"""Name cleaning: accents, warehouse-safe column and table names.

Spark has no Unicode normalisation function, so accent stripping is an Arrow-batched pandas UDF
over Python's ``unicodedata`` (exact NFKD and canonical combining classes). Everything after it
is built-in regular-expression work on the JVM.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below are shipped to the Python workers by value, so executors need only pandas,
# not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Longest name the warehouse accepts for a column or table.
MAX_NAME_LENGTH = 128


def strip_accents_text(value: str) -> str:
    """NFKD-decompose, then drop every character whose canonical combining class is not 0."""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Column version of :func:`strip_accents_text`; null stays null.

    Values repeat a lot (summaries are refetched), so each distinct value of a batch is
    decomposed once.
    """
    mapping: dict[str, str] = {}
    out = []
    for v in values:
        if not isinstance(v, str):
            out.append(None)
            continue
        if v not in mapping:
            mapping[v] = strip_accents_text(v)
        out.append(mapping[v])
    return pd.Series(out, dtype=object)


def clean_name(name: Column) -> Column:
    """Warehouse-safe name: accents removed, ``[^A-Za-z0-9_]`` -> ``_``, no leading digit, <=128.

    Each character outside the set becomes exactly one ``_`` (runs are kept, case is kept); a
    ``_`` is put in front when the first character is not an ASCII letter or ``_``; the result is
    cut to 128 characters. The empty name gives ``_`` and null stays null.
    """
    ascii_only = F.regexp_replace(strip_accents(name), "[^A-Za-z0-9_]", "_")
    prefixed = F.when(ascii_only.rlike("^[A-Za-z_]"), ascii_only).otherwise(F.concat(F.lit("_"), ascii_only))
    cut = F.substring(prefixed, 1, MAX_NAME_LENGTH)
    return F.when(name.isNull(), F.lit(None).cast("string")).when(F.length(name) == 0, F.lit("_")).otherwise(cut)
