"""Looking back along long histories without gathering one key's rows in one task.

A key that most rows belong to, such as an automation ticket that every sync run fetches, would fill a
window over all its rows. Its rows are therefore read within one day at a time, and what a
day passes on to the next is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, at: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: a struct with ``value`` of the key's row before, null for its first row.

    ``at`` is the timestamp that cuts the history into days and ``order``, which starts with it, the
    order of a key's rows. Neither the key nor ``at`` may be null.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    within = Window.partitionBy(key, "_day").orderBy(*order)
    ends = dated.groupBy(key, "_day").agg(F.max_by(F.struct(F.col(value)), F.struct(*order)).alias("_end"))
    carried = ends.select(key, "_day", F.lag("_end").over(Window.partitionBy(key).orderBy("_day")).alias("_carried"))
    before = dated.withColumn("_before", F.lag(F.struct(F.col(value))).over(within))
    return before.join(carried, [key, "_day"]).withColumn(name, F.coalesce("_before", "_carried")).drop("_day", "_before", "_carried")


def with_running(rows: DataFrame, key: str, at: str, order: list[str], value: str, number: str, highest: str) -> DataFrame:
    """Add ``number``, counting a key's rows from 1, and ``highest``, the largest ``value`` up to each row."""
    dated = rows.withColumn("_day", F.to_date(at))
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias("_top"))
    carried = days.select(key, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"), F.max("_top").over(earlier).alias("_highest"))
    counted = dated.withColumns({number: F.count(F.lit(1)).over(within), highest: F.max(value).over(within)}).join(carried, [key, "_day"])
    both = {number: F.col(number) + F.col("_rows"), highest: F.greatest(highest, "_highest")}
    return counted.withColumns(both).drop("_day", "_rows", "_highest")
