"""Checks on a copied ledger table: float cast damage, key collisions, blank codes, totals.

The copy turns every top-level decimal into a 32-bit float, as the warehouse jobs have always
done. For values with few decimal places Spark's cast (decimal -> double -> float) gives the
nearest float: a value can only be mis-rounded twice when it lies within 2^-53 of a float
midpoint without being on it, which a decimal with a small scale cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"


def float_precision_loss(ledger: DataFrame, columns: list[str], key: str = "entry_id") -> DataFrame:
    """``key, column_name, original, as_float, abs_error`` where the float cast changes a value."""
    parts = []
    for c in columns:
        x = F.col(c)
        as_float = x.cast("float").cast("double")
        parts.append(
            ledger.where(x.isNotNull() & (as_float != x.cast("double"))).select(
                key,
                F.lit(c).alias("column_name"),
                x.cast("string").alias("original"),
                as_float.alias("as_float"),
                F.abs(as_float - x.cast("double")).alias("abs_error"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def float_key_collisions(ledger: DataFrame, column: str = "ref_number") -> DataFrame:
    """Float values reached by two or more distinct decimals of ``column``."""
    per_value = (
        ledger.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("ref"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("as_float", F.col("ref").cast("float").cast("double"))
    )
    return (
        per_value.groupBy("as_float")
        .agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum("n").alias("n_rows"),
            F.min("ref").alias("min_ref"),
            F.max("ref").alias("max_ref"),
        )
        .where(F.col("n_distinct") >= 2)
    )


def blank_text_audit(ledger: DataFrame, column: str = "account_code") -> DataFrame:
    """Classes of a text column: empty, blank, padded, clean or null, with row and value counts."""
    c = F.col(column)
    cls = (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.rlike(f"^{WHITE_SPACE}+$"), "blank")
        .when(c.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$"), "padded")
        .otherwise("clean")
    )
    return (
        ledger.select(cls.alias("issue_class"), c.alias("code"))
        .groupBy("issue_class")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("code").alias("n_distinct_codes"))
    )


def ledger_account_monthly(ledger: DataFrame) -> DataFrame:
    """Monthly totals per account code as stored (no trimming), exact in decimals."""
    return ledger.groupBy("account_code", F.trunc("booked_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("amount").isNull().cast("long")).alias("n_null_amount"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )
