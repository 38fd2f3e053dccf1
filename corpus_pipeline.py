"""Turn raw documents into encoded training text: clean, de-duplicate, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. Stages
are written as Parquet and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.decontaminate import remove_benchmark_text
from lakesync.llm.line_templates import drop_recurring_lines
from lakesync.llm.near_duplicates import near_duplicate_classes
from lakesync.llm.piece_encoding import encode_documents, model_path
from lakesync.llm.toxicity import score_severity, train_severity
from lakesync.session import fresh_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of toxicity is below the model's cutoff."""
    model = train_severity(docs, read_table(spark, tables_dir, "labels"))
    scored = score_severity(docs, model, severity="_severity", chance="_p_toxic")
    return scored.where(F.col("_p_toxic") < model.cutoff).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without recurring lines; those of which nothing is left go."""
    cleaned = drop_recurring_lines(docs, dropped="_dropped")
    left = (F.col("_dropped") == 0) | (F.trim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.when(F.col("_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    gone = near_duplicate_classes(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly such passages go."""
    cleaned = remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_documents(docs, model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
