"""Corpus jobs over a folder of tables: one function per report, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.chat_format import format_conversations, loss_texts, read_turns, text_part
from lakesync.llm.decontaminate import benchmark_overlap
from lakesync.llm.exact_index import exact_duplicates
from lakesync.llm.lexical_search import search_documents
from lakesync.llm.line_templates import drop_recurring_lines
from lakesync.llm.near_duplicates import near_duplicate_classes
from lakesync.llm.personal_data import personal_data_report
from lakesync.llm.piece_encoding import encode_documents, model_path
from lakesync.llm.repeated_passages import remove_repeated_passages
from lakesync.llm.shard_tree import even_tree, place_documents, with_own_region
from lakesync.llm.token_alignment import alignment_report, default_files
from lakesync.llm.toxicity import score_severity, train_severity
from lakesync.llm.url_rules import judge_urls
from lakesync.session import read_table

# Which parts of the crawl may be used: verdict, host (with its subdomains), path prefix.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text freed of lines that recur across documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped="n_dropped")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy that stays and the number of copies."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and describe what reads back from the formatted text."""
    formatted = format_conversations(turns, text_part(F.col("text")))
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "")
    return formatted.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
        "attachments",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, cut with merge-dropout."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_path())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets found in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def severity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, read_table(spark, tables_dir, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", "p_toxic", (F.col("p_toxic") >= model.cutoff).alias("toxic"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def shard_places(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where every document is stored, and where it would be with one more shard."""
    tree = even_tree(shards)
    placed = place_documents(read_table(spark, tables_dir, "documents"), tree, with_own_region(tree))
    return placed.withColumn("law", F.lit("key"))  # the id and the shards alone decide


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment_report(read_table(spark, tables_dir, "documents"), default_files())
