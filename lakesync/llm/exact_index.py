"""Exact duplicates through an extendible-hash index kept as files in the shared folder.

Texts are hashed to 64 bits. One aggregation by hash and text finds the copies; it compares the texts
whose hashes collide, so only identical texts share an index entry. Documents then look up their entry
by hash and digest.

A directory over the leading bits of the hash maps each key range to one bucket; a bucket with too many
keys is split by one more bit until every bucket fits. Buckets only order the files of the index.

Null texts count as empty. A row with a null id takes part like any other, but stays only where
no row of the same text has an id. Repeated rows get one result row each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.session import fresh_dir

BUCKET_KEYS = 1_000_000  # keys per bucket before it is split
MAX_DEPTH = 16  # leading bits the directory may use: at most 65,536 entries


@dataclass(frozen=True)
class Bucket:
    """A key range: all keys whose first ``depth`` bits are ``prefix``."""

    depth: int
    prefix: int


def _leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(counts: dict[int, int], bucket_keys: int, max_depth: int = MAX_DEPTH) -> list[Bucket]:
    """Buckets for keys counted by their first ``max_depth`` bits, none overfull unless at full depth."""
    done, open_buckets = [], [(Bucket(0, 0), counts)]
    while open_buckets:
        bucket, held = open_buckets.pop()
        if sum(held.values()) <= bucket_keys or bucket.depth == max_depth:
            done.append(bucket)
            continue
        bit = max_depth - bucket.depth - 1
        for side in (0, 1):
            part = {k: n for k, n in held.items() if (k >> bit) & 1 == side}
            open_buckets.append((Bucket(bucket.depth + 1, bucket.prefix * 2 + side), part))
    return sorted(done, key=lambda b: b.prefix << (max_depth - b.depth))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index below the shared folder and return it: one row per different text.

    Columns: ``bucket``, ``key``, ``text_sha256``, ``keep_id`` (largest id) and ``group_size``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    counts = {r["bits"]: r["count"] for r in keyed.groupBy(_leading_bits(F.col("key"), MAX_DEPTH).alias("bits")).count().collect()}
    buckets = split_buckets(counts, bucket_keys)
    # Bucket numbers rise with the key, so the directory is a sorted list of first prefixes.
    first = F.array(*[F.lit(b.prefix << (MAX_DEPTH - b.depth)) for b in buckets])
    bits = _leading_bits(F.col("key"), MAX_DEPTH)
    bucket = F.size(F.filter(first, lambda start: start <= bits)) if len(buckets) > 1 else F.lit(1)
    entries = (
        keyed.groupBy("key", "text")  # compares the bytes of texts with equal keys; copies meet before the shuffle
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(bucket.alias("bucket"), "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    path = fresh_dir(spark, "exact-index")
    entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path)
    return spark.read.parquet(path)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For each document: the document of the same text that stays, and how many share the text."""
    index = build_index(docs, id_col, text_col, bucket_keys).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce(F.col(text_col), F.lit(""))
    looked_up = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return looked_up.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
