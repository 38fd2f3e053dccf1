"""Deal documents over storage shards with a hierarchical weighted hash tree.

Shards lie in racks, racks in regions. A document descends from level to level: each child of the node
reached so far draws a number from a hash of the document's id and the child's name, divided by the
child's weight, and the lowest draw wins. A child so gets its share of documents by weight, and when
weights change, a document moves only if a changed node now wins or loses its draw: all other
subtrees keep what they have. A node's weight is the sum of its shards' weights.

A shard that joins as a region of its own takes documents only into itself. One that joins an existing
rack also lets its neighbours in that region gain some, since the whole region weighs more.

Rows without an id go where the hash of null leads, and repeated rows go to the same shard.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import fresh_dir

BLOCK_BITS = 16  # rows numbered in one piece: 2 to this power at most


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, per_region: int = 12) -> list[Shard]:
    """Equal shards in full racks and regions."""
    return [Shard(n, f"region-{n // per_region}", f"rack-{n // per_rack}") for n in range(shards)]


def with_own_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which takes documents only into itself."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that holds ``key``."""
    if any(s.weight <= 0 for s in tree) or len({s.number for s in tree}) < len(tree) or not tree:
        raise ValueError("a tree needs shards with different numbers and positive weights")
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for s in tree:
        node = ""
        for name in (s.region, s.rack, str(s.number)):
            children[node][f"{node}/{name}"] += s.weight
            node = f"{node}/{name}"
    listed = [(F.lit(node), F.array(*[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in found.items()])) for node, found in children.items()]
    below = F.create_map(*[x for pair in listed for x in pair])

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.ln(share) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):  # region, rack, shard
        node = F.array_min(F.transform(F.element_at(below, node), draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size, checksum, shard and slot of every document; ``grown`` adds its shard in another tree.

    The slots of a shard count from 0 without gaps. Rows are numbered in blocks of bounded size, after a
    running sum over the blocks' counts, so no task sees all rows of a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
        (shard_of(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    path = fresh_dir(docs.sparkSession, "shard-places")
    rows.write.parquet(path)  # the row numbers must not change when a task is repeated
    placed = docs.sparkSession.read.parquet(path).withColumn("block", F.shiftright("row", BLOCK_BITS))
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["shard", "block"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, tree: list[Shard], path: str, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Write the documents as Parquet with one folder a shard, ``<path>/<shard_col>=<number>``."""
    docs.withColumn(shard_col, shard_of(F.col(id_col), tree)).write.partitionBy(shard_col).parquet(path)
