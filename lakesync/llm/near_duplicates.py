"""Near-duplicate documents: DartMinHash signatures of word shingles, joined by bands.

A document is a weighted set of five-word shingles, each weighing as often as it occurs. For every
unit of weight, hashed darts fall along a rank axis; each dart belongs to one coordinate, and a
coordinate keeps its earliest dart. Two documents agree in a coordinate as often as their weighted
Jaccard similarity says. Few darts are needed: a threshold that falls with a document's weight
lets through about as many for a long text as for a short one.

Documents that agree in a whole band of coordinates meet; each is compared with the most typical of
them, the one that meets most others in all its bands. So the copies of a text, however many, are compared
with few documents and not with each other. Links of similarity 0.8 or more are kept, decided on the
shingles themselves where the signatures leave doubt, and joined into classes. Where documents that
met are still in several classes, as when many share a template, those that share one of their
rarest shingles are compared too: two sets can only be similar enough if they do. Each first meets the
most typical document with that shingle, which settles most copies of one text without pairing them.

A text of fewer than five words is one shingle; texts without words, null ones included, are
copies of each other. A row without an id is a class of its own. Ties break towards the
smaller id; repeated rows get one result row each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.llm.words import Words, mix, slices, words_of
from lakesync.session import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5  # a pair of similarity 0.8 shares no band once in 20,000 times
COORDINATES = BANDS * BAND_ROWS
DOUBT = 0.15  # four standard errors of the signatures' estimate

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each unit of weight: a shingle and how often it came before."""
    first, n = found.first(), len(found.hashes)
    sizes = np.minimum(found.per_text, SHINGLE_WORDS)
    count = found.per_text - sizes + (sizes > 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    shingles = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE_WORDS):
        word = found.hashes[np.minimum(start + i, max(n - 1, 0))] if n else shingles
        shingles = np.where(i < sizes[text], mix(shingles * _STEP + word), shingles)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    begins = np.flatnonzero(new)
    repeat = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
    return text, mix(shingles + repeat.astype(np.uint64) * _STEP)


def dart_signatures(text: np.ndarray, units: np.ndarray, n_texts: int, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate for every text; infinite for texts without shingles."""
    best = np.full((n_texts, k), np.inf)
    weight = np.bincount(text, minlength=n_texts)
    reach = k * (math.log(k) + 5) / np.maximum(weight, 1)
    open_text = weight > 0
    while open_text.any():
        live = open_text[text]
        owner, unit = text[live], units[live]
        rank, dart = np.zeros(len(owner)), np.zeros(1, np.uint64)
        while len(owner):
            dart += _STEP
            draw = mix(unit + dart)
            rank = rank - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank <= reach[owner]
            owner, unit, rank, draw = owner[near], unit[near], rank[near], draw[near]
            coordinate = (mix(draw) % np.uint64(k)).astype(np.int64)
            np.minimum.at(best.reshape(-1), owner * k + coordinate, rank)
        open_text &= np.isinf(best).any(1)
        reach[open_text] *= 2
    return best


def _sketch(batches):
    for part in slices(batches, "text"):
        found = words_of(part.column("text"))
        text, units = weighted_shingles(found)
        best = dart_signatures(text, units, part.num_rows)
        values = mix(best.view(np.uint64))
        keys = np.zeros((part.num_rows, BANDS), np.uint64)
        for i in range(BAND_ROWS):
            keys = mix(keys * _STEP + values.reshape(-1, BANDS, BAND_ROWS)[:, :, i])
        keys += np.arange(BANDS, dtype=np.uint64)[None, :] * _STEP
        sums = np.zeros((2, part.num_rows), np.uint64)  # equal for equal weighted sets only, but for chance
        np.add.at(sums[0], text, units)
        np.add.at(sums[1], text, mix(units))
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * m.shape[1], pa.int32()), pa.array(m.reshape(-1))) for m in (keys.view(np.int64), (values & np.uint64(0x7FFF)).astype(np.int16))]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), *lists], ["id", "sum1", "sum2", "bands", "signature"])


def _unit_lists(batches):
    for part in slices(batches, "text"):
        text, units = weighted_shingles(words_of(part.column("text")))
        ends = np.searchsorted(text, np.arange(part.num_rows + 1))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(units.view(np.int64)))], ["id", "units"])


def stored(found: DataFrame) -> DataFrame:
    """The same rows, written and read again; a checkpoint would pass on what the planner knows, more in each round."""
    path = fresh_dir(found.sparkSession, "near-duplicates")
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def renamed(links: DataFrame, names: DataFrame) -> DataFrame:
    """The different links that are left when each end takes its name in ``names`` (id, name), if it has one."""
    ends = links.join(names.toDF("a", "name_a"), "a", "left").join(names.toDF("b", "name_b"), "b", "left")
    ends = ends.select(F.coalesce("name_a", "a").alias("x"), F.coalesce("name_b", "b").alias("y")).where("x != y")
    return ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected(links: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """(id, class_id) for every id in ``links`` (columns a, b): the smallest id it is connected to.

    ``classes`` are found before and joined by the links; their ids are in the result too.

    In each round every id is replaced by the neighbour that a hash ranks first, itself included, and links
    between equal ids go. So large groups shrink to few links at once, whatever the order of their ids. Each
    ranking holds for two rounds: the first moves the middle of a star to the best of its ends, and the
    second moves all others there.
    """
    links, turn = stored(links.select("a", "b") if classes is None else renamed(links, classes)), 0
    if classes is not None and links.isEmpty():
        return classes
    named = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("name"))
    if classes is not None:
        named = classes.toDF("id", "name").union(named.join(classes, "id", "left_anti"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = [F.struct(F.xxhash64(c, F.lit(turn // 2)).alias("turn"), F.col(c).alias("id")) for c in ("a", "b")]
        near = both.groupBy("a").agg(F.min(rank[1]).alias("near"))
        chosen = stored(near.select(F.col("a").alias("id"), F.least("near", rank[0])["id"].alias("next")))
        links = stored(renamed(links, chosen))
        named = stored(named.join(chosen.toDF("name", "next"), "name", "left").select("id", F.coalesce("next", "name").alias("name")))
        turn += 1
    return stored(named.join(named.groupBy("name").agg(F.min("id").alias("class_id")), "name").select("id", "class_id"))


def shared_bands(single: DataFrame) -> DataFrame:
    """(id, key, n): the bands of each document that others have too, and how many documents have them."""
    members = single.select("id", F.explode("bands").alias("key"))
    return members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key").select("id", "key", "n")


def meetings(shared: DataFrame) -> DataFrame:
    """(id, others): each document with the most typical one of every band; in bands of up to three, all meet."""
    placed = shared.join(shared.groupBy("id").agg(F.sum("n").alias("met")), "id")
    rank = F.struct("met", "id")
    leaders = placed.groupBy("key").agg(F.max(rank).id.alias("first"), F.min(rank).id.alias("last"))
    others = F.when(F.col("n") > 3, F.array("first")).otherwise(F.array("first", "last"))
    met = shared.join(leaders, "key").select("id", F.explode(others).alias("other")).where("id != other")
    return met.groupBy("id").agg(F.collect_set("other").alias("others"))


def _other(values: DataFrame, *columns: str) -> DataFrame:
    """The same rows with ``columns`` renamed for the second document of a pair."""
    return values.withColumnsRenamed({c: f"other_{c}" for c in columns})


def rare_shared_units(units: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """(id, class_id, size, common, unit): the rarest units of each set that sets of other classes hold too.

    Any two sets of different classes that reach ``similarity`` share one of these units. They have a least
    number of units in common, which grows with both sizes; a set's partner is at least as large as the
    smallest sets that hold that many of its units. Sets with too few shared units have no partner and go.
    So do the strongly altered copies of a text, however many copies it has.
    """
    held = stored(units.join(classes, "id").select("id", "class_id", F.size("units").alias("size"), F.explode("units").alias("unit")))
    across = held.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    found = held.join(across.where("low < high").drop("low", "high"), "unit").groupBy("id", "class_id", "size").agg(F.collect_list(F.struct("n", "unit", "least")).alias("shared"))
    few = F.ceil(F.col("size") * similarity - 1e-9).cast("int")
    partner = F.element_at(F.array_sort(F.transform("shared", lambda u: u["least"])), few)
    needed = F.greatest(few, F.ceil((F.col("size") + partner) * (similarity / (1 + similarity)) - 1e-9).cast("int"))
    # Units that no other class has are the rarest and use up their share of the places.
    able = found.where(F.size("shared") >= few).withColumn("places", F.size("shared") - needed + 1).where("places > 0")
    rarest = F.slice(F.array_sort(F.transform("shared", lambda u: F.struct(u["n"], u["unit"]))), F.lit(1), F.col("places"))
    return able.select("id", "class_id", "size", (F.size("shared") / F.col("size")).alias("common"), F.explode(rarest).alias("found")).select("id", "class_id", "size", "common", "found.unit")


def pairs_with_typical(rare: DataFrame) -> DataFrame:
    """(id, other): each set with the most typical one that holds the same rare unit, if of another class.

    Copies of one text that were altered in different places are most similar to the least altered one.
    """
    typical = rare.groupBy("unit").agg(F.max(F.struct("common", "id", "class_id")).alias("typical"))
    met = rare.join(typical, "unit").where(F.col("class_id") != F.col("typical.class_id"))
    return met.select("id", F.col("typical.id").alias("other")).distinct()


def pairs_across_classes(rare: DataFrame, similarity: float) -> DataFrame:
    """(id, other): all sets of different classes that share a rare unit and are close enough in size.

    One changed word changes several units; of units that the same sets hold, one is enough.
    """
    holders = rare.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    rare = rare.drop("common").join(holders.groupBy("n", "ids").agg(F.min("unit").alias("unit")), "unit", "left_semi")
    sides = rare.select("unit", "class_id").distinct()
    crossing = sides.join(_other(sides, "class_id"), "unit").where("class_id < other_class_id")
    pairs = crossing.join(rare, ["unit", "class_id"]).join(_other(rare, "id", "size", "class_id"), ["unit", "other_class_id"])
    near_size = F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity - 1e-9
    return pairs.where(near_size).select("id", F.col("other_id").alias("other")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """For each document its class (smallest id of the class) and whether it is the one to keep."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(_sketch, f"id {id_type}, sum1 long, sum2 long, bands array<long>, signature array<short>"))

    # Equal weighted sets are one text from here on, named by its smallest id.
    equal = sketches.where("id IS NOT NULL").groupBy("sum1", "sum2").agg(F.min("id").alias("first_id"))
    single = stored(sketches.join(equal.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]).select("id", "bands", "signature"))
    shared = stored(shared_bands(single))
    meets = single.join(meetings(shared), "id").select("id", "signature", F.explode("others").alias("other"))

    def side(name: str, values: DataFrame, column: str) -> DataFrame:
        return values.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def units_of(ids: DataFrame) -> DataFrame:
        return texts.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_unit_lists, f"id {id_type}, units array<long>")

    def links(meets: DataFrame) -> DataFrame:
        agree = F.aggregate(F.zip_with("signature", "signature_other", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / COORDINATES
        close = meets.join(side("other", single, "signature"), "other").withColumn("guess", agree).where(F.col("guess") >= similarity - DOUBT)
        guessed = stored(close.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "guess").distinct())
        unsure = guessed.where(F.col("guess") < similarity + DOUBT)
        units = units_of(unsure.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        common = F.size(F.array_intersect("units_a", "units_b"))
        exact = common / (F.size("units_a") + F.size("units_b") - common)
        sure = unsure.join(side("a", units, "units"), "a").join(side("b", units, "units"), "b").where(exact >= similarity).select("a", "b")
        return guessed.where(F.col("guess") >= similarity + DOUBT).select("a", "b").union(sure)

    classes = connected(links(meets))
    # Up to three members of a band have all been compared; so have, in effect, those of one class.
    placed = shared.where("n > 3").join(classes, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"), "key")
    mixed = placed.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    crowded = stored(placed.join(mixed, "key", "left_semi").select("id", "class_id").distinct())
    if not crowded.isEmpty():
        rare = stored(rare_shared_units(units_of(crowded), crowded, similarity))
        signatures = single.select("id", "signature")
        classes = connected(links(pairs_with_typical(rare).join(signatures, "id")), classes)
        rare = stored(rare.drop("class_id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id")))
        classes = connected(links(pairs_across_classes(rare, similarity).join(signatures, "id")), classes)

    named = sketches.select("id", "sum1", "sum2").join(equal, ["sum1", "sum2"], "left")
    found = named.join(classes.select(F.col("id").alias("first_id"), "class_id"), "first_id", "left")
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("class_id", "first_id"))
    return found.select(F.col("id").alias("doc_id"), class_id.alias("class_id"), F.col("id").eqNullSafe(class_id).alias("kept"))
