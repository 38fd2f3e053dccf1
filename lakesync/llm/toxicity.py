"""Toxicity as a severity grade: cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; ordered thresholds turn the sum of a text's weights
into the chance of reaching each grade, and their sum is the expected severity. Weights are
fitted with an L1 penalty, so words without influence weigh exactly nothing.

Null and empty texts have no words and get the score of the thresholds alone. Rows without a label
or id are not learnt from; a table without toxic or without clean labels gives a model that
scores every text 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.llm.words import found_in, slices, words_of
from lakesync.session import fresh_dir

MAX_TRAINING_ROWS = 20_000  # labelled documents learnt from, chosen by a hash of their ids

SCREEN = 4.0  # standard errors by which a word's share of toxic texts must differ to be a feature


@dataclass
class SeverityModel:
    words: np.ndarray  # sorted hashes of the words that count
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than there are grades
    cutoff: float = 0.5  # chance of toxicity that parts toxic from clean training texts best

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade above 0, one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _distinct(found) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each different word of each text."""
    order = np.lexsort((found.hashes, found.text))
    text, words = found.text[order], found.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
    return text[new], words[new]


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float = 3e-5, rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative logit model, by accelerated proximal gradient steps.

    ``rows``/``columns`` list the ones of a 0/1 matrix with a row per grade.
    """
    n, top = len(grades), int(grades.max())
    thresholds = np.array([-np.log(max((grades > k).mean(), 1e-6) / max((grades <= k).mean(), 1e-6)) for k in range(top)])
    weights = ahead = np.zeros(n_columns)
    pace = 1.0
    scale = 1 / np.sqrt(np.bincount(columns, minlength=n_columns) / n + 1e-3)  # rare words move as fast as common ones
    size = np.bincount(rows, scale[columns] ** 2, n).mean() / 4
    rate, above = 4 / max(size, 1.0), (grades[:, None] > np.arange(top)[None, :]).astype(float)
    for _ in range(rounds):
        scores = np.bincount(rows, (ahead * scale)[columns], n)
        # chance of grade g is F(t[g] - s) - F(t[g-1] - s); its log has the derivatives below
        chance = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))
        upper = np.where(grades > 0, np.take_along_axis(chance, np.maximum(grades - 1, 0)[:, None], 1)[:, 0], 1.0)
        lower = np.where(grades < top, np.take_along_axis(chance, np.minimum(grades, top - 1)[:, None], 1)[:, 0], 0.0)
        slope = 1 - upper - lower
        step = np.bincount(columns, slope[rows], n_columns) * scale / n
        new = ahead + rate * step
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty * scale, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
        thresholds = np.maximum.accumulate(thresholds + 0.5 * (chance - above).mean(0))
    return weights * scale, thresholds


def _best_cut(chances: np.ndarray, toxic: np.ndarray) -> float:
    """The value between clean and toxic texts with the fewest texts on the wrong side, at most 0.5."""
    odds = np.log(np.clip(chances, 1e-9, 1 - 1e-9) / (1 - np.clip(chances, 1e-9, 1 - 1e-9)))
    order = np.argsort(odds)
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    ends = np.concatenate([[odds.min() - 1], odds[order], [odds.max() + 1]])
    middle = (ends[1:] + ends[:-1]) / 2
    apart = np.where(ends[1:] > ends[:-1], wrong, len(toxic) + 1)  # equal chances can't be parted
    return float(min(0.5, 1 / (1 + np.exp(-middle[apart == apart.min()].max()))))


def telling_words(rows: DataFrame, share: float) -> np.ndarray:
    """Sorted hashes of the words whose part of toxic texts differs from ``share``, that of all texts (_text, _grade).

    Words as common in clean as in toxic texts can't tell them apart. Most words go here, before any
    reach the driver.
    """

    def counts(batches):
        for part in slices(batches, "_text"):
            text, words = _distinct(words_of(part.column("_text")))
            known, column, seen = np.unique(words, return_inverse=True, return_counts=True)
            toxic = np.bincount(column[part.column("_grade").to_numpy()[text] > 0], minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(seen), pa.array(toxic)], ["word", "seen", "toxic"])

    words = rows.mapInArrow(counts, "word long, seen long, toxic long").groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    apart = F.abs(F.col("toxic") - F.col("seen") * share) > F.sqrt(F.col("seen") * share * (1 - share)) * SCREEN
    return np.sort(words.where(apart & (F.col("seen") >= 4)).select("word").toArrow()["word"].to_numpy().view(np.uint64))


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Fit the model on labelled documents.

    Labels above 1 are severity grades as given. Where labels only say yes or no, the toxic half
    with the higher score of a first, two-grade fit becomes grade 2.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_grade"))
        .where("_id IS NOT NULL AND _grade >= 0")
        .groupBy("_id")
        .agg(F.max("_grade").alias("_grade"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    path = fresh_dir(docs.sparkSession, "training-labels")
    chosen.write.parquet(path)
    chosen = docs.sparkSession.read.parquet(path)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id").select("_text", "_grade")
    n, n_toxic = rows.agg(F.count(F.lit(1)), F.count_if(F.col("_grade") > 0)).first()
    if n_toxic in (0, n):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]))
    kept = telling_words(rows, n_toxic / n)
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def features(batches):
        for part in slices(batches, "_text"):
            text, words = _distinct(words_of(part.column("_text")))
            useful, at = found_in(words, shared.value)
            ends = np.searchsorted(text[useful], np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part.column("_grade"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[useful], pa.int32()))], ["grade", "words"])

    table = rows.mapInArrow(features, "grade int, words array<int>").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    lists = table["words"].combine_chunks()
    text, column = np.repeat(np.arange(len(grades)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    weights, thresholds = fit_ordinal(text, column, np.minimum(grades, 1) if grades.max() == 1 else grades, len(kept))
    if grades.max() == 1 and (grades == 1).sum() > 1:
        scores = np.bincount(text, weights[column], len(grades))
        grades = grades + ((grades == 1) & (scores > np.median(scores[grades == 1])))
        weights, thresholds = fit_ordinal(text, column, grades, len(kept)) if grades.max() > 1 else (weights, thresholds)
    heavy = weights != 0
    model = SeverityModel(kept[heavy], weights[heavy], thresholds)
    model.cutoff = _best_cut(model.reach(np.bincount(text, weights[column], len(grades)))[:, 0], grades > 0)
    return model


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", severity: str = "severity", chance: str = "p_toxic") -> DataFrame:
    """Add the expected severity and the chance of any toxicity to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in slices(batches, text_col):
            text, words = _distinct(words_of(part.column(text_col)))
            known, at = found_in(words, shared.value.words)
            sums = np.bincount(text[known], shared.value.weights[at[known]], part.num_rows)
            reach = shared.value.reach(sums)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(reach.sum(1)), pa.array(reach[:, 0])], [*part.schema.names, severity, chance])

    taken = {c.lower() for c in docs.columns} & {severity.lower(), chance.lower()}
    if taken:
        raise ValueError(f"the table already has columns named {sorted(taken)}; choose other names")
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(severity, T.DoubleType()), T.StructField(chance, T.DoubleType())]))
