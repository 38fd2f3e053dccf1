"""Personal data in texts: pattern matches plus secrets found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are matched and checked (part sizes, digit
counts, Luhn sum). Secrets such as passwords and tokens have no fixed form, so several labelers vote
on every long run of letters and digits and every value assigned to a telling name: patterns of its shape, a gazetteer of names that announce a
secret, and the characters around it. Expectation-maximisation over how often each combination of
votes occurs estimates how reliable each labeler is, without any labelled text. The resulting
probabilities train a logistic classifier, which decides on every candidate.

Everything runs as column functions; only the table of vote combinations, of at most 2 to the power
of the number of labelers rows, comes to the program. Null and empty texts have no spans; positions
count code points, ends exclusive. Repeated rows are searched alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match may start inside a run of its first characters only where the last match ended; the
# possessive quantifiers match what greedy ones would, without going back.
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}  # texts without this character have no match

# Names that announce a secret value.
SECRET_NAMES = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "api-key", "access_key", "auth", "bearer", "credential"]

# Candidates: whatever is assigned to such a name (the first look back is cheap and rules out most
# places), and whole runs of 11 or more letters and digits with a digit anywhere.
_NAMED = r"""(?<=[=:]\s{0,2}["']?|[rR]\s)(?<=(?i:%s)["']?\s{0,2}[=:]\s{0,2}["']?|(?i:bearer)\s)(?![=:])[^\s"'<>&,;]*[^\s"'<>&,;.)\]}]""" % "|".join(SECRET_NAMES)
SECRET = _NAMED + r"|(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{11,}+"

SPAN = "struct<start:int,kind_no:int,end:int,kind:string,found:string,before:string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum a multiple of ten."""
    digits = F.reverse(_digits(text))
    values = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 1, (d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$")
    if kind == "card":
        return F.length(_digits(found)).between(14, 19) & _luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: str, kind_no: int) -> Column:
    """All matches of a pattern with their positions, which follow from the texts between them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(F.coalesce(pair["found"], F.lit("")))
        span = F.struct(
            start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("found"), F.right(pair["before"], F.lit(32)).alias("before")
        )
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span.cast(SPAN)))).alias("spans"))

    return F.aggregate(pairs, nothing, add, lambda done: done["spans"])


def _checked(text: Column, kind: str, kind_no: int) -> Column:
    found = F.filter(matches(text, PATTERNS[kind], kind, kind_no), lambda span: _valid(kind, span["found"]))
    return F.when(F.contains(text, F.lit(NEEDED.get(kind, ""))), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def secret_votes(span: Column) -> list[Column]:
    """What each labeler says of a candidate: true for a secret."""
    found, before = span["found"], F.lower(span["before"])
    return [
        found.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$") & found.rlike("[A-Fa-f]"),  # hexadecimal
        found.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]"),  # letters and digits take turns
        before.rlike("(?:" + "|".join(SECRET_NAMES) + ")[^a-z0-9]*$"),  # named as a secret
        before.rlike("[=:]\\s*[\"']?$"),  # assigned to something
    ]


def _pattern_number(span: Column) -> Column:
    return sum((F.when(vote, 2**i).otherwise(0) for i, vote in enumerate(secret_votes(span))), F.lit(0)).cast("int")


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each combination of votes marks a secret, by expectation-maximisation.

    ``patterns`` has a 0/1 column per labeler. Labelers are taken as independent given the truth.
    """
    chance = patterns.mean(1) * 0.98 + 0.01
    for _ in range(rounds):
        weight = counts * chance, counts * (1 - chance)
        share = weight[0].sum() / counts.sum()
        says = [np.clip((w @ patterns + 0.5) / (w.sum() + 1), 1e-4, 1 - 1e-4) for w in weight]
        odds = np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1)) + patterns @ np.log(says[0] / says[1]) + (1 - patterns) @ np.log((1 - says[0]) / (1 - says[1]))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_classifier(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 2000) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic classifier trained on probable labels."""
    weights, offset, share = np.zeros(patterns.shape[1]), 0.0, counts / counts.sum()
    for _ in range(rounds):
        miss = share * (chance - 1 / (1 + np.exp(-(patterns @ weights + offset))))
        weights += 2.0 * (miss @ patterns - 1e-4 * weights)
        offset += 2.0 * miss.sum()
    return weights, offset


def train_secret_classifier(docs: DataFrame, text_col: str = "text") -> tuple[list[float], float]:
    """Classifier weights learnt from the votes on every candidate in the documents."""
    found = docs.select(F.explode(matches(F.coalesce(F.col(text_col), F.lit("")), SECRET, "secret", 4)).alias("span"))
    rows = found.groupBy(_pattern_number(F.col("span")).alias("votes")).count().orderBy("votes").collect()
    n = len(secret_votes(F.struct(F.lit("").alias("found"), F.lit("").alias("before"))))
    if not rows:
        return [0.0] * n, -1.0
    patterns = np.array([[(r["votes"] >> i) & 1 for i in range(n)] for r in rows], float)
    counts = np.array([r["count"] for r in rows], float)
    weights, offset = fit_classifier(patterns, counts, estimate_votes(patterns, counts))
    return weights.tolist(), float(offset)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the checked pattern matches and the secrets, as arrays of spans."""
    weights, offset = train_secret_classifier(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_checked(text, kind, n) for n, kind in enumerate(PATTERNS)])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.array_sort(base).alias("base"), matches(text, SECRET, "secret", len(PATTERNS)).alias("candidates"))

    def secret(span: Column) -> Column:
        score = sum((F.when(vote, w).otherwise(0.0) for vote, w in zip(secret_votes(span), weights, strict=True)), F.lit(offset))
        return (score > 0) & ~F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))

    return rows.select("doc_id", "base", F.filter("candidates", secret).alias("secrets"))


def join_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, with commas between."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts by kind, a digest of the pattern matches, and all spans of each document."""
    found = find_personal_data(docs, id_col, text_col)
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"), join_spans(F.concat("base", "secrets")).alias("spans"))
