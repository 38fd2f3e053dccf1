"""Recursive walks over raw issue JSON, run on Arrow batches.

Three rewrites need the whole document at any depth and cannot be written as a fixed set of
column expressions, because issues have no fixed schema:

* offset timestamps anywhere in the document become UTC text;
* object members whose value is ``{}`` become null (``{}`` cannot be told from an all-null
  object once typed, and Parquet refuses empty structs), without cascading to the parent;
* values are rendered as flat text the way Python's ``str`` shows them.

The functions here are small pure helpers; Spark partitions, batches and schedules the work. Only a
few documents at a time are held as Python objects, so memory doesn't grow with the batches.
This module imports nothing from the package, and is shipped to the workers by value.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text that looks like a tracker timestamp at +1100: date, time, a fraction of any length and
# the offset, possibly followed by more text. Only such strings are candidates for conversion.
CANDIDATE_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+\+1100"

_EXACT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{1,6})([+-])(\d{2})(\d{2})", re.ASCII
)

_HALF_CHARACTER = re.compile("[\ud800-\udfff]")

AT_ONCE = 256  # documents held as Python objects


def _few_at_a_time(columns: Tuple[pa.Array, ...]) -> Iterator[list[tuple]]:
    for start in range(0, len(columns[0]), AT_ONCE):
        yield list(zip(*(c.slice(start, AT_ONCE).to_pylist() for c in columns), strict=True))


def _struct_udf(fields: dict[str, str], row: Callable[[dict | None], tuple]):
    """UDF body -> struct of long and string ``fields``, which ``row`` gives for the parsed body."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.struct([(name, kinds[kind]) for name, kind in fields.items()])

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType() if kind == "long" else T.StringType()) for name, kind in fields.items()]))
    def walk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for few in _few_at_a_time((bodies,)):
                yield pa.array([dict(zip(fields, row(_load_object(text)), strict=True)) for (text,) in few], arrow)

    return walk


def offset_text_to_utc(text: str) -> str | None:
    """UTC text ``yyyy-MM-dd HH:mm:ss.ffffff`` of exact offset text, else None."""
    m = _EXACT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, sign, oh, om = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(6, "0")))
    except ValueError:
        return None
    offset = timedelta(hours=int(oh), minutes=int(om))
    utc = local - offset if sign == "+" else local + offset
    return utc.strftime("%Y-%m-%d %H:%M:%S.%f")


def convert_timestamps(value, candidate: re.Pattern, counts: list[int]):
    """Copy of ``value`` with candidate strings converted; counts = [converted, unchanged]."""
    if isinstance(value, dict):
        return {k: convert_timestamps(v, candidate, counts) for k, v in value.items()}
    if isinstance(value, list):
        return [convert_timestamps(v, candidate, counts) for v in value]
    if isinstance(value, str) and candidate.match(value):
        out = offset_text_to_utc(value)
        if out is None:
            counts[1] += 1
            return value
        counts[0] += 1
        return out
    return value


def null_empty_objects(value, counts: list[int]):
    """Copy with object members equal to ``{}`` set to None; counts = [nulled, kept in arrays]."""
    if isinstance(value, dict):
        out = {}
        for k, v in value.items():
            if isinstance(v, dict) and not v:
                counts[0] += 1
                out[k] = None
            else:
                out[k] = null_empty_objects(v, counts)
        return out
    if isinstance(value, list):
        counts[1] += sum(1 for v in value if isinstance(v, dict) and not v)
        return [null_empty_objects(v, counts) for v in value]
    return value


def render_value(value) -> str:
    """Flat text of a JSON value as Python shows it: lists joined by ``", "``, None, True."""
    if isinstance(value, list):
        return ", ".join(render_value(v) for v in value)
    if isinstance(value, float) and math.isfinite(value):
        text = format(Decimal(repr(value)), "f")  # plain notation, also for very large and small numbers
        return text if "." in text else f"{text}.0"
    return str(value)


def whole_characters(text: str) -> str:
    """``text`` with U+FFFD for halves of characters, which trackers leave behind when they cut texts.

    They are valid in JSON but cannot be written as UTF-8.
    """
    return _HALF_CHARACTER.sub("\ufffd", text)


def _load_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def flat_record(issue: dict) -> dict:
    """Envelope -> flat record: jira, id, every member of fields, changelog."""
    fields = issue.get("fields")
    return {"jira": issue.get("key"), "id": issue.get("id"), **(fields if isinstance(fields, dict) else {}),
            "changelog": issue.get("changelog")}


def timestamp_stats_udf(offset: str = "+1100"):
    """UDF body -> struct(n_converted, n_unchanged, updated_out) for one offset."""
    candidate = re.compile(CANDIDATE_PATTERN.replace(r"\+1100", re.escape(offset)), re.ASCII)

    def stats(obj: dict | None) -> tuple:
        if obj is None:
            return None, None, None
        counts = [0, 0]
        fields = convert_timestamps(obj, candidate, counts).get("fields")
        updated = fields.get("updated") if isinstance(fields, dict) else None
        return *counts, whole_characters(updated) if isinstance(updated, str) else None

    return _struct_udf({"n_converted": "long", "n_unchanged": "long", "updated_out": "string"}, stats)


def empty_object_stats_udf():
    """UDF body -> struct of the members that become null, and the ``{}`` array elements that stay."""

    def stats(obj: dict | None) -> tuple:
        if obj is None:
            return None, None
        counts = [0, 0]
        null_empty_objects(obj, counts)
        return tuple(counts)

    return _struct_udf({"n_nulled": "long", "n_kept_empty": "long"}, stats)


def stringify_fields_udf(names: list[str]):
    """UDF body -> struct of ``fields.<name>`` rendered as text (absent gives 'None')."""

    def render(obj: dict | None) -> tuple:
        if obj is None:
            return (None,) * len(names)
        fields = obj.get("fields")
        return tuple(whole_characters(render_value(fields.get(n) if isinstance(fields, dict) else None)) for n in names)

    return _struct_udf({f"{n}_text": "string" for n in names}, render)


def issue_record_udf(mapping: dict[str, str], excluded: list[str], offset: str = "+1100"):
    """UDF body, extra -> JSON text of the cleaned flat record, ready for typing.

    Steps, in the order the sync applies them: flatten the envelope; convert offset timestamps
    at any depth; rename top-level members through ``mapping`` (others keep their name; a
    later member replaces an earlier one of the same name); drop excluded renamed members;
    set members equal to ``{}`` to null. Timestamps use ``offset``. The members of the JSON
    object ``extra`` (lineage columns) are added last.
    """
    candidate = re.compile(CANDIDATE_PATTERN.replace(r"\+1100", re.escape(offset)), re.ASCII)
    drop = set(excluded)

    def clean(text: str | None, more: str | None) -> str | None:
        obj = _load_object(text)
        if obj is None:
            return None
        flat = convert_timestamps(flat_record(obj), candidate, [0, 0])
        renamed = {}
        for k, v in flat.items():
            renamed[mapping.get(k, k)] = v
        kept = {k: v for k, v in renamed.items() if k not in drop}
        if more is not None:
            kept.update(json.loads(more))
        return whole_characters(json.dumps(null_empty_objects(kept, [0, 0]), ensure_ascii=False))

    @F.arrow_udf(T.StringType())
    def record(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            for few in _few_at_a_time(columns):
                yield pa.array([clean(text, more) for text, more in few], pa.string())

    return record
