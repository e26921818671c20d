"""Positions of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two control characters mark where a match begins and ends. Where a text has them itself, a third
# one takes their place first, so that positions stay as they are.
_OPEN, _CLOSE, _OTHER = "\u0001", "\u0002", "\u0003"

_MATCHES = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string,first_byte:bigint,last_byte:bigint>>"
#: Numbers that are added up in one go.
_STRETCH = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of longs, all those before it merged into one, beginning with 0.

    A list that grows by one number is copied each time, so numbers are merged in stretches, and then the
    stretches: the time is about linear for millions of them.
    """
    def scan(numbers: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("at"), F.array().cast("array<bigint>").alias("seen"))
        step = lambda s, x: F.struct(merge(s["at"], x).alias("at"), F.concat(s["seen"], F.array(s["at"])).alias("seen"))
        return F.aggregate(numbers, start, step, lambda s: s["seen"])

    zero = F.lit(0).cast("long")
    cut = lambda numbers: F.transform(F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(_STRETCH)),
                                      lambda i: F.slice(numbers, i + 1, _STRETCH))
    total = lambda numbers: F.aggregate(numbers, zero, lambda a, b: merge(a, b))
    return bound(bound(values, cut), lambda stretches: F.flatten(F.zip_with(stretches, scan(F.transform(stretches, total), zero), scan)))


def matches(text: Column, pattern: str, holds: str, context: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``, in order: an array of ``start, end,
    value, before, after, first_byte, last_byte``. Positions are in code points and in bytes of UTF-8, ends
    exclusive; ``before`` and ``after`` hold up to ``context`` characters on each side, up to the next match.

    ``holds`` is a string that every match contains; texts without it are not searched.
    The pattern must not match control characters.
    """
    clean = F.when(text.contains(_OPEN) | text.contains(_CLOSE), F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text)
    parts = F.split(F.regexp_replace(clean, pattern, f"{_OPEN}$0{_CLOSE}"), f"[{_OPEN}{_CLOSE}]", -1)
    empty = F.array().cast(_MATCHES)

    def located(part: Column) -> Column:
        def at(starts: Column, first_bytes: Column) -> Column:
            def match(i: Column) -> Column:
                value, start, first = F.get(part, i), F.get(starts, i), F.get(first_bytes, i)
                side = lambda cut, j: cut(F.get(part, j), F.lit(context)) if context else F.lit("")
                return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                                side(F.right, i - 1).alias("before"), side(F.left, i + 1).alias("after"),
                                first.alias("first_byte"), (first + F.octet_length(value)).alias("last_byte"))
            return F.transform(F.sequence(F.lit(1), F.size(part) - 1, F.lit(2)), match)

        ends = lambda length: running(F.transform(part, lambda x: length(x).cast("long")), lambda a, b: a + b)
        return bound(ends(F.char_length), lambda starts: bound(ends(F.octet_length), lambda first_bytes: at(starts, first_bytes)))

    found = bound(parts, lambda p: F.when(F.size(p) > 1, located(p)).otherwise(empty))
    return F.when(text.contains(holds), found).otherwise(empty) if holds else F.when(text.isNotNull(), found).otherwise(empty)


def labels(found: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
