"""Column helpers for finding and rewriting pattern matches without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``.

    The optimizer may inline a column into a lambda, where it would be
    computed again for every element; a bound lambda variable is not inlined.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def rewrite_matches(text: Column, pattern: str, rewrite: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by ``rewrite(match)``."""
    pieces = F.split(text, pattern, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), rewrite)
    pairs = F.zip_with(pieces, new, lambda piece, match: F.concat(piece, F.coalesce(match, F.lit(""))))
    return F.array_join(pairs, "")


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of ``(start, end, value)`` per match, in code points, end exclusive.

    ``value`` is the given group. Positions follow from the lengths of the
    pieces between matches, so no position function is needed.
    """
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["found"]), F.lit(0))
        span = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"),
                        match["value"].alias("value"))
        return F.struct(end.cast("bigint").alias("at"), F.array_append(state["spans"], span).alias("spans"))

    # The last piece has no match after it.
    spans = F.aggregate(matches, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")),
                        step, lambda state: state["spans"])
    return F.filter(spans, lambda span: span["value"].isNotNull())
