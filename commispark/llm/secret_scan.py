"""Finds credentials in text: known forms, and strings of high entropy.

Known forms are assignments to credential names, access-key ids and long hex
strings. Beyond them, every candidate string (a run of key characters with
letters and digits) is read through a sliding window; it is reported when the
Shannon entropy of some window reaches the limit of the string's character
class, unless an allow-list pattern knows it as harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.llm.expressions import let, match_spans

# kind -> (pattern, group that holds the secret, least length of that group)
KNOWN_FORMS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # Runs under 32 characters would be dropped, and a run cannot start inside another.
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits per character that a window of random characters of the class exceeds
# and words, counters and names do not.
ENTROPY_LIMITS = {r"^[0-9a-fA-F]+$": 2.9, r"^[A-Za-z0-9]+$": 3.7, r"^.+$": 3.8}
ALLOWED = (
    r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",  # UUIDs name things, they open nothing
    r"(?i)example|placeholder|abcdefghij|0123456789",  # documentation and alphabets
    r"^(?:sha(?:1|256|512)|md5)[-=]",  # checksums
)
PATH = r"/.+/.+/"
# What names between slashes are made of. Random characters have slashes too, but few such runs.
NAME_PARTS = r"[A-Za-z][a-z]{2,}|[A-Z]{3,}|[0-9]+(?![A-Za-z0-9])|[+_=-]"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters.

    The counts move along with the window: each step adds one character and
    removes one. Null for strings shorter than the window.
    """

    def over(chars: Column, alphabet: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            comes = F.array_position(alphabet, F.get(chars, at)) - 1
            goes = F.when(at >= window, F.array_position(alphabet, F.get(chars, at - window)) - 1).otherwise(-1)
            counts = F.transform(state["counts"], lambda n, k: n + (k == comes).cast("int") - (k == goes).cast("int"))

            def measured(now: Column) -> Column:
                used = F.aggregate(now, F.lit(0.0), lambda s, n: s + F.when(n > 1, n * F.log2(n)).otherwise(0.0))
                bits = F.when(at >= window - 1, F.log2(F.lit(window)) - used / window)
                return F.struct(now.alias("counts"), F.greatest(state["best"], bits).alias("best"))

            return let(counts, measured)

        start = F.struct(F.transform(alphabet, lambda _: F.lit(0)).alias("counts"),
                         F.lit(None).cast("double").alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda state: state["best"])

    chars = F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.substring(value, at, F.lit(1)))
    return let(chars, lambda c: let(F.array_distinct(c), lambda a: over(c, a)))


def _is_path(value: Column) -> Column:
    """Whether slashes separate names: of each, at most a quarter or three characters are not in ``NAME_PARTS``."""
    odd = lambda name: F.length(F.regexp_replace(name, NAME_PARTS, " ")) - F.regexp_count(name, F.lit(NAME_PARTS))
    return value.rlike(PATH) & F.forall(F.split(value, "/"), lambda name: odd(name) <= F.greatest(F.lit(3), F.length(name) / 4))


def _is_random(value: Column) -> Column:
    limit = F.lit(None).cast("double")
    for form, bits in reversed(ENTROPY_LIMITS.items()):
        limit = F.when(value.rlike(form), bits).otherwise(limit)
    return ~value.rlike("|".join(ALLOWED)) & ~_is_path(value) & (F.coalesce(window_entropy(value), F.lit(0.0)) >= limit)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    found = F.filter(match_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    none = F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)")
    kinds = [*KNOWN_FORMS, "entropy"]
    tagged = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(kind)).alias("kind"),
                                                   s["end"].alias("end")))
    return F.when(text.rlike(pattern), tagged).otherwise(none)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``known`` and ``random`` spans.

    Both are arrays of ``(start, kind, end)`` in code points, end exclusive,
    ordered by start; ``kind`` indexes assign, access, hex, entropy. Known
    forms are leftmost and non-overlapping per kind. A random string that
    touches a known form is not reported twice. Null and empty texts have no
    spans; repeated rows are reported as often as they occur.
    """
    read = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("body"))
    body = F.col("body")
    known = F.sort_array(F.concat(*(_spans(body, kind, *form) for kind, form in KNOWN_FORMS.items())))
    candidates = F.filter(match_spans(body, CANDIDATE), lambda s: _is_random(s["value"]))
    tagged = F.transform(candidates, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KNOWN_FORMS)).alias("kind"),
                                                        s["end"].alias("end")))
    # Most texts hold no candidate; only the others are searched for positions.
    candidate_spans = F.when(body.rlike(CANDIDATE), tagged).otherwise(
        F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint>>)"))
    both = let(F.struct(known.alias("known"), candidate_spans.alias("random")), lambda s: F.struct(
        s["known"].alias("known"),
        F.filter(s["random"], lambda r: ~F.exists(
            s["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))).alias("random")))
    return read.select("key", both.alias("found")).select(
        F.col("key").alias(key), F.col("found.known").alias("known"), F.col("found.random").alias("random"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    kinds = F.array(*map(F.lit, [*KNOWN_FORMS, "entropy"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per known form, a digest of the known spans, and all spans as text."""
    found = find_secrets(docs, key, text)
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        key, *(number(i).alias(f"n_{kind}") for i, kind in enumerate(KNOWN_FORMS)),
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("known", "random"))).alias("spans"))
