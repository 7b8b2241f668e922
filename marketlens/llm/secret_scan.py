"""Secret scan with DataFrame functions only: key patterns, and sliding-window entropy of candidate strings.

Three patterns find assigned credentials, access keys and long hex strings. Beyond them, every long
string that mixes letters and digits is judged by the Shannon entropy of a window that slides over it.
Moving the window by one character changes the counts of two characters, so the entropy is updated
from these two counts alone. Each character class has its own threshold. Well-known harmless parts are cut
out first, and what is left of the string is judged. Long strings are judged in overlapping pieces, and
matches are gathered in groups, so the work for a text grows with its length.

Spans are counted in characters, the end exclusive. Null texts count as empty. Every input row yields
one row. Only masking a text takes longer the more spans it has, by their number times its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that must be long enough, and its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
#: Strings that the entropy rule looks at: long, from the alphabets of keys.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Characters of a long string that are judged together, and matches that are gathered together.
PIECE, GROUP = 80, 256
#: Character classes in order of size, and the least entropy in bits that marks a random window.
CLASSES = ((r"^[0-9A-Fa-f-]+$", 3.1), (r"^([0-9A-Z_=-]+|[0-9a-z_=-]+)$", 3.6), (r"^.*$", 3.8))
#: Harmless parts. Whole strings come first, so that no other pattern takes only a part of them.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    r"|123456789abcdefghjklmnpqrstuvwxyzabcdefghijkmnopqrstuvwxyz|abcdefghijk?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?(?:234567)?"
    r"|0123456789|example|placeholder|changeme|dummy|(.)\1{5,}|^(?:https?|www)"
)
MASK = "[SECRET]"

_SPAN = "array<struct<start:int,stop:int,rank:int,kind:string,value:string>>"


def _gathered(items: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Spans that `step` picks from items in order: from a number carried along and an item, it gives the number to
    carry on, whether to pick, and the span.

    Adding to an array copies it, so spans are added to an array of their group, and groups to the whole.
    """
    none = F.array().cast(_SPAN)

    def add(state: Column, item: Column) -> Column:
        carried, picked, span = step(state["at"], item)
        return F.struct(carried.alias("at"), F.when(picked, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def grouped(all_items: Column) -> Column:
        def add_group(state: Column, group: Column) -> Column:
            part = F.slice(all_items, group * GROUP + 1, F.lit(GROUP))
            inner = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found")), add)
            one = F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], F.array(x["found"])).alias("found")))
            return F.get(one, F.lit(0))

        groups = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / GROUP).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))
        return F.when(F.size(all_items) > 0, F.flatten(F.aggregate(groups, start, add_group, lambda state: state["found"]))).otherwise(none)

    return F.get(F.transform(F.array(items), grouped), F.lit(0))  # bound to a variable, so that items are made once


def _located(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans of all matches in order; the text between matches tells where each one starts."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), judged.alias("judged"))

    def step(at: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(piece["gap"])
        stop = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), piece["match"].alias("value"))
        return F.coalesce(stop, start), F.length(piece["judged"]) >= least, span

    return F.when(text.rlike(pattern), _gathered(pieces, step)).otherwise(F.array().cast(_SPAN))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any `window` neighbouring characters of a string at least that long."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def times(within: Column, char: Column) -> Column:
        return (F.length(within) - F.length(F.replace(within, char, F.lit("")))).cast("double")

    def char(i: Column) -> Column:
        return F.substring(value, i, F.lit(1))

    first = F.substring(value, F.lit(1), F.lit(window))
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda sum, c: sum + weight(times(first, c)))

    def slide(state: Column, i: Column) -> Column:
        """Drop character i - window, add character i; `shared` are the characters that stay."""
        shared = F.substring(value, i - window + 1, F.lit(window - 1))
        left, came = times(shared, char(i - window)), times(shared, char(i))
        now = state["sum"] - weight(left + 1) + weight(left) - weight(came) + weight(came + 1)
        return F.struct(now.alias("sum"), F.least(state["low"], now).alias("low"))

    later = F.when(F.length(value) > window, F.sequence(F.lit(window + 1), F.length(value))).otherwise(F.array().cast("array<int>"))
    lowest = F.aggregate(later, F.struct(total.alias("sum"), total.alias("low")), slide, lambda state: state["low"])
    return F.log2(F.lit(float(window))) - lowest / window


def highest_entropy(value: Column) -> Column:
    """Like `window_entropy`, for strings of any length: pieces overlap so far that each window lies in one."""
    pieces = F.regexp_extract_all(value, F.lit(f"(?=(.{{{WINDOW},{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.array_max(F.transform(pieces, lambda piece: window_entropy(piece)))


def _random_looking(value: Column) -> Column:
    entropy, least = highest_entropy(value), F.lit(None)
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return (F.length(value) >= WINDOW) & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (entropy >= least)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns `base_spans` (patterns) and `spans` (with the entropy rule), ordered by start, to every row.

    Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(_located(body, pattern, group, least, rank, kind) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)))
    docs = docs.withColumn("base_spans", F.array_sort(base))
    long = _located(body, CANDIDATE, 0, WINDOW, len(PATTERNS), "entropy")
    # In order of their starts, longest first, a string lies within a pattern's span if one so far reaches its stop.
    ordered = F.array_sort(F.transform(F.concat("base_spans", long), lambda x: F.struct(x["start"].alias("start"), (-x["stop"]).alias("before"), x["rank"].alias("rank"), x.alias("span"))))

    def step(reached: Column, item: Column) -> tuple[Column, Column, Column]:
        span, is_base = item["span"], item["rank"] < len(PATTERNS)
        return F.when(is_base, F.greatest(reached, span["stop"])).otherwise(reached), ~is_base & (span["stop"] > reached), span

    judged = F.transform(_gathered(ordered, step), lambda x: F.struct(x.alias("span"), F.regexp_replace(x["value"], ALLOWED, "").alias("rest")))
    drawn = F.transform(F.filter(judged, lambda x: _random_looking(x["rest"])), lambda x: x["span"])
    return docs.withColumn("spans", F.array_sort(F.concat("base_spans", drawn)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, ordered by start, replaced by a mask; overlapping spans share one."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["at"] == 0))
        out = F.when(fresh, F.concat(state["out"], between, F.lit(MASK))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["stop"]).alias("at"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    masked = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, rest)
    return F.when(F.size(spans) > 0, masked).otherwise(text)
