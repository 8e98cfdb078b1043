"""Parsing of raw record lines and of typed text into fields and tokens.

A raw line is ``w1 w2 w3<TAB>year<TAB>occurrences<TAB>pages<TAB>volumes``.
Fields are split on runs of ASCII whitespace (space, tab, LF, VT, FF, CR);
U+00A0 and other Unicode spaces are ordinary characters. As with Java's
``String.split``, a leading run yields an empty first field and trailing
whitespace yields no field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the six ASCII whitespace characters.
WS = r"[ \t\n\x0B\f\r]"
# An optional sign and ASCII digits, the whole string.
INTEGER = r"^[+-]?[0-9]+\z"

REASONS = ["null_value", "empty", "too_few_fields", "count_not_integer", "count_overflow", "negative_count"]
# Extra reason of the strict word-count check.
WRONG_ARITY = "wrong_word_count"


def word_arity_ok(value: Column) -> Column:
    """True when the text before the first tab is exactly three non-empty
    words (no leading whitespace, no fourth word)."""
    words = F.split(F.regexp_replace(F.get(F.split(value, "\t"), 0), WS + r"+\z", ""), WS + "+")
    return (F.size(words) == 3) & (F.get(words, 0) != "") & F.forall(words, lambda w: w != "")


def split_fields(value: Column) -> Column:
    """Fields of a raw line: whitespace-run split, trailing whitespace dropped.

    Nearly all lines hold single spaces and tabs only. They are cut at plain
    spaces, as a regular expression would be compiled anew for every line.
    """
    spaced = F.replace(value, F.lit("\t"), F.lit(" "))
    rare = F.contains(spaced, F.lit("  ")) | F.endswith(spaced, F.lit(" "))
    for space in "\n\x0b\f\r":
        rare |= F.contains(value, F.lit(space))
    runs = F.split(F.regexp_replace(value, WS + r"+\z", ""), WS + "+")
    return F.when(rare, runs).otherwise(F.split(spaced, " "))


def tokens(text: Column) -> Column:
    """Maximal runs of non-ASCII-whitespace characters; [] for blank text."""
    return F.array_remove(F.split(text, WS + "+"), "")


def parse_long(field: Column) -> Column:
    """An optional sign and digits as BIGINT; NULL otherwise or beyond 64 bits."""
    return F.when(field.rlike(INTEGER), field.try_cast("long"))


def parse_int(field: Column) -> Column:
    """An optional sign and digits as INT; NULL otherwise or out of range."""
    return F.when(field.rlike(INTEGER), field.try_cast("int"))


def record_fields(value: Column, fields: Column | None = None) -> dict[str, Column]:
    """Positional fields of a raw line plus the reason it is malformed.

    ``reason`` is NULL for a usable record, else the first that applies of
    null_value, empty, too_few_fields, count_not_integer, count_overflow,
    negative_count. Two words, four words or a leading space shift fields by
    position, as the positional reading dictates. ``fields`` may name an
    already computed :func:`split_fields` column, so the split runs once.
    """
    f = split_fields(value) if fields is None else fields
    count_text = F.get(f, 4)
    count = parse_long(count_text)
    # Usable records, nearly all, pass three cheap tests; only the others are looked at closely.
    blank = ~value.rlike(r"[^ \t\n\x0B\f\r]")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(f) < 5, F.when(blank, F.lit("empty")).otherwise(F.lit("too_few_fields")))
        .when(count.isNull(), F.when(count_text.rlike(INTEGER), F.lit("count_overflow")).otherwise(F.lit("count_not_integer")))
        .when(count < 0, F.lit("negative_count"))
    )
    # A usable record has at least five fields, so its words are never NULL;
    # saying so lets Catalyst see every use of the parsed records as one plan
    # and reuse its shuffle instead of re-reading the input.
    return {
        "w1": F.coalesce(F.get(f, 0), F.lit("")),
        "w2": F.coalesce(F.get(f, 1), F.lit("")),
        "w3": F.coalesce(F.get(f, 2), F.lit("")),
        "year": parse_int(F.get(f, 3)),
        "occurrences": count,
        "reason": reason,
    }


def last_two_tokens(text: Column, split: Column | None = None) -> tuple[Column, Column]:
    """The context of a typed text: its last two tokens, NULL if under two.
    ``split`` may name an already computed :func:`tokens` column, so the text is split once."""
    t = tokens(text) if split is None else split
    enough = F.size(t) >= 2
    return (F.when(enough, F.element_at(t, -2)), F.when(enough, F.element_at(t, -1)))
