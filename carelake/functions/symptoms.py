"""Expressions that unpack packed symptom lists.

A symptom report packs ``Name:score`` items joined by ``;`` into one text, for
example ``Rash:12;Joint Pain:35;Fatigue:7;Fever:40``.  An item yields a name and
a digit score from the leftmost match of :data:`ITEM_PATTERN`; the pattern is
unanchored and nothing is trimmed, so ``Rash:12.5`` gives ``Rash`` and ``12``
while ``Rash: 12`` and ``junk`` give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between packed items and the pattern that reads one item.
ITEM_SEPARATOR = ";"
ITEM_PATTERN = r"([^:]+):([0-9]+)"

# The four symptoms that reach the conformed table, with their column suffixes.
TRACKED_SYMPTOMS = {
    "Rash": "rash",
    "Joint Pain": "joint_pain",
    "Fatigue": "fatigue",
    "Fever": "fever",
}


def split_items(packed: Column | str) -> Column:
    """Split packed text into its items, keeping empty items ('a;b;' gives three)."""
    c = F.col(packed) if isinstance(packed, str) else packed
    return F.split(c, ITEM_SEPARATOR)


def item_name(item: Column) -> Column:
    """Symptom name of one item, '' when the item does not match."""
    return F.regexp_extract(item, ITEM_PATTERN, 1)


def item_value(item: Column) -> Column:
    """Digit score text of one item, '' when the item does not match."""
    return F.regexp_extract(item, ITEM_PATTERN, 2)


def item_matches(item: Column) -> Column:
    """True when the item holds a name and a score anywhere in it."""
    return item.rlike(ITEM_PATTERN)


def score_as_number(value_text: Column) -> Column:
    """Score text as a 64-bit integer; a score too large for it gives null."""
    return value_text.try_cast("bigint")


def item_pairs(packed: Column | str) -> Column:
    """The name and score text of every item of one packed text, read in one pass."""
    return F.transform(split_items(packed), lambda x: F.struct(item_name(x).alias("name"), item_value(x).alias("score")))


def pairs_max(pairs: Column | str, symptom: str, numeric: bool = True) -> Column:
    """Largest score of one named symptom among the pairs of :func:`item_pairs`.

    With ``numeric=False`` the scores stay text and compare character by character
    (``'9'`` beats ``'30'``), as a text pivot does.
    """
    matched = F.filter(pairs, lambda x: x["name"] == F.lit(symptom))
    return F.array_max(F.transform(matched, lambda x: score_as_number(x["score"]) if numeric else x["score"]))


def row_symptom_max(packed: Column | str, symptom: str, numeric: bool = True) -> Column:
    """Largest score of one named symptom within one packed text (see :func:`pairs_max`).

    For several symptoms of the same text, make its pairs a column first, so that
    the text is parsed once.
    """
    return pairs_max(item_pairs(packed), symptom, numeric)
