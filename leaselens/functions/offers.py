"""Column functions that read discount amounts out of promotional offer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaselens.functions.text import strip_ws

# Filler phrases that do not change an offer's value, removed after lower-casing. The first
# two are removed together with the one character that follows them (any but a newline).
FILLER_WITH_NEXT_CHAR = ["transfers excluded", "offer valid on new leases only"]
FILLER_LITERAL = [" with approved credit", " on select apartments", " on select apartment homes"]

# Number words replaced by digits, in this order, inside words too; then '1/2' by '.5'.
NUMBER_WORDS = [
    ("one", "1"), ("two", "2"), ("three", "3"), ("four", "4"), ("five", "5"),
    ("six", "6"), ("seven", "7"), ("eight", "8"), ("nine", "9"), ("1/2", ".5"),
]

# Discount keywords, in the order they are searched, with the kind of amount each carries.
OFFER_KEYWORDS = [
    ("month off", "months"),
    ("months free", "months"),
    ("off move-in costs", "move_in"),
    ("weeks off", "weeks"),
    ("month free", "months"),
]

# An amount must be a decimal number; thousands commas are accepted.
AMOUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]*)?$|^\.[0-9]+$"


def normalize_offer(col: Column | str) -> Column:
    """Lower-case, drop filler phrases, turn number words into digits and strip."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    for phrase in FILLER_WITH_NEXT_CHAR:
        c = F.regexp_replace(c, phrase + r"[^\n]", "")
    for phrase in FILLER_LITERAL:
        c = F.replace(c, F.lit(phrase), F.lit(""))
    for word, digit in NUMBER_WORDS:
        c = F.replace(c, F.lit(word), F.lit(digit))
    return strip_ws(c)


def keyword_amount_text(clean_offer: Column, keyword: str) -> Column:
    """The word just before ``keyword``: the last repetition of ``(\\S+\\W){1,2}`` in the
    leftmost match, with '$' and '"' removed and stripped; NULL when there is no match."""
    pattern = r"(?U)(\S+\W){1,2}" + keyword
    raw = F.regexp_extract(clean_offer, pattern, 1)
    found = clean_offer.rlike(pattern)
    text = strip_ws(F.translate(raw, '$"', ""))
    return F.when(found, text)


def parse_amount(text: Column) -> Column:
    """Amount text to double when it is a decimal number (thousands commas allowed)."""
    return F.when(text.rlike(AMOUNT_PATTERN), F.replace(text, F.lit(","), F.lit("")).try_cast("double"))
