"""Text cleaning as JVM-side column expressions (regular expressions, translate, arrays)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words of the text-augmentation jobs, as listed in their specification.
STOP_WORDS = (
    "i me my we our you it its this that the a an and but or so is was has had for with not very too than then "
    "there here when which because after before also just only again more less they"
).split()

# The 69-character alphabet of the character-level classifier, in its fixed order (space included).
CHAR_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-,;.!?:'\"/\\|_@#$%^&*~`+ =<>()[]{}"

WHITESPACE_RUN = r"(?U)\s+"


def strip_markup(html: Column) -> Column:
    """Remove script and style elements with their content, comments, then every remaining tag."""
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    no_open_code = F.regexp_replace(no_code, r"(?is)<(script|style)\b[^>]*>.*$", " ")
    no_comments = F.regexp_replace(no_open_code, r"(?s)<!--.*?(-->|$)", " ")
    return F.regexp_replace(no_comments, r"(?s)</?[A-Za-z!?/][^>]*>", " ")


def collapse_whitespace(text: Column) -> Column:
    """Every run of Unicode white space (no-break space included) becomes one space; trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def join_parts(*parts: Column, sep: str = " ") -> Column:
    """Parts joined by `sep`, a NULL part counting as empty text."""
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])


def letters_only(text: Column) -> Column:
    """Delete apostrophes, lower-case, other non a-z to spaces, collapse spaces, drop one leading space."""
    no_apostrophe = F.regexp_replace(text, "['’]", "")
    spaced = F.regexp_replace(F.lower(no_apostrophe), "[^a-z ]", " ")
    single = F.regexp_replace(spaced, " +", " ")
    return F.regexp_replace(single, "^ ", "")


def tokens(text: Column) -> Column:
    """Non-empty pieces of the text split on spaces; NULL text gives an empty list."""
    pieces = F.split(F.coalesce(text, F.lit("")), " ")
    return F.filter(pieces, lambda t: t != "")


def normalize_punctuation(text: Column) -> Column:
    """Drop double quotes; pad ' . ( ) ! ? with spaces; colon, semicolon and comma become spaces; lower case."""
    no_quotes = F.regexp_replace(text, '"', "")
    padded = F.regexp_replace(no_quotes, r"(['.()!?])", " $1 ")
    return F.lower(F.translate(padded, ":;,", "   "))


def char_ids(text: Column, length: int = 1014, offset: int = 2, alphabet: str = CHAR_ALPHABET) -> Column:
    """First `length` characters, reversed and lower-cased, as alphabet positions + offset (0 unknown), padded with 0."""
    head = F.lower(F.reverse(F.substring(text, 1, length)))
    chars = F.split(head, "")
    ids = F.transform(chars, lambda c: F.when(c == "", F.lit(0)).otherwise(
        F.when(F.instr(F.lit(alphabet), c) > 0, F.instr(F.lit(alphabet), c) + (offset - 1)).otherwise(F.lit(0))
    ))
    ids = F.filter(ids, lambda x: x.isNotNull())
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(ids), F.lit(0)))
    return F.slice(F.concat(ids, pad), 1, length).cast("array<int>")


def word_bigrams(toks: Column) -> Column:
    """Consecutive token pairs joined by one space (empty for fewer than two tokens)."""
    n = F.size(toks)
    idx = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.concat(F.element_at(toks, i), F.lit(" "), F.element_at(toks, i + 1)))


def polarity(stars: Column) -> Column:
    """0 below 3 stars, 1 above 3, -1 otherwise (3 or NULL)."""
    return F.when(stars < 3, 0).when(stars > 3, 1).otherwise(-1)
