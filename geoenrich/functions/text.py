"""Text folding used to build join keys, and name splitting.

Transliteration maps Latin letters to ASCII. The single-letter part of the
map is derived by rule: every letter of the Latin-1 Supplement, Latin
Extended-A/B and Latin Extended Additional blocks whose canonical
decomposition is an ASCII letter plus accents maps to that letter. Letters
without such a decomposition are listed explicitly below.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters (and the typographic apostrophe) whose ASCII spelling is not given
# by Unicode decomposition: ligatures, sharp s, stroked and barred letters.
SPECIAL_LATIN: dict[str, str] = {
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "ẞ": "SS",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ł": "L", "ł": "l", "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t",
    "Þ": "TH", "þ": "th", "Ĳ": "IJ", "ĳ": "ij", "Ŋ": "NG", "ŋ": "ng",
    "Ŀ": "L", "ŀ": "l", "ſ": "s",
    "’": "'",
}

# Code-point ranges of the Latin letter blocks that the rule covers.
LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _latin_map() -> dict[str, str]:
    mapping: dict[str, str] = {}
    for lo, hi in LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if not ch.isalpha():
                continue
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
            if base and base.isalpha():
                mapping[ch] = base
    mapping.update(SPECIAL_LATIN)
    return mapping


LATIN_TO_ASCII: dict[str, str] = _latin_map()
# One-to-one part, applied with a single translate().
# Combining marks come last in the list, where translate() has nothing to put for them and drops them.
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
TRANSLATE_FROM = "".join(k for k, v in LATIN_TO_ASCII.items() if len(v) == 1) + COMBINING_MARKS
TRANSLATE_TO = "".join(v for v in LATIN_TO_ASCII.values() if len(v) == 1)
# One-to-many part, applied with replace() before the translate.
MULTI_LETTER = tuple((k, v) for k, v in LATIN_TO_ASCII.items() if len(v) > 1)

# Unicode white space as Python's str.split() sees it (Java's \s with the
# UNICODE_CHARACTER_CLASS flag misses the four information separators).
WHITESPACE_CLASS = r"\s\x{1c}-\x{1f}"
TOKEN_PATTERN = r"(?U)[^" + WHITESPACE_CLASS + r"]+"


def transliterate(col: Column) -> Column:
    """Latin letters to ASCII; every other character is kept."""
    out = col
    for src, dst in MULTI_LETTER:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, TRANSLATE_FROM, TRANSLATE_TO)


def fold_place(col: Column, null_key: str) -> Column:
    """Matching key of a place name.

    Lower-case, each ``-`` to a space, then Latin letters to ASCII. Nothing is
    trimmed. A NULL name folds to ``null_key`` (``"none"`` for towns, ``""``
    for localities and area labels), so missing names match each other.
    """
    folded = transliterate(F.replace(F.lower(col), F.lit("-"), F.lit(" ")))
    return F.coalesce(folded, F.lit(null_key))


def fold_first_name(col: Column) -> Column:
    """First-name lookup key: Latin letters to ASCII, then lower-case. NULL stays NULL."""
    return F.lower(transliterate(col))


def name_tokens(col: Column) -> Column:
    """White-space separated tokens of a text, leading and trailing space ignored."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def split_full_name(col: Column) -> tuple[Column, Column, Column]:
    """First, second and third token of a full name: title, first name, last name.

    Missing tokens are NULL and tokens after the third are dropped.
    """
    tokens = name_tokens(col)
    return F.get(tokens, 0), F.get(tokens, 1), F.get(tokens, 2)


def loader_column_name(col: Column) -> Column:
    """Column name as the CSV loader stores it: the header lower-cased."""
    return F.lower(col)


def geocoder_column_name(col: Column) -> Column:
    """Stricter name: lower-cased, each character outside a-z and 0-9 becomes ``_``."""
    return F.regexp_replace(F.lower(col), "[^a-z0-9]", "_")


def normalize_name(name: str) -> str:
    """Python twin of :func:`geocoder_column_name`, for binding role names to columns."""
    return "".join(c if ("a" <= c <= "z" or "0" <= c <= "9") else "_" for c in name.lower())
