"""Derived identities: e-mail addresses of representatives."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Representatives' addresses use the national assembly's domain.
DEFAULT_EMAIL_DOMAIN = "assemblee-nationale.fr"

# Letters with a stroke, which Unicode does not take apart into letter and accent.
STROKES = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T"}
# Latin letters up to U+024F that Unicode writes as a base letter and accents.
_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)} | STROKES
_BASES = {letter: base for letter, base in _BASES.items() if letter != base}
_FROM, _TO = "".join(_BASES), "".join(_BASES.values())
COMBINING_MARKS = r"\p{Mn}+"
# Ligatures written with two letters.
LIGATURES = (("œ", "oe"), ("Œ", "OE"), ("æ", "ae"), ("Æ", "AE"), ("ß", "ss"))


def strip_accents(col: Column) -> Column:
    """Replace accented letters by their base letters; ligatures by two letters."""
    out = F.regexp_replace(F.translate(col, _FROM, _TO), COMBINING_MARKS, "")
    for ligature, letters in LIGATURES:
        out = F.replace(out, F.lit(ligature), F.lit(letters))
    return out


def derive_email(prenom: Column, nom: Column, domain: str = DEFAULT_EMAIL_DOMAIN) -> Column:
    """``first.last@domain`` in lower case, without spaces or accents.

    Hyphens and apostrophes stay.  A NULL name gives NULL.
    """
    def part(c: Column) -> Column:
        return F.replace(strip_accents(c), F.lit(" "), F.lit(""))

    return F.lower(F.concat(part(prenom), F.lit("."), part(nom), F.lit("@" + domain)))
