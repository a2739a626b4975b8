"""Expressions on geographic codes and recipient keys.  All codes are text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal-code ranges of city boroughs folded into the city commune, as
# (first postal code, last postal code, city commune code).
BOROUGH_RANGES = (
    ("13001", "13016", "13055"),  # Marseille
    ("69001", "69009", "69123"),  # Lyon
)
# Every postal code starting with this prefix belongs to this commune (Paris).
PREFIX_CITY = ("75", "75056")

# Overseas letter prefixes of district commune codes and the INSEE prefix
# they stand for: ZZ, ZN, ZP, ZX are 98; ZA to ZD, ZM, ZS are 97.
OVERSEAS_98 = "^Z[ZNPX]"
OVERSEAS_97 = "^Z[ABCDMS]"


def keep_right(col: Column, width: int) -> Column:
    """Left-pad with zeros, and keep the rightmost ``width`` characters.

    Unlike ``lpad`` a too-long code keeps its right end: ``971`` gives ``71``.
    """
    return F.right(F.concat(F.lit("0" * width), col), F.lit(width))


def fold_city_commune(code_postal: Column, code_commune: Column) -> Column:
    """Commune code with city boroughs folded into their city."""
    expr = None
    for low, high, city in BOROUGH_RANGES:
        cond = (code_postal >= F.lit(low)) & (code_postal <= F.lit(high))
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    prefix, city = PREFIX_CITY
    return expr.when(code_postal.startswith(prefix), F.lit(city)).otherwise(code_commune)


def remap_overseas(code: Column) -> Column:
    """Replace an overseas letter prefix of a commune code by its INSEE digits."""
    return F.regexp_replace(F.regexp_replace(code, OVERSEAS_98, "98"), OVERSEAS_97, "97")


def parent_area(code: Column) -> Column:
    """Department of an area key: 2 characters below ``'97'``, else 3."""
    return F.when(code < F.lit("97"), F.substring(code, 1, 2)).otherwise(F.substring(code, 1, 3))


def outside_mainland(zip_code: Column) -> Column:
    """True for postal codes ordered before ``'01'`` or after ``'97'`` (byte order).

    ``00000``, ``97100``, ``99999`` and the empty string qualify; NULL does not.
    """
    return (zip_code < F.lit("01")) | (zip_code > F.lit("97"))


def recipient_slug(nom: Column, prenom: Column) -> Column:
    """Pack key of a representative: ``NOM,Prenom`` with spaces as ``_``."""
    return F.concat(
        F.translate(F.coalesce(nom, F.lit("")), " ", "_"),
        F.lit(","),
        F.translate(F.coalesce(prenom, F.lit("")), " ", "_"),
    )


def key_kind(key: Column) -> Column:
    """``representative`` for keys with a comma, ``postal_code`` for five
    characters, else ``department``."""
    return (F.when(F.instr(key, ",") > 0, F.lit("representative"))
            .when(F.length(key) == 5, F.lit("postal_code"))
            .otherwise(F.lit("department")))


def slug_names(key: Column) -> tuple[Column, Column]:
    """Last and first name recovered from a representative key."""
    parts = F.split(F.translate(key, "_", " "), ",", -1)
    return F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
