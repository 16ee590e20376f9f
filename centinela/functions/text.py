"""Text keys for joins and address texts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accented vowels folded when building join keys, and their plain forms.
ACCENTED = "áéíóú"
PLAIN = "aeiou"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: Column | str) -> Column:
    """Join key: trimmed, lower case, á é í ó ú folded, inner blank runs collapsed to one space.

    Other characters (ñ, ü included) are kept. NULL stays NULL; the mapping is idempotent.
    """
    lowered = F.lower(F.trim(_c(col)))
    return F.regexp_replace(F.translate(lowered, ACCENTED, PLAIN), r" {2,}", " ")


def plain_text(col: Column | str) -> Column:
    """Trimmed, blank runs as one space, lower case, á é í ó ú ü ñ without their marks; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(_c(col), r"\s+", " "))
    return F.nullif(F.translate(F.lower(spaced), ACCENTED + "üñ", PLAIN + "un"), F.lit(""))


def door_text(num_puerta: Column | str) -> Column:
    """Door number as a whole number without decimals, or 'S/N' when missing."""
    n = _c(num_puerta)
    return F.coalesce(F.floor(n).cast("bigint").cast("string"), F.lit("S/N"))


def street_with_door(nombre_via: Column | str, num_puerta: Column | str, letra_puerta: Column | str) -> Column:
    """'street door' followed directly by the trimmed door letter (nothing when NULL)."""
    return F.concat(F.trim(_c(nombre_via)), F.lit(" "), door_text(num_puerta),
                    F.coalesce(F.trim(_c(letra_puerta)), F.lit("")))


def full_address(nombre_via, num_puerta, letra_puerta, localidad, departamento) -> Column:
    """'street door[letter], locality, department' — the geocoding key of an address entry."""
    return F.concat(street_with_door(nombre_via, num_puerta, letra_puerta), F.lit(", "),
                    F.trim(_c(localidad)), F.lit(", "), F.trim(_c(departamento)))


def sanitize_name(name: str) -> str:
    """Column name safe for lake tables: each run of space , ; { } ( ) newline tab = becomes '_'."""
    import re
    return re.sub(r"[ ,;{}()\n\t=]+", "_", name)
