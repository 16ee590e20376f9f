"""Person ID cleaning and check-digit audit."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Weights of the first seven digits of an 8-digit person ID, from the left.
CHECK_WEIGHTS = (4, 5, 6, 7, 8, 9, 2)

PLACEHOLDER_ID = "1.111.111-1"


def clean_id(col: Column | str) -> Column:
    """Person ID as an integer: blanks, dots and hyphens dropped, 1-18 digits kept, else NULL.

    Leading zeros drop with the integer cast, so '01234567' becomes 1234567.
    """
    stripped = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[\s.\-]", "")
    return F.when(stripped.rlike(r"^[0-9]{1,18}$"), stripped.try_cast("bigint")).cast("bigint")


def id_verdict(cedula_id: Column | str, weights: tuple[int, ...] = CHECK_WEIGHTS) -> Column:
    """'valid', 'wrong_digit' or 'malformed' for a cleaned integer ID.

    Valid IDs have exactly len(weights) + 1 digits; the last one equals
    (10 - s mod 10) mod 10, with s the weighted sum of the others.
    """
    c = F.col(cedula_id) if isinstance(cedula_id, str) else cedula_id
    digits = c.cast("string")
    n = len(weights) + 1
    weighted = sum(F.substring(digits, i + 1, 1).cast("int") * w for i, w in enumerate(weights))
    expected = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    last = F.substring(digits, n, 1).cast("int")
    return (F.when(c.isNull() | (F.length(digits) != n), F.lit("malformed"))
            .when(last == expected, F.lit("valid"))
            .otherwise(F.lit("wrong_digit")))
