"""Column expressions shared by the operators.

All but :func:`fixed_decimals` are built from Spark's own functions, so
they run inside whole-stage code generation with no Python on the
executors.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, signed: bool = False, trim: bool = True) -> Column:
    """Text as bigint when it is a whole decimal number, else NULL.

    Blanks at both ends are removed first when ``trim`` is set. Digits only,
    with an optional leading sign when ``signed``; ``3.0``, ``1e3`` and empty
    text are not whole numbers.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def hex_digest(*parts: Column | str, sep: str = ":") -> Column:
    """Lowercase hex MD5 of the UTF-8 text of ``parts`` joined by ``sep``.

    Numbers are written in decimal, so ``hex_digest(lit(42), user, visit)``
    hashes text like ``42:17:1005``.
    """
    return F.md5(F.concat_ws(sep, *[_col(p).cast("string") for p in parts]))


def unsigned_prefix(digest: Column, hex_digits: int = 8) -> Column:
    """The first ``hex_digits`` hex digits of a digest as an unsigned bigint."""
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")


def placeholder_price(product_id: Column | str, seed: int = 42) -> Column:
    """A stable display price from 100 to 2,000 in steps of 10.

    ``(10 + h mod 191) * 10`` with ``h`` the first 8 hex digits of the MD5
    of ``"<seed>:<product_id>"``.
    """
    h = unsigned_prefix(hex_digest(F.lit(seed), _col(product_id)))
    return ((F.lit(10) + F.pmod(h, F.lit(191))) * 10).cast("int")


def fixed_decimals(x: Column | str, digits: int = 8) -> Column:
    """A double written with exactly ``digits`` decimals, half to even.

    Rounding is on the exact binary value of the double, so 1/512 gives
    ``0.00195312``. Spark's ``format_string`` and ``bround`` round the
    shortest decimal form instead, which differs on ties, so this one
    formatter runs as an Arrow-batched pandas UDF.
    """
    spec = f".{digits}f"

    @F.pandas_udf("string")
    def _format(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else format(float(v), spec))

    return _format(_col(x))
