"""Price text parsing and tick validation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent, after trimming and removing
# thousands-separator commas. Checked before casting so that Java-only forms
# such as "1.5d", hexadecimal or "Infinity" are not taken as prices.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def price_number(text: str | Column) -> Column:
    """Price text as a double: finite and above 0, else null."""
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.translate(F.trim(c), ",", "")
    value = F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))
    # Checked as an element, so that the text is parsed once.
    return F.get(F.filter(F.array(value), lambda v: (v > 0) & (v < F.lit(float("inf")))), F.lit(0))


def normal_coin(coin: str | Column) -> Column:
    """Ticker trimmed and upper-cased; null when empty."""
    c = F.col(coin) if isinstance(coin, str) else coin
    t = F.upper(F.trim(c))
    return F.when(F.length(t) > 0, t)
