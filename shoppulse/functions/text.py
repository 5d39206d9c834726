"""Text helpers: phone masking, amounts, keyword tokens, dimension values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seven asterisks follow the first four characters of a masked phone.
PHONE_MASK = "*******"
PHONE_KEEP = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(tel) -> Column:
    """First four characters (fewer if shorter) followed by seven asterisks.

    Counts characters, not bytes; NULL stays NULL; nothing is trimmed.
    """
    tel = _col(tel)
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_MASK)))


def parse_amount(text, precision: int = 16, scale: int = 2) -> Column:
    """Amount text without surrounding spaces read as a decimal; NULL if not a number."""
    return F.trim(_col(text)).try_cast(f"decimal({precision},{scale})")


def normalize_value(c) -> Column:
    """Dimension value with surrounding spaces removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def tokens(text) -> Column:
    """Lower-cased space-separated tokens; runs of spaces separate like one."""
    return F.filter(F.split(F.lower(_col(text)), " +"), lambda t: t != F.lit(""))


def matches_keyword(name, keyword: str) -> Column:
    """Every term of the keyword equals some token of name; an empty keyword matches all.

    Whole tokens only: 'old' does not match 'gold'.
    """
    terms = tokens(F.lit(keyword or ""))
    name_tokens = tokens(name)
    return F.forall(terms, lambda t: F.coalesce(F.array_contains(name_tokens, t), F.lit(False)))
