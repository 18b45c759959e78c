"""Number, money and yes/no parsing rules.

Each rule checks the whole text against a grammar before converting, so a
value either conforms or becomes NULL; nothing raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.text import SENTINELS, trim_spaces

# Grammars applied to the space-trimmed text; \z so that a final line break does not pass.
UNSIGNED = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"
MONEY = r"^-?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?\z"

# Yes/no spellings, matched after trimming spaces and lower-casing.
TRUE_WORDS = ["true", "1", "si", "y", "yes"]
FALSE_WORDS = ["false", "0", "no", "n"]

_GRAMMARS = {"unsigned": UNSIGNED, "signed": SIGNED, "integer": INTEGER}


def parse_number(c: Column, grammar: str = "signed", lo=None, hi=None,
                 precision: int = 18, scale: int = 8) -> Column:
    """Text -> decimal(precision, scale) (or int for ``integer``), NULL unless it conforms.

    The range check uses the exact value; the result is rounded half away
    from zero once, straight from the text, and is NULL if it does not fit.
    """
    t = trim_spaces(c)
    conforms = t.rlike(_GRAMMARS[grammar])
    if grammar == "integer":
        value = t.try_cast("int")
        exact = value
    else:
        value = t.try_cast(f"decimal({precision},{scale})")
        exact = t.try_cast("decimal(38,18)")
    keep = conforms
    if lo is not None:
        keep = keep & (exact >= F.lit(lo))
    if hi is not None:
        keep = keep & (exact <= F.lit(hi))
    return F.when(keep, value)


def money_text(c: Column) -> Column:
    """Trimmed text without '$' or upper-case 'USD' (with its surrounding blanks), commas as dots."""
    stripped = F.regexp_replace(trim_spaces(c), r"\$|(\s*USD\s*)", "")
    return F.regexp_replace(stripped, ",", ".")


def parse_money(c: Column) -> Column:
    """Money text -> decimal(18,4): rounded half away from zero, NULL from 10^14 up."""
    m = money_text(c)
    return F.when(m.rlike(MONEY), m.try_cast("decimal(18,4)"))


def parse_boolean(c: Column) -> Column:
    """Yes/no text -> boolean; anything else NULL."""
    b = F.lower(trim_spaces(c))
    return F.when(b.isin(TRUE_WORDS), F.lit(True)).when(b.isin(FALSE_WORDS), F.lit(False))
