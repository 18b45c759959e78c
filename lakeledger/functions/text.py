"""Text cleansing rules: plain text, person names, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "no value", compared case-sensitively after trimming spaces.
SENTINELS = ["", "N/A", "NA", "null", "nan"]

# A run of Unicode letters or digits, or a run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
# Shape of a well-formed address: ASCII local@domain.tld, a TLD of two or more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+[.][a-zA-Z]{2,}\z"
# A cleaned phone number: '+' and 10 to 15 digits.
PHONE_PATTERN = r"^\+[0-9]{10,15}\z"


def trim_spaces(c: Column) -> Column:
    """Trim U+0020 spaces at both ends (Spark's trim removes no other blank)."""
    return F.trim(c)


def is_sentinel(c: Column) -> Column:
    return trim_spaces(c).isin(SENTINELS)


def clean_text(c: Column) -> Column:
    """Trimmed text; a sentinel gives NULL."""
    t = trim_spaces(c)
    return F.when(~t.isin(SENTINELS), t)


def clean_name(c: Column) -> Column:
    """Text rule, whitespace runs collapsed, each run of letters and digits capitalised.

    Unlike ``initcap``, a word starts after any character that is not a letter
    or digit, so ``o'BRIEN-díaz`` becomes ``O'Brien-Díaz``.
    """
    collapsed = F.regexp_replace(clean_text(c), r"\s+", " ")
    pieces = F.regexp_extract_all(collapsed, F.lit(_WORD_OR_GAP), 1)
    capitalised = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{Nd}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(collapsed.isNotNull(), F.array_join(capitalised, ""))


def clean_email(c: Column) -> Column:
    """Lower-cased, whitespace and '#' removed, '@' runs collapsed, edge dots stripped.

    A sentinel gives NULL; malformed addresses are kept and flagged by
    :func:`is_valid_email`.
    """
    t = trim_spaces(c)
    e = F.regexp_replace(F.lower(t), r"\s+", "")
    e = F.regexp_replace(e, "#", "")
    e = F.regexp_replace(e, "@+", "@")
    return F.when(~t.isin(SENTINELS), F.btrim(e, F.lit(".")))


def is_valid_email(e: Column) -> Column:
    """True for an address of the shape of EMAIL_PATTERN that does not begin with a dot; NULL is not valid."""
    return F.coalesce(e.rlike(EMAIL_PATTERN) & ~e.startswith("."), F.lit(False))


def clean_phone(c: Column) -> Column:
    """Whitespace, '-', '(' and ')' removed; kept only as '+' and 10 to 15 digits."""
    t = trim_spaces(c)
    p = F.regexp_replace(t, r"[\s\-()]", "")
    return F.when(~t.isin(SENTINELS) & p.rlike(PHONE_PATTERN), p)
