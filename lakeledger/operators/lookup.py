"""Label normalisation and currency conversion through small lookup tables.

The lookups are tiny, fixed vocabularies; they are joined by equality so the
planner broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run time),
with a shuffle join as the fallback if one ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import trim_spaces


def lookup_maps(label_map: DataFrame) -> DataFrame:
    """(lookup_name, raw_key, normalized_value): one row per lookup and lower-cased raw value.

    Raw values equal after lower-casing keep the target of the row with the
    smallest ``seq``, so joining a lookup never multiplies rows.
    """
    return label_map.groupBy("lookup_name", F.lower("raw_value").alias("raw_key")).agg(
        F.min_by("normalized_value", "seq").alias("normalized_value")
    )


def normalize_labels(df: DataFrame, maps: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace each column in ``mapping`` (column -> lookup name) by its normalised label.

    The value is trimmed of spaces and lower-cased to find its lookup row; when
    none matches, the trimmed value itself is kept.  NULL stays NULL.
    """
    out = df
    for column, lookup in mapping.items():
        key, value = f"_key_{column}", f"_label_{column}"
        lk = maps.where(F.col("lookup_name") == lookup).select(
            F.col("raw_key").alias(key), F.col("normalized_value").alias(value)
        )
        trimmed = trim_spaces(F.col(column))
        out = (
            out.join(lk, F.lower(trimmed) == F.col(key), "left")
            .withColumn(column, F.coalesce(F.col(value), trimmed))
            .drop(key, value)
        )
    return out


def convert_to_usd(df: DataFrame, rates: DataFrame, currency: str, amounts: dict[str, str]) -> DataFrame:
    """Add ``out = amount * usd_per_unit`` for each (out -> amount), exact decimal(28,10).

    The rate is the one whose currency code equals the currency trimmed of
    spaces and upper-cased; an unknown or missing currency gives NULL.
    """
    code, rate = f"_ccy_{currency}", f"_rate_{currency}"
    r = rates.select(F.col("currency_code").alias(code), F.col("usd_per_unit").cast("decimal(9,6)").alias(rate))
    out = df.join(r, F.upper(trim_spaces(F.col(currency))) == F.col(code), "left")
    for target, amount in amounts.items():
        out = out.withColumn(target, (F.col(amount) * F.col(rate)).cast("decimal(28,10)"))
    return out.drop(code, rate)


# The deduplicated lookups as SQL over label_map, used to cross-check lookup_maps.
LOOKUP_MAPS_SQL = """
SELECT lookup_name, lower(raw_value) AS raw_key, arg_min(normalized_value, seq) AS normalized_value
FROM label_map
GROUP BY lookup_name, lower(raw_value)"""
