"""Profiling jobs over the staging tables and the raw records.

Per-column statistics of one table are computed in a single aggregate pass
(one ``count_if`` per column and token) and then unpivoted, so profiling a
table costs one scan however many columns it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import dates, numbers, text
from lakeledger.functions.text import trim_spaces
from lakeledger.operators.lookup import normalize_labels
from lakeledger.plans.silver import LABEL_COLUMNS
from lakeledger.schemas import CREDIT_SCHEMA, ENGAGEMENT_SCHEMA, STAGING_COLUMNS

# Placeholder tokens looked for by exact match (no trimming, case-sensitive); NULL is profiled too.
PLACEHOLDER_TOKENS = ["", " ", "N/A", "NA", "null", "nan"]

# Categorical staging columns whose vocabularies are listed.
CATEGORICAL_COLUMNS = {
    "stg_customers": ["gender", "nationality", "city", "country", "status", "kyc_status", "customer_segment"],
    "stg_accounts": ["account_type", "currency", "status"],
    "stg_loans": ["type", "status", "collateral_type"],
    "stg_transactions": ["currency", "type", "category", "channel", "status"],
}

# Numeric staging columns checked for values that do not read as numbers.
NUMERIC_COLUMNS = {
    "stg_customers": ["lat", "lon", "risk_score"],
    "stg_accounts": ["balance", "credit_limit", "interest_rate"],
    "stg_loans": ["principal", "outstanding_balance", "interest_rate", "term_months", "monthly_payment",
                  "days_past_due"],
    "stg_transactions": ["amount"],
}

# An optionally signed decimal with optional exponent, after removing surrounding whitespace.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _unpivot_struct_rows(df: DataFrame, rows: list) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        cols = STAGING_COLUMNS[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"n{i}").cast("long").alias("null_count"), F.col("_rows").cast("long").alias("row_count"))
                for i, c in enumerate(cols)]
        part = _unpivot_struct_rows(agg, rows)
        out = part if out is None else out.unionByName(part)
    return out


def profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        cols = STAGING_COLUMNS[name]
        types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit(i + 1).alias("position"), F.lit(types[c]).alias("data_type"),
                         F.col(f"n{i}").cast("long").alias("non_null_count"),
                         F.col("_rows").cast("long").alias("row_count"))
                for i, c in enumerate(cols)]
        part = _unpivot_struct_rows(agg, rows)
        out = part if out is None else out.unionByName(part)
    return out


def profile_sentinels(tables: dict[str, DataFrame]) -> DataFrame:
    """Placeholder tokens per column by exact match, NULL included as its own token.

    Each table is unpivoted to (column, value) pairs, only the pairs holding a
    token survive the filter, and they are counted per (column, token) with a
    map-side combined aggregate.
    """
    out = None
    for name, df in tables.items():
        cols = STAGING_COLUMNS[name]
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in cols])).alias("p"))
        hits = pairs.where(F.col("p.token").isNull() | F.col("p.token").isin(PLACEHOLDER_TOKENS))
        part = hits.groupBy(F.lit(name).alias("table_name"), "p.column_name", "p.token").agg(
            F.count(F.lit(1)).cast("long").alias("occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


def replace_sentinels(stg_customers: DataFrame) -> DataFrame:
    """Exact placeholder texts become NULL in every column but customer_id."""
    cols = STAGING_COLUMNS["stg_customers"]
    return stg_customers.select(
        "customer_id",
        *[F.when(~F.col(c).isin(PLACEHOLDER_TOKENS) | F.col(c).isNull(), F.col(c)).alias(c) for c in cols[1:]],
    )


def profile_distinct_values(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, cols in CATEGORICAL_COLUMNS.items():
        df = tables[name]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text.trim_spaces(F.col(c)).alias("value"))
                                     for c in cols])).alias("p")
        part = df.select(pairs).groupBy(F.lit(name).alias("table_name"), "p.column_name", "p.value").agg(
            F.count(F.lit(1)).cast("long").alias("occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


# Leading and trailing whitespace, Unicode blanks such as the no-break space included.
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def reads_as_number(c):
    return F.regexp_replace(c, _EDGE_BLANKS, "").rlike(NUMBER_TEXT)


def number_or_null(c):
    stripped = F.regexp_replace(c, _EDGE_BLANKS, "")
    return F.when(stripped.rlike(NUMBER_TEXT), stripped.try_cast("double"))


def profile_non_numeric(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, cols in NUMERIC_COLUMNS.items():
        df = tables[name]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                     for c in cols])).alias("p")
        bad = df.select(pairs).where(F.col("p.raw_value").isNull() | ~reads_as_number(F.col("p.raw_value")))
        part = bad.groupBy(F.lit(name).alias("table_name"), "p.column_name", "p.raw_value").agg(
            F.count(F.lit(1)).cast("long").alias("occurrences"))
        out = part if out is None else out.unionByName(part)
    return out


def _coordinates(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select("customer_id", number_or_null(F.col("lat")).alias("lat"),
                                number_or_null(F.col("lon")).alias("lon"))


def profile_coordinates(stg_customers: DataFrame) -> DataFrame:
    c = _coordinates(stg_customers)
    out_of_range = ~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180)
    return c.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("lat").isNull()).cast("long").alias("null_lat"),
        F.count_if(F.col("lon").isNull()).cast("long").alias("null_lon"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).cast("long").alias("out_of_range"),
    )


def flag_valid_coordinates(stg_customers: DataFrame) -> DataFrame:
    c = _coordinates(stg_customers)
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return c.select("customer_id", "lat", "lon", F.coalesce(valid, F.lit(False)).alias("geo_valid"))


def profile_email_domains(stg_customers: DataFrame) -> DataFrame:
    email = F.col("email")
    domain = F.when(F.instr(email, "@") > 0, F.lower(F.get(F.split(email, "@", -1), 1)))
    return stg_customers.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).cast("long").alias("customers"))


def sample_matching_rows(stg_customers: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the n customers with two or more '@' whose MD5 of customer_id is smallest."""
    hits = stg_customers.where(F.regexp_count(F.col("email"), F.lit("@")) >= 2)
    return hits.orderBy(F.md5(F.col("customer_id")).asc_nulls_last()).limit(n).select("customer_id", "email")


def clean_customer_contacts(stg_customers: DataFrame) -> DataFrame:
    email = text.clean_email(F.col("email"))
    return stg_customers.select(
        "customer_id",
        text.clean_name(F.col("first_name")).alias("first_name"),
        text.clean_name(F.col("last_name")).alias("last_name"),
        email.alias("email"),
        text.is_valid_email(email).alias("is_email_valid"),
        text.clean_phone(F.col("phone_number")).alias("phone_number"),
        *[text.clean_text(F.col(c)).alias(c) for c in ["address", "gender", "nationality", "relationship_manager"]],
    )


# -- value-level parses: (field, raw_value, value) over every distinct raw text ----------------

def _field_values(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct non-NULL (field, raw_value) pairs from (field, table, column) sources."""
    out = None
    for field, df, column in sources:
        part = df.select(F.lit(field).alias("field"), F.col(column).alias("raw_value")).where(
            F.col("raw_value").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _credit(stg_customers):
    return stg_customers.select(F.from_json("credit_info", CREDIT_SCHEMA).alias("o")).select("o.*")


def _engagement(stg_customers):
    return stg_customers.select(F.from_json("digital_engagement", ENGAGEMENT_SCHEMA).alias("o")).select("o.*")


def parse_money_values(tables: dict[str, DataFrame]) -> DataFrame:
    a, l, t, cu = tables["stg_accounts"], tables["stg_loans"], tables["stg_transactions"], tables["stg_customers"]
    credit = _credit(cu)
    values = _field_values([("balance", a, "balance"), ("credit_limit", a, "credit_limit"),
                            ("principal", l, "principal"), ("outstanding_balance", l, "outstanding_balance"),
                            ("monthly_payment", l, "monthly_payment"), ("amount", t, "amount"),
                            ("total_limit", credit, "total_limit"), ("total_used", credit, "total_used")])
    return values.select("field", "raw_value", numbers.parse_money(F.col("raw_value")).alias("value"))


# Grammar and inclusive range of each numeric field.
NUMBER_FIELDS = {
    "lat": ("signed", -90, 90), "lon": ("signed", -180, 180), "risk_score": ("signed", 0, 100),
    "utilization_pct": ("signed", 0, 100), "interest_rate": ("signed", 0, 100),
    "credit_score": ("integer", 350, 850), "num_credit_accounts": ("integer", None, None),
    "oldest_account_age_months": ("integer", None, None), "late_payments_12m": ("integer", None, None),
    "inquiries_6m": ("integer", None, None), "term_months": ("integer", None, None),
    "days_past_due": ("integer", None, None), "avg_monthly_logins": ("unsigned", None, None),
}


def parse_number_values(tables: dict[str, DataFrame]) -> DataFrame:
    cu, a, l = tables["stg_customers"], tables["stg_accounts"], tables["stg_loans"]
    credit, eng = _credit(cu), _engagement(cu)
    values = _field_values([
        ("lat", cu, "lat"), ("lon", cu, "lon"), ("risk_score", cu, "risk_score"),
        ("utilization_pct", credit, "utilization_pct"), ("interest_rate", a, "interest_rate"),
        ("interest_rate", l, "interest_rate"), ("credit_score", credit, "credit_score"),
        ("num_credit_accounts", credit, "num_credit_accounts"),
        ("oldest_account_age_months", credit, "oldest_account_age_months"),
        ("late_payments_12m", credit, "late_payments_12m"), ("inquiries_6m", credit, "inquiries_6m"),
        ("term_months", l, "term_months"), ("days_past_due", l, "days_past_due"),
        ("avg_monthly_logins", eng, "avg_monthly_logins"),
    ])
    raw = F.col("raw_value")
    value = None
    for field, (grammar, lo, hi) in NUMBER_FIELDS.items():
        parsed = numbers.parse_number(raw, grammar, lo, hi).cast("decimal(18,8)")
        value = F.when(F.col("field") == field, parsed) if value is None else value.when(F.col("field") == field, parsed)
    return values.select("field", "raw_value", value.alias("value"))


def parse_date_values(tables: dict[str, DataFrame]) -> DataFrame:
    cu, a, l, t = tables["stg_customers"], tables["stg_accounts"], tables["stg_loans"], tables["stg_transactions"]
    values = _field_values([("date_of_birth", cu, "date_of_birth"), ("registration_date", cu, "registration_date"),
                            ("last_login_date", _engagement(cu), "last_login_date"), ("opened_date", a, "opened_date"),
                            ("start_date", l, "start_date"), ("end_date", l, "end_date"), ("date", t, "date")])
    return values.select("field", "raw_value", dates.parse_date(F.col("raw_value")).alias("value"))


BOOLEAN_FIELDS = ["bankruptcy_flag", "mobile_app_registered", "web_banking_registered",
                  "push_notifications", "paperless_statements"]


def parse_boolean_values(tables: dict[str, DataFrame]) -> DataFrame:
    cu = tables["stg_customers"]
    credit, eng = _credit(cu), _engagement(cu)
    values = _field_values([("bankruptcy_flag", credit, "bankruptcy_flag")]
                           + [(f, eng, f) for f in BOOLEAN_FIELDS[1:]])
    return values.select("field", "raw_value", numbers.parse_boolean(F.col("raw_value")).alias("value"))


def unmapped_label_suggestions(tables: dict[str, DataFrame], maps: DataFrame) -> DataFrame:
    """Labels that no lookup maps, how often they occur, and the closest value that the lookup knows.

    Closeness is the number of single-character edits to a raw or normalised spelling, ignoring case; among equally
    close values the first in binary order is suggested.
    """
    seen = [tables[table].select(F.lit(lookup).alias("lookup_name"), trim_spaces(F.col(column)).alias("value"))
            for table, mapping in LABEL_COLUMNS.items() for column, lookup in mapping.items()]
    values = reduce(DataFrame.unionByName, seen).where(~F.col("value").isin(numbers.SENTINELS))
    counted = values.groupBy("lookup_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    mapped = maps.select("lookup_name", F.col("raw_key").alias("key")).distinct()
    known = maps.select("lookup_name", F.col("normalized_value").alias("value")).distinct()
    unmapped = counted.join(known, ["lookup_name", "value"], "left_anti").withColumn("key", F.lower("value")).join(
        mapped, ["lookup_name", "key"], "left_anti")
    spellings = maps.select("lookup_name", F.explode(F.array("raw_key", F.lower("normalized_value"))).alias("spelling"),
                            F.col("normalized_value").alias("suggestion"))
    distance = F.levenshtein("key", "spelling")
    nearest = F.min(F.when(distance.isNotNull(), F.struct(distance.alias("distance"), "suggestion")))
    return unmapped.join(spellings, "lookup_name", "left").groupBy("lookup_name", "value", "occurrences").agg(
        nearest.alias("nearest")).select("lookup_name", "value", "occurrences", "nearest.suggestion", "nearest.distance")


def normalize_label_values(tables: dict[str, DataFrame], maps: DataFrame) -> DataFrame:
    """Every distinct raw label of the mapped staging columns with its normalised value."""
    out = None
    for table, mapping in LABEL_COLUMNS.items():
        for column, lookup in mapping.items():
            raw = tables[table].select(F.col(column).alias("raw_value")).where(F.col("raw_value").isNotNull()).distinct()
            mapped = normalize_labels(raw.withColumn("normalized_value", F.col("raw_value")), maps,
                                      {"normalized_value": lookup})
            part = mapped.select(F.lit(lookup).alias("lookup_name"), "raw_value", "normalized_value")
            out = part if out is None else out.unionByName(part)
    return out
