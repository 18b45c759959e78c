"""Jobs over the raw records: validation, versions, duplicates and JSON paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.bands import dpd_bucket
from lakeledger.functions.json import json_kind, parse_object
from lakeledger.functions.numbers import parse_number
from lakeledger.functions.text import trim_spaces
from lakeledger.operators.ranking import rank_in_groups
from lakeledger.operators.sequence import arrival_ids
from lakeledger.plans.staging import child_candidates, parse_bronze
from lakeledger.schemas import CHILD_ARRAYS, STAGING_KEYS
from lakeledger.storage import store

ENTITIES = {"stg_accounts": "account", "stg_loans": "loan", "stg_transactions": "transaction"}


def _judged(landed: DataFrame) -> DataFrame:
    id_only = T.StructType([T.StructField("customer_id", T.StringType())])
    read = landed.select("*", parse_object(F.col("data"), id_only).alias("_raw"))
    # Only rows that are no objects are read again, to tell what they are.
    kind = F.when(F.col("_raw").isNotNull(), F.lit("object")).otherwise(json_kind(F.col("data")))
    cid = F.col("_raw.customer_id")
    reason = (
        F.when(kind.isNull(), F.lit("not_json"))
        .when(kind != "object", F.lit("not_object"))
        .when(cid.isNull() | (trim_spaces(cid) == ""), F.lit("no_customer_id"))
    )
    return read.withColumn("reason", reason).drop("_raw")


def valid_records(landed: DataFrame) -> DataFrame:
    """The landed rows that are usable customer objects, passed on unchanged."""
    return _judged(landed).where(F.col("reason").isNull()).drop("reason")


def validation_reasons(landed: DataFrame) -> DataFrame:
    """Landed rows that are not usable customer objects, with the first failing reason.

    Distinct rows only: the (few) failing rows are de-duplicated after the
    filter, so the full record texts are never shuffled.
    """
    flagged = _judged(landed.select("file_name", "record_pos", "arrived_at", "data"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(
        ["file_name", "record_pos", "arrived_at", "data"]).select("file_name", "record_pos", "arrived_at", "reason")


def key_candidates(parsed: DataFrame) -> DataFrame:
    """(entity, key, id): customer ids of object records and every child element with a key."""
    customers = parsed.where("is_object").select(
        F.lit("customer").alias("entity"), F.col("record.customer_id").alias("key"), "id")
    out = customers
    for table in CHILD_ARRAYS:
        kids = child_candidates(parsed, table).select(
            F.lit(ENTITIES[table]).alias("entity"), F.col(STAGING_KEYS[table]).alias("key"), "id")
        out = out.unionByName(kids)
    return out


def profile_duplicates(parsed: DataFrame) -> DataFrame:
    """Rows, different keys and surplus rows of every entity, also of one without any."""
    per_key = key_candidates(parsed).groupBy("entity", "key").agg(F.count(F.lit(1)).alias("n"))
    none = parsed.sparkSession.createDataFrame([(e, None, None) for e in ("customer", *ENTITIES.values())], "entity string, key string, n long")
    return per_key.unionByName(none).groupBy("entity").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count("n").cast("long").alias("distinct_keys"),
    ).withColumn("extra_rows", F.col("total_rows") - F.col("distinct_keys"))


def duplicate_key_report(parsed: DataFrame) -> DataFrame:
    """Keys seen at least twice, with their occurrences and the number of records holding them.

    Counted in two grouped steps, (entity, key, record) then (entity, key),
    rather than with a DISTINCT aggregate: the first step spreads a key held
    by many records over many reducers, and the second combines map-side.
    """
    per_record = key_candidates(parsed).groupBy("entity", "key", "id").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_record.groupBy("entity", "key").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("records"))
    return per_key.where("occurrences >= 2")


def customer_version_history(parsed: DataFrame) -> DataFrame:
    """Every received version of each customer, ranked by bronze id without a per-customer sort."""
    versions = parsed.where(F.col("is_object") & F.col("record.customer_id").isNotNull()).select(
        F.col("id").alias("bronze_id"), F.col("record.customer_id").alias("customer_id"),
        F.col("record.status").alias("status"))
    ranked = rank_in_groups(versions, "customer_id", "bronze_id", "version", "versions")
    return ranked.select(
        "bronze_id", "customer_id", F.col("version").cast("int").alias("version"), "versions",
        (F.col("version") == F.col("versions")).alias("is_latest"), "status")


def loan_delinquency_transitions(landed: DataFrame) -> DataFrame:
    """How often loans move from one days-past-due band to another between one received version and the next.

    A re-delivered record counts once, and of the elements with one loan_id in a record only the last.  Versions
    are numbered and each is joined to the one after it, so no task needs all versions of a loan.
    """
    # The record's place and the digest of its text stand for the record: equal for copies, and small to shuffle.
    place = F.struct("arrived_at", "file_name", "record_pos", F.sha2("data", 256).alias("digest"))
    loans = child_candidates(parse_bronze(landed.select(place.alias("id"), "data")), "stg_loans")
    # Stored, as numbering reads them several times and would parse the records each time.
    versions = store(loans.groupBy("id", "loan_id").agg(F.max_by(F.struct("days_past_due"), "pos").alias("last")).select(
        "id.arrived_at", "id.file_name", "id.record_pos", "loan_id",
        dpd_bucket(parse_number(F.col("last.days_past_due"), "integer")).alias("bucket")))
    numbered = store(rank_in_groups(arrival_ids(versions), "loan_id", "id", "version").select("loan_id", "version", "bucket"))
    later = numbered.select("loan_id", (F.col("version") - 1).alias("version"), F.col("bucket").alias("to_bucket"))
    moves = numbered.withColumnRenamed("bucket", "from_bucket").join(later, ["loan_id", "version"])
    per_loan = moves.groupBy("from_bucket", "to_bucket", "loan_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_loan.groupBy("from_bucket", "to_bucket").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).cast("long").alias("loans"))
    all_from = F.sum("transitions").over(Window.partitionBy("from_bucket"))  # at most one row per pair of bands
    return counts.withColumn("transition_share", F.col("transitions") / all_from)


#: Mart that publishes each entity, and its key.
PUBLISHED = {"customer": ("fct_customer_profile", "customer_id"), "account": ("fct_product_summary", "account_id"),
             "loan": ("fct_loan_portfolio", "loan_id"), "transaction": ("fct_transaction_patterns", "transaction_id")}


def delivery_reconciliation(landed: DataFrame, parsed: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """(file_name, entity, received, no_key, superseded, not_in_mart, published): the fate of all that each file brought.

    Staging keeps one element for each key, so its file is found with the key, and what a file brought beyond those
    elements and the ones without a key was superseded.  Only keys and counts are shuffled, not the records.
    """
    file_of = arrival_ids(landed.select("arrived_at", "file_name", "record_pos")).select("id", "file_name")
    arrays = {ENTITIES[table]: (f"record.{array}", STAGING_KEYS[table]) for table, array in CHILD_ARRAYS.items()}
    received = [F.struct(F.lit("customer").alias("entity"), F.lit(1).alias("received"), F.lit(0).alias("no_key"))] + [
        F.struct(F.lit(entity).alias("entity"), F.coalesce(F.array_size(array), F.lit(0)).alias("received"),
                 F.coalesce(F.array_size(F.filter(f"{array}.{key}", F.isnull)), F.lit(0)).alias("no_key"))
        for entity, (array, key) in arrays.items()]
    brought = parsed.select("id", F.inline(F.array(*received))).join(file_of, "id").groupBy("file_name", "entity").agg(
        F.sum("received").alias("received"), F.sum("no_key").alias("no_key"))

    # Records that are no objects have a NULL customer id, as in staging.
    customers = parsed.select(F.lit("customer").alias("entity"), F.col("record.customer_id").alias("key"), "id")
    staged = key_candidates(parsed).where("entity != 'customer'").unionByName(customers).groupBy("entity", "key").agg(F.max("id").alias("id"))
    marts = [gold[mart].select(F.lit(entity).alias("_entity"), F.col(key).alias("_key"), F.lit(True).alias("in_mart"))
             for entity, (mart, key) in PUBLISHED.items()]
    fates = staged.join(reduce(DataFrame.unionByName, marts), (F.col("entity") == F.col("_entity")) & F.col("key").eqNullSafe(F.col("_key")), "left")
    kept = fates.join(file_of, "id").groupBy("file_name", "entity").agg(
        F.count(F.lit(1)).alias("kept"), F.count("in_mart").alias("published"))
    count = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("kept", "published")}
    return brought.join(kept, ["file_name", "entity"], "left").select(
        "file_name", "entity", "received", "no_key", (F.col("received") - F.col("no_key") - count["kept"]).alias("superseded"),
        (count["kept"] - count["published"]).alias("not_in_mart"), count["published"].alias("published"))


def json_paths(bronze: DataFrame) -> DataFrame:
    """Dotted field paths in the object records, at any depth, with the number of records holding each.

    Objects are expanded level by level; the nested objects of each level are stored, which cuts the lineage,
    and the loop stops at the first level without any.  A path that two fields of a record share counts once.
    """
    bronze.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # such records are objects too
    # The parser ignores what follows the first value, so the whole text is judged first.
    objects = bronze.where(json_kind(F.col("data")) == "object").select("id", F.try_parse_json("data").alias("v")).where("v is not null")
    level = objects.selectExpr("id", "'' as prefix", "v")
    found = None
    while True:
        fields = F.explode(F.col("v").cast("map<string,variant>")).alias("key", "value")
        entries = level.select("id", "prefix", fields).selectExpr("id", "concat(prefix, key) as path", "value")
        paths = entries.select("id", "path")
        found = paths if found is None else found.unionByName(paths)
        level = store(entries.where(F.schema_of_variant("value").startswith("OBJECT")).selectExpr(
            "id", "concat(path, '.') as prefix", "value as v"))
        if level.isEmpty():
            break
    return found.groupBy("path", "id").agg(F.lit(1).alias("_")).groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("records"))


# The quarantine as SQL over landed_records, used to cross-check validation_reasons.  It relies on a
# strict JSON validator; inputs with bare NaN or duplicate keys are judged differently by some engines.
QUARANTINE_REASONS_SQL = """
WITH distinct_rows AS (SELECT DISTINCT file_name, record_pos, arrived_at, data FROM landed_records),
judged AS (
  SELECT file_name, record_pos, arrived_at,
         CASE WHEN NOT json_valid(data) THEN 'not_json'
              WHEN json_type(data) <> 'OBJECT' THEN 'not_object'
              WHEN json_extract(data, '$.customer_id') IS NULL
                   OR json_type(json_extract(data, '$.customer_id')) = 'NULL'
                   OR (json_type(json_extract(data, '$.customer_id')) = 'VARCHAR'
                       AND trim(json_extract_string(data, '$.customer_id'), ' ') = '') THEN 'no_customer_id'
         END AS reason
  FROM distinct_rows)
SELECT file_name, record_pos, CAST(arrived_at AS TIMESTAMP) AS arrived_at, reason
FROM judged WHERE reason IS NOT NULL"""
