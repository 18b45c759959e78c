"""Ready-to-run jobs: each takes a session and a source folder and returns a DataFrame.

The source folder holds ``landed_records``, ``label_map``, ``country_currency``
and ``usd_rates`` as Parquet.  Jobs over silver or gold reuse the layers the
session has already built from that folder (see
:func:`lakeledger.plans.pipeline.lakehouse`); the entry-point jobs
(``staging_build``, ``silver_build``, ``gold_build``, ``full_refresh_run``)
rebuild their layers whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans import analytics as AN
from lakeledger.plans import checks as C
from lakeledger.plans import models as M
from lakeledger.plans import monitoring as MON
from lakeledger.plans import profiling as P
from lakeledger.plans import records as REC
from lakeledger.plans import reports as R
from lakeledger.plans import servicing as SV
from lakeledger.plans.pipeline import REPORTING_DATE, lakehouse, row_counts, warehouse_of
from lakeledger.plans.refresh import RefreshedLayers
from lakeledger.sources import landing
from lakeledger.sources.files import read_json_array_files
from lakeledger.storage import store
from lakeledger.streaming.landing import LandingStream


def _silver(spark, source_dir):
    return lakehouse(spark, source_dir).silver()


def _gold(spark, source_dir):
    return lakehouse(spark, source_dir).gold()


def _staging(spark, source_dir):
    return lakehouse(spark, source_dir).staging()


# -- bronze and staging -------------------------------------------------------

def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the bronze table: every landed record with its arrival-order id."""
    return lakehouse(spark, source_dir).build_bronze()


def single_export_load(spark: SparkSession, path: str) -> DataFrame:
    """Replace the bronze table by the elements of one export file of any size, a single JSON array.

    A file that is not one complete array ends the run before the earlier table is replaced.
    """
    records = read_json_array_files(spark, path)
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return warehouse_of(spark, path).write("bronze", "bronze", records.select(
        (F.col("record_pos") + 1).alias("id"), "data", F.lit(loaded_at).cast("timestamp").alias("load_timestamp")))


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir)["stg_customers"]


def stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir)["stg_accounts"]


def stage_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir)["stg_loans"]


def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging(spark, source_dir)["stg_transactions"]


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze and the four staging tables; one row count per staging table."""
    lh = lakehouse(spark, source_dir)
    lh.build_bronze()
    return row_counts(lh.build_staging())


def lookup_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the label lookups into the raw layer, one row per lookup and lower-cased raw value."""
    return lakehouse(spark, source_dir).build_lookups()


# -- silver ------------------------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """The customer dimension, with ages and tenures as of a date."""
    return lakehouse(spark, source_dir, as_of).silver()["dim_customer"]


def dim_credit_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["dim_credit_info"]


def dim_digital_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["dim_digital_engagement"]


def fct_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["fct_account"]


def fct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["fct_transactions"]


def fct_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["fct_loans"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir)["dim_date"]


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared and hand-written silver check with its failure count."""
    lh = lakehouse(spark, source_dir)
    silver = lh.silver()
    vocab = C.vocabularies(lh.lookups())
    declared = C.declared_checks(C.SILVER_DECLARED, silver, silver, vocab)
    return C.quality_report("silver", declared, C.silver_rules(silver))


def silver_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rule_summary(C.silver_rules(_silver(spark, source_dir)))


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.orphan_report(_silver(spark, source_dir))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild lookups and the seven silver tables, then gate on the silver checks."""
    lh = lakehouse(spark, source_dir)
    lh.build_lookups()
    tables = lh.build_silver()
    report = lh.warehouse.write("checks", "silver_quality_report", silver_quality_report(spark, source_dir))
    gate = report.agg(F.coalesce(F.max("failures"), F.lit(0)).alias("worst")).first()["worst"] == 0
    lh.silver_gate = gate
    return row_counts(tables, {"gate_passed": gate})


# -- gold --------------------------------------------------------------------

def fct_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_customer_profile"]


def fct_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_product_summary"]


def fct_transaction_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_transaction_patterns"]


def fct_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_revenue"]


def fct_loan_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_loan_portfolio"]


def fct_credit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_credit_risk"]


def fct_digital_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir)["fct_digital_engagement"]


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir)
    gold, silver = lh.gold(), lh.silver()
    vocab = C.vocabularies(lh.lookups())
    declared = C.declared_checks(C.GOLD_DECLARED, gold, silver, vocab)
    return C.quality_report("gold", declared, C.gold_rules(gold))


def gold_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rule_summary(C.gold_rules(_gold(spark, source_dir)))


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the seven marts from the current silver tables and write the gold check report."""
    lh = lakehouse(spark, source_dir)
    marts = lh.build_gold()
    lh.warehouse.write("checks", "gold_quality_report", gold_quality_report(spark, source_dir))
    return row_counts(marts)


def refresh_after_delivery(spark: SparkSession, source_dir: str,
                           first_until: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bring silver and gold from the records that arrived before ``first_until`` up to date, and count the changes.

    The second refresh rewrites only the buckets of customers whom the later records touch.  The tables of the first stay
    readable meanwhile.
    """
    layers = RefreshedLayers(landing.ParquetSource(spark, source_dir), warehouse_of(spark, source_dir), REPORTING_DATE)
    layers.refresh(first_until)
    before = layers.state
    return layers.changes(before, layers.refresh())


def export_files_to_marts(spark: SparkSession, folder: str, enforce_gate: bool = True) -> DataFrame:
    """Take a folder of delivered exports and lookup files all the way to the marts, and return the revenue mart.

    A failed silver check ends the run before gold; without ``enforce_gate`` it is only reported.
    """
    source = landing.ExportSource(spark, folder)
    lh = lakehouse(spark, source)
    lh.build_bronze()
    lh.build_staging()
    silver_build(spark, source)
    if enforce_gate and not lh.silver_gate:
        raise RuntimeError(f"silver checks failed, gold was not built: see {lh.warehouse.path('checks', 'silver_quality_report')}")
    gold_build(spark, source)
    return lh.gold()["fct_revenue"]


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, staging, silver and (if every silver check passes) gold, in order."""
    lh = lakehouse(spark, source_dir)
    counts = [row_counts({"bronze": lh.build_bronze()}, {"layer": "bronze"})]
    counts.append(row_counts(lh.build_staging(), {"layer": "staging"}))
    silver = silver_build(spark, source_dir)
    counts.append(silver.drop("gate_passed").withColumn("layer", F.lit("silver")))
    if lh.silver_gate:
        counts.append(gold_build(spark, source_dir).withColumn("layer", F.lit("gold")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("layer", "table_name", "row_count")


def failed_check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the rows that break a business rule or point at no parent, so that a failed run can be traced to its data.

    The rows that break the other declared checks go to the table ``checks/failed_declared_rows``.
    """
    lh = lakehouse(spark, source_dir)
    silver, gold = lh.silver(), lh.gold()
    lh.warehouse.write("checks", "failed_declared_rows",
                       C.failing_declared_rows(silver, gold, C.vocabularies(lh.lookups())))
    return lh.warehouse.write("checks", "failed_rows", C.failing_rule_rows(silver, gold).drop("column_name"))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir)
    return R.customer_360(lh.silver(), lh.gold())


# -- servicing -----------------------------------------------------------------

def account_statements(spark: SparkSession, source_dir: str, statement_month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Issue every account's statement of one month; statements of other months stay as they are."""
    lh = lakehouse(spark, source_dir)
    statements = SV.account_statements(lh.silver()["fct_account"], lh.transactions_of(statement_month))
    return lh.warehouse.write("account_statements", f"{statement_month:%Y%m}", statements)


def loan_cash_flow_forecast(spark: SparkSession, source_dir: str, months: int = 12) -> DataFrame:
    """Interest and principal that the loan book brings in each of the coming months, by loan type and status."""
    lh = lakehouse(spark, source_dir)
    return SV.loan_cash_flow_forecast(lh.silver()["fct_loans"], lh.source.usd_rates(), months)


def unusual_transactions(spark: SparkSession, source_dir: str, min_history: int = 5, factor: float = 10) -> DataFrame:
    """Transactions far above what the same customer usually moved in the year before, for review."""
    return MON.unusual_transactions(_silver(spark, source_dir)["fct_transactions"], min_history, factor)


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of everything that each delivered file brought."""
    lh = lakehouse(spark, source_dir)
    return REC.delivery_reconciliation(lh.landed(), lh.parsed_records(), lh.gold())


# -- reports -------------------------------------------------------------------

def _report(mart: str, fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lh = lakehouse(spark, source_dir)
        return fn(lh.transaction_summary() if mart == "transaction_summary" else lh.gold()[mart])
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


balance_by_country = _report("fct_product_summary", R.balance_by_country)
product_mix = _report("fct_product_summary", R.product_mix)
products_per_customer = _report("fct_product_summary", R.products_per_customer)
transactions_by_weekday = _report("transaction_summary", R.transactions_by_weekday)
transactions_by_channel = _report("transaction_summary", R.transactions_by_channel)

def category_spend_ranking(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Transaction categories by US-dollar volume: the first ``k``, or all."""
    return R.category_spend_ranking(_gold(spark, source_dir)["fct_transaction_patterns"], k)


fee_revenue_by_channel = _report("transaction_summary", R.fee_revenue_by_channel)
transaction_failure_rate = _report("transaction_summary", R.transaction_failure_rate)
monthly_transaction_volume = _report("fct_transaction_patterns", R.monthly_transaction_volume)
customers_by_risk_tier = _report("fct_customer_profile", R.customers_by_risk_tier)
new_customers_by_month = _report("fct_customer_profile", R.new_customers_by_month)
customers_by_city = _report("fct_customer_profile", R.customers_by_city)
customer_status_share = _report("fct_customer_profile", R.customer_status_share)
segments_by_age = _report("fct_customer_profile", R.segments_by_age)
kyc_by_country = _report("fct_customer_profile", R.kyc_by_country)
customers_by_country = _report("fct_customer_profile", R.customers_by_country)
channel_preference_by_age = _report("fct_digital_engagement", R.channel_preference_by_age)
mobile_adoption = _report("fct_digital_engagement", R.mobile_adoption)
interest_by_loan_type = _report("fct_loan_portfolio", R.interest_by_loan_type)
portfolio_by_status = _report("fct_loan_portfolio", R.portfolio_by_status)
loan_aging = _report("fct_loan_portfolio", R.loan_aging)
revenue_by_segment = _report("fct_revenue", R.revenue_by_segment)
revenue_by_source = _report("fct_revenue", R.revenue_by_source)
credit_bands_by_country = _report("fct_credit_risk", R.credit_bands_by_country)
utilization_vs_delinquency = _report("fct_credit_risk", R.utilization_vs_delinquency)
delinquency_by_segment = _report("fct_credit_risk", R.delinquency_by_segment)


# -- profiling and value-level jobs -------------------------------------------------

def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_nulls(_staging(spark, source_dir))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_table(_staging(spark, source_dir))


def profile_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_sentinels(_staging(spark, source_dir))


def replace_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.replace_sentinels(_staging(spark, source_dir)["stg_customers"])


def profile_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_distinct_values(_staging(spark, source_dir))


def profile_non_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_non_numeric(_staging(spark, source_dir))


def profile_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_coordinates(_staging(spark, source_dir)["stg_customers"])


def flag_valid_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.flag_valid_coordinates(_staging(spark, source_dir)["stg_customers"])


def profile_email_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_email_domains(_staging(spark, source_dir)["stg_customers"])


def sample_matching_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return P.sample_matching_rows(_staging(spark, source_dir)["stg_customers"], n)


def clean_customer_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.clean_customer_contacts(_staging(spark, source_dir)["stg_customers"])


def parse_money_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.parse_money_values(_staging(spark, source_dir))


def parse_number_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.parse_number_values(_staging(spark, source_dir))


def parse_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.parse_date_values(_staging(spark, source_dir))


def parse_boolean_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.parse_boolean_values(_staging(spark, source_dir))


def normalize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir)
    return P.normalize_label_values(lh.staging(), lh.lookups())


def unmapped_label_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir)
    return P.unmapped_label_suggestions(lh.staging(), lh.lookups())


# -- raw-record jobs -------------------------------------------------------------------

def record_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the landed records that are not usable customer objects to the quarantine table.

    The usable rows are passed on unchanged to ``validated/landed_records``.
    """
    lh = lakehouse(spark, source_dir)
    lh.warehouse.write("validated", "landed_records", REC.valid_records(lh.landed()))
    return lh.warehouse.write("quarantine", "landed_records", REC.validation_reasons(lh.landed()))


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return REC.profile_duplicates(lakehouse(spark, source_dir).parsed_records())


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return REC.duplicate_key_report(lakehouse(spark, source_dir).parsed_records())


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return REC.customer_version_history(lakehouse(spark, source_dir).parsed_records())


def loan_delinquency_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return REC.loan_delinquency_transitions(lakehouse(spark, source_dir).landed())


def profile_json_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return REC.json_paths(lakehouse(spark, source_dir).bronze())


# -- estimates and models ----------------------------------------------------------------

def registration_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir)
    return AN.registration_cohort_activity(lh.gold()["fct_customer_profile"], lh.silver()["fct_transactions"])


def approx_distinct_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.approx_distinct_merchants(_gold(spark, source_dir)["fct_transaction_patterns"])


def transaction_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.transaction_amount_quantiles(_silver(spark, source_dir)["fct_transactions"])


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.approx_column_cardinality(_staging(spark, source_dir))


def shared_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.shared_contact_groups(_silver(spark, source_dir)["dim_customer"])


def loan_delinquency_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the delinquency model, save it with its held-out AUC, and score every loan."""
    lh = lakehouse(spark, source_dir)
    gold, silver = lh.gold(), lh.silver()
    # Stored, as every pass of the training would join the marts again.
    features = store(M.loan_features(gold["fct_loan_portfolio"], gold["fct_credit_risk"], silver["dim_customer"]))
    model, scored, auc = M.fit_loan_model(features)
    model.write().save(lh.warehouse.new_build("models", "loan_delinquency_model"))
    lh.warehouse.write("models", "loan_delinquency_metrics", spark.createDataFrame(
        [("held_out_roc_auc", auc)], "metric string, value double"))
    return lh.warehouse.write("models", "loan_delinquency_scores", scored)


def customer_behavior_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment customers by holdings, activity and digital engagement with k-means."""
    lh = lakehouse(spark, source_dir)
    # Stored, as every pass of the training would join the marts again.
    features = store(M.behaviour_features(R.customer_360(lh.silver(), lh.gold()), lh.silver()["dim_digital_engagement"]))
    model, assigned, silhouette = M.fit_clusters(features)
    model.write().save(lh.warehouse.new_build("models", "customer_clusters_model"))
    lh.warehouse.write("models", "customer_clusters_metrics", spark.createDataFrame(
        [("silhouette", silhouette)], "metric string, value double"))
    return lh.warehouse.write("models", "customer_clusters", assigned)


# -- streaming -----------------------------------------------------------------------------

_STREAMS: dict[str, LandingStream] = {}


def _landing_stream(spark: SparkSession, source_dir: str) -> LandingStream:
    """The session's landing stream over the folder's landed_records files, run to the end of what has landed."""
    lh = lakehouse(spark, source_dir)
    key = lh.warehouse.root
    if key not in _STREAMS:
        folder = source_dir.rstrip("/")
        _STREAMS[key] = LandingStream(
            spark, f"{folder}/{landing.LANDED}*.parquet", lh.warehouse,
            lh.source.label_map(), lh.source.usd_rates(), base_path=folder)
    stream = _STREAMS[key]
    stream.run()
    return stream


def landing_stream_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landing_stream(spark, source_dir).bronze()


def staging_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    stream = _landing_stream(spark, source_dir)
    for table in ("stg_accounts", "stg_loans", "stg_transactions"):
        stream.staging(table)
    return stream.staging("stg_customers")


def stream_transaction_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landing_stream(spark, source_dir).daily_totals()
