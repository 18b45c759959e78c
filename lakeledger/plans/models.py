"""Spark ML models over the marts: loan delinquency and customer behaviour segments."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Loan features: numeric inputs (missing values imputed, with a missing flag each) and categories.
LOAN_NUMERIC = ["credit_score", "utilization_pct", "late_payments_12m", "inquiries_6m", "bankruptcy",
                "total_limit", "total_used", "risk_score", "age", "principal", "interest_rate", "term_months"]
LOAN_CATEGORIES = ["customer_segment", "loan_type"]


def loan_features(portfolio: DataFrame, credit_risk: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per loan with its model inputs, the label and the held-out flag.

    Loans whose id ends in 0 are held out from training.  Loan status, days
    past due and their band are never inputs: they define the label.
    """
    credit = credit_risk.select("customer_id", "credit_score", "utilization_pct", "late_payments_12m",
                                "inquiries_6m", F.col("bankruptcy_flag").cast("double").alias("bankruptcy"),
                                "total_limit", "total_used")
    cust = customers.select("customer_id", "risk_score", "age")
    loans = portfolio.select("loan_id", "customer_id", "customer_segment", "loan_type", "principal",
                             "interest_rate", "term_months", "is_delinquent")
    j = loans.join(credit, "customer_id", "left").join(cust, "customer_id", "left")
    return j.select(
        "loan_id",
        *[F.col(c).cast("double").alias(c) for c in LOAN_NUMERIC],
        *[F.when(F.trim(F.col(c)) != "", F.col(c)).otherwise(F.lit("missing")).alias(c) for c in LOAN_CATEGORIES],
        F.col("is_delinquent").cast("double").alias("label"),
        F.col("loan_id").endswith("0").alias("held_out"),
    )


def _loan_pipeline() -> Pipeline:
    imputed = [f"{c}_filled" for c in LOAN_NUMERIC]
    flags = [f"{c}_missing" for c in LOAN_NUMERIC]
    indexed = [f"{c}_index" for c in LOAN_CATEGORIES]
    onehot = [f"{c}_onehot" for c in LOAN_CATEGORIES]
    stages = [
        Imputer(inputCols=LOAN_NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=LOAN_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + flags + onehot, outputCol="raw_features"),
        # Delinquency depends on the credit attributes non-linearly (a logistic model reached a
        # held-out ROC AUC near 0.58 where a forest reaches about 0.65); trees need no scaling.
        RandomForestClassifier(featuresCol="raw_features", labelCol="label", numTrees=200, maxDepth=6,
                               minInstancesPerNode=5, seed=3),
    ]
    return Pipeline(stages=stages)


def fit_loan_model(features: DataFrame) -> tuple[PipelineModel, DataFrame, float | None]:
    """Train on the loans not held out; return the model, scored loans and held-out ROC AUC."""
    with_flags = features.select(
        "*", *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in LOAN_NUMERIC])
    train = with_flags.where(~F.col("held_out") & F.col("label").isNotNull())
    model = _loan_pipeline().fit(train)
    scored = model.transform(with_flags).select(
        "loan_id", "label", "held_out",
        F.coalesce(vector_to_array("probability")[1], F.lit(0.5)).alias("delinquency_probability"))
    held = scored.where(F.col("held_out") & F.col("label").isNotNull())
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="delinquency_probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held)
    return model, scored.select("loan_id", "delinquency_probability", "held_out"), auc


# Customer behaviour features used for segmentation.
BEHAVIOUR_FEATURES = ["account_count", "loan_count", "transaction_count", "log_balance_usd",
                      "log_revenue_usd", "digital", "mobile_app", "avg_monthly_logins"]


def behaviour_features(customer_360: DataFrame, engagement: DataFrame) -> DataFrame:
    eng = engagement.select("customer_id", F.col("mobile_app_registered").cast("double").alias("mobile_app"),
                            F.col("avg_monthly_logins").cast("double").alias("avg_monthly_logins"))
    c = customer_360.where(F.col("customer_id").isNotNull()).join(eng, "customer_id", "left")
    return c.select(
        "customer_id",
        F.col("account_count").cast("double").alias("account_count"),
        F.col("loan_count").cast("double").alias("loan_count"),
        F.col("transaction_count").cast("double").alias("transaction_count"),
        F.log1p(F.greatest(F.coalesce(F.col("total_balance_usd").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_balance_usd"),
        F.log1p(F.greatest(F.col("total_revenue_usd").cast("double"), F.lit(0.0))).alias("log_revenue_usd"),
        (F.col("channel_preference") == "digital").cast("double").alias("digital"),
        F.coalesce(F.col("mobile_app"), F.lit(0.0)).alias("mobile_app"),
        F.coalesce(F.col("avg_monthly_logins"), F.lit(0.0)).alias("avg_monthly_logins"),
    ).fillna(0.0, subset=["digital"])


def fit_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> tuple[PipelineModel, DataFrame, float]:
    """K-means on standardised behaviour features; one cluster per customer, and the silhouette score."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(features)
    transformed = model.transform(features)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(transformed)
    assigned = transformed.select("customer_id", F.col("cluster").cast("int").alias("cluster"), *BEHAVIOUR_FEATURES)
    return model, assigned, silhouette
