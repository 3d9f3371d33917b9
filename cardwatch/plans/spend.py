"""A linear model of customers' yearly spend."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.current import distinct_rows
from cardwatch.operators.regression import fit_linear_regression, save_model, score_with_saved_model
from cardwatch.operators.tables import select_existing
from cardwatch.session import work_root
from cardwatch.sources.tables import read_table

FEATURES = ["Total_Trans_Ct", "Credit_Limit"]
SPEND = "Total_Trans_Amt"


def customer_spend(customers: DataFrame, path: str) -> DataFrame:
    """Fit spend to the number of transactions and the credit limit, save the model at ``path`` and score with the saved one.

    Customers with all three values are used to fit. Those without their
    spend are scored too; without a feature, or if nobody can be used to
    fit, the prediction is null.
    """
    rows = select_existing(customers, ["CLIENTNUM", SPEND, *FEATURES])
    known = F.lit(True)
    for name in FEATURES:
        known = known & F.col(name).isNotNull()
    usable = rows.where(known & F.col(SPEND).isNotNull())
    if usable.isEmpty():
        return rows.select("CLIENTNUM", SPEND, F.lit(None).cast("double").alias("predicted_amt"))
    save_model(fit_linear_regression(usable, FEATURES, SPEND), path)
    # the model takes no nulls; what it says of a missing feature is not used
    filled = rows.withColumn("_known", known).fillna(0, FEATURES)
    return score_with_saved_model(path, filled).select("CLIENTNUM", SPEND, F.when(F.col("_known"), F.col("prediction")).alias("predicted_amt"))


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly spend of every customer, and what the model saved with its preprocessing expects."""
    customers = distinct_rows(read_table(spark, data_dir, "customer_profile"), ["CLIENTNUM"])
    return customer_spend(customers, os.path.join(work_root(spark, "customer_spend"), "model"))
