"""Declared schemas of the source tables and of the derived tables.

Sources are always read with these schemas instead of inferring them, so a
drifting file fails loudly rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("fk_card_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("fk_terminal_id", T.LongType()),
    T.StructField("terminal_name", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_model", T.StringType()),
    T.StructField("payment_at", T.TimestampType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("create_at", T.TimestampType()),
    T.StructField("update_at", T.TimestampType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("fraud", T.DoubleType()),
])

TERMINAL = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("terminal_name", T.StringType()),
    T.StructField("coord_x", T.DoubleType()),
    T.StructField("coord_y", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("create_at", T.TimestampType()),
    T.StructField("update_at", T.TimestampType()),
])

CUSTOMER_PROFILE = T.StructType([
    T.StructField("CLIENTNUM", T.LongType(), False),
    T.StructField("Attrition_Flag", T.StringType()),
    T.StructField("Customer_Age", T.IntegerType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Dependent_count", T.IntegerType()),
    T.StructField("Education_Level", T.StringType()),
    T.StructField("Marital_Status", T.StringType()),
    T.StructField("Income_Category", T.StringType()),
    T.StructField("Card_Category", T.StringType()),
    T.StructField("Months_on_book", T.IntegerType()),
    T.StructField("Credit_Limit", T.DoubleType()),
    T.StructField("Total_Trans_Amt", T.DoubleType()),
    T.StructField("Total_Trans_Ct", T.IntegerType()),
])

MODEL_VERSION = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("model_group", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("approval_status", T.StringType(), False),
    T.StructField("model_path", T.StringType(), False),
    T.StructField("auc", T.DoubleType()),
])

TUNING_TRIAL = T.StructType([
    T.StructField("trial_name", T.StringType(), False),
    T.StructField("tuning_job", T.StringType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("eta", T.DoubleType(), False),
    T.StructField("min_child_weight", T.DoubleType(), False),
    T.StructField("max_depth", T.IntegerType(), False),
    T.StructField("alpha", T.DoubleType(), False),
    T.StructField("validation_auc", T.DoubleType()),
])

SCORE_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("endpoint_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

SCORE_RESPONSE = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("endpoint_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("rows_sent", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
])

HOLDOUT_SCORE = T.StructType([
    T.StructField("model_name", T.StringType(), False),
    T.StructField("payment_id", T.LongType(), False),
    T.StructField("fraud", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

SOURCES: dict[str, T.StructType] = {
    "payment": PAYMENT,
    "terminal": TERMINAL,
    "customer_profile": CUSTOMER_PROFILE,
    "model_version": MODEL_VERSION,
    "tuning_trial": TUNING_TRIAL,
    "score_request": SCORE_REQUEST,
    "score_response": SCORE_RESPONSE,
    "holdout_score": HOLDOUT_SCORE,
}

# Text-length limits of the source schema, in characters.
PAYMENT_TEXT_LIMITS: dict[str, int] = {
    "card_number": 200,
    "terminal_name": 200,
    "card_type": 200,
    "card_model": 200,
    "mcc": 10,
    "status": 200,
    "currency": 10,
    "tenant_id": 200,
}
TERMINAL_TEXT_LIMITS: dict[str, int] = {
    "terminal_name": 200,
    "status": 200,
}

# The 25 columns of the fraud feature table, in their published order.
FRAUD_DATASET = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fk_card_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("terminal_name", T.StringType()),
    T.StructField("coord_x", T.DoubleType()),
    T.StructField("coord_y", T.DoubleType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_model", T.StringType()),
    T.StructField("payment_at", T.TimestampType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("night_day", T.StringType()),
    T.StructField("ic_night_day", T.IntegerType()),
    T.StructField("wkend_wkday", T.StringType()),
    T.StructField("ic_wkend_wkday", T.IntegerType()),
    T.StructField("day_of_year", T.IntegerType()),
    T.StructField("tx_1d", T.LongType()),
    T.StructField("avg_1d", T.DoubleType()),
    T.StructField("tx_7d", T.LongType()),
    T.StructField("avg_7d", T.DoubleType()),
    T.StructField("tx_30d", T.LongType()),
    T.StructField("avg_30d", T.DoubleType()),
    T.StructField("time_btw_tx", T.LongType()),
    T.StructField("time_btw_cc_tx", T.LongType()),
    T.StructField("fraud", T.IntegerType()),
])

# Feature order of the one-hot training matrix and of scoring requests.
ONE_HOT_FEATURES: list[str] = [
    "distance", "card_model_CHIP", "card_model_VIRTUAL", "card_type_CREDIT", "amount",
    "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d", "time_btw_cc_tx",
]

# Feature order of the ordinal-coded training matrix.
ORDINAL_FEATURES: list[str] = [
    "hour", "terminal_code", "distance", "mcc_code", "amount",
    "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d", "time_btw_cc_tx",
]

# The four customer segmentation features.
CUSTOMER_FEATURES: list[str] = [
    "Customer_Age", "Dependent_count", "Education_Level_Quality", "Income_Category_Quality",
]
