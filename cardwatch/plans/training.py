"""Training matrices built from the fraud feature table.

Two layouts, both label first and 12 features:

* one-hot: distance, card model / card type indicators, amount, velocity
  windows and the same-day gap;
* ordinal: hour, terminal code, distance, merchant category code, amount,
  velocity windows and the same-day gap.

Rows are split exactly 70/20/10 into train, validation and test by a
seeded hash of the row id (repeatable, independent of partitioning). The
current payments are written first; the card windows, the code tables and the
number of rows all come from them, and the split needs no more than that
number, since ids count the rows. The matrix is written
once as a table below the checkpoint folder and every export (headerless CSV
per split, features and labels apart, split report) is derived from that
table, which also cuts the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numeric import distance_from_origin, safe_ratio
from cardwatch.functions.time import utc_hour
from cardwatch.operators import encoding as E
from cardwatch.operators.current import current_payments
from cardwatch.operators.ordering import with_seeded_split
from cardwatch.operators.smote import smote
from cardwatch.plans.fraud_dataset import PERIOD_FIRST, PERIOD_LAST, build_fraud_dataset, period_rows, stored_payments
from cardwatch.session import work_root
from cardwatch.sources.schemas import ONE_HOT_FEATURES, ORDINAL_FEATURES
from cardwatch.sources.tables import read_table

SPLIT_SEED = 1729
SMOTE_SEED = 1234
SPLITS = ("train", "validation", "test")


def period_dataset(spark: SparkSession, data_dir: str, first: str = PERIOD_FIRST,
                   last: str = PERIOD_LAST) -> DataFrame:
    """The fraud dataset of ``first``..``last`` built from the tables in ``data_dir``."""
    return build_fraud_dataset(stored_payments(read_table(spark, data_dir, "payment"), first, last),
                               read_table(spark, data_dir, "terminal"), first, last, current=True)


def one_hot_features(dataset: DataFrame, *more: Column) -> DataFrame:
    """id, fraud and the 12 one-hot features, then the columns ``more``. Indicator
    columns are fixed, so a category absent from the data still has its column."""
    return dataset.select(
        "id", F.col("fraud").cast("int").alias("fraud"),
        distance_from_origin(F.col("coord_x"), F.col("coord_y")).alias("distance"),
        F.coalesce((F.col("card_model") == "CHIP").cast("int"), F.lit(0)).alias("card_model_CHIP"),
        F.coalesce((F.col("card_model") == "VIRTUAL").cast("int"), F.lit(0)).alias("card_model_VIRTUAL"),
        F.coalesce((F.col("card_type") == "CREDIT").cast("int"), F.lit(0)).alias("card_type_CREDIT"),
        "amount", "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d", "time_btw_cc_tx", *more)


def one_hot_matrix(dataset: DataFrame, seed: int = SPLIT_SEED, ids: DataFrame | None = None) -> DataFrame:
    """:func:`one_hot_features` with the seeded 70/20/10 ``split``; ``ids``
    (the dataset's ids from a cheaper plan) saves the split from ranking the rows."""
    return with_seeded_split(one_hot_features(dataset), "id", seed, keys=ids)


def ordinal_matrix(dataset: DataFrame, terminal_codes: DataFrame, mcc_codes: DataFrame,
                   seed: int = SPLIT_SEED, ids: DataFrame | None = None) -> DataFrame:
    """id, fraud, the 12 ordinal features and split."""
    tc = terminal_codes.select(F.col("value").alias("terminal_name"), F.col("code").alias("terminal_code"))
    mc = mcc_codes.select(F.col("value").alias("mcc"), F.col("code").alias("mcc_code"))
    m = (dataset.join(tc, "terminal_name", "left").join(mc, "mcc", "left")
         .select("id", F.col("fraud").cast("int").alias("fraud"), utc_hour("payment_at").alias("hour"),
                 "terminal_code", distance_from_origin(F.col("coord_x"), F.col("coord_y")).alias("distance"),
                 "mcc_code", "amount", "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d",
                 "time_btw_cc_tx"))
    return with_seeded_split(m, "id", seed, keys=ids)


def code_tables(dataset: DataFrame) -> DataFrame:
    """(column_name, value, code) for terminal_name and mcc."""
    return (E.ordinal_code_table(dataset, "terminal_name").select(F.lit("terminal_name").alias("column_name"), "*")
            .unionByName(E.ordinal_code_table(dataset, "mcc").select(F.lit("mcc").alias("column_name"), "*")))


def split_report(matrix: DataFrame) -> DataFrame:
    """Rows, frauds and fraud percentage per split."""
    agg = matrix.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("fraud") == 1).alias("frauds"))
    return agg.select("split", "rows", "frauds", (F.lit(100.0) * safe_ratio(F.col("frauds"), F.col("rows")))
                      .alias("fraud_pct"))


def write_split_csv(matrix: DataFrame, features: list[str], out_dir: str) -> None:
    """Headerless CSV per split, label first, then the features in order."""
    (matrix.select("fraud", *features, "split").write.mode("overwrite")
     .partitionBy("split").option("header", "false").csv(out_dir))


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and read it back: later steps share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def period_one_hot_matrix(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The :func:`one_hot_matrix` of the period, stored at ``path``."""
    payments, terminal = stored_payments(read_table(spark, data_dir, "payment")), read_table(spark, data_dir, "terminal")
    return materialise(one_hot_matrix(build_fraud_dataset(payments, terminal, current=True), ids=dataset_ids(payments, terminal)), path)


def period_ordinal_matrix(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """(:func:`ordinal_matrix` of the period, its code tables), both stored below ``root``."""
    payments, terminal = stored_payments(read_table(spark, data_dir, "payment")), read_table(spark, data_dir, "terminal")
    coded = period_rows(payments, terminal, PERIOD_FIRST, PERIOD_LAST, ("terminal_name", "mcc"), current=True)
    codes = materialise(code_tables(coded), os.path.join(root, "codes"))
    matrix = ordinal_matrix(build_fraud_dataset(payments, terminal, current=True), codes.where("column_name = 'terminal_name'"),
                            codes.where("column_name = 'mcc'"), ids=dataset_ids(payments, terminal))
    return materialise(matrix, os.path.join(root, "matrix")), codes


def dataset_ids(payments: DataFrame, terminal: DataFrame) -> DataFrame:
    """The ids of the period's dataset, which number its rows from 1; ``payments`` are its :func:`stored_payments`."""
    rows = period_rows(payments, terminal, PERIOD_FIRST, PERIOD_LAST, current=True).count()
    return payments.sparkSession.range(1, rows + 1)


def training_matrix_one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-first 12-feature one-hot matrix of the period, split 70/20/10.

    Writes train/validation/test as headerless CSV and a per-split report.
    """
    root = work_root(spark, "training_matrix_one_hot")
    matrix = period_one_hot_matrix(spark, data_dir, os.path.join(root, "matrix"))
    write_split_csv(matrix, ONE_HOT_FEATURES, os.path.join(root, "csv"))
    split_report(matrix).write.mode("overwrite").parquet(os.path.join(root, "report"))
    return matrix


def complete_rows(matrix: DataFrame, features: list[str], label: str = "fraud") -> DataFrame:
    """Rows with a label and every feature present."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return matrix.where(cond)


def ordinal_outputs(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(matrix, code table, SMOTE training set), each written below ``root``."""
    matrix, codes = period_ordinal_matrix(spark, data_dir, root)
    for s in SPLITS:
        part = matrix.where(F.col("split") == s)
        part.select("fraud", *ORDINAL_FEATURES).write.mode("overwrite").option("header", "false") \
            .csv(os.path.join(root, s, "matrix"))
        part.select(*ORDINAL_FEATURES).write.mode("overwrite").option("header", "false") \
            .csv(os.path.join(root, s, "features"))
        part.select("fraud").write.mode("overwrite").option("header", "false").csv(os.path.join(root, s, "labels"))
    train = complete_rows(matrix.where(F.col("split") == "train"), ORDINAL_FEATURES)
    oversampled = materialise(smote(train, ORDINAL_FEATURES, seed=SMOTE_SEED), os.path.join(root, "oversampled"))
    oversampled.select(*ORDINAL_FEATURES).write.mode("overwrite").option("header", "false") \
        .csv(os.path.join(root, "train_oversampled", "features"))
    oversampled.select("fraud").write.mode("overwrite").option("header", "false") \
        .csv(os.path.join(root, "train_oversampled", "labels"))
    return matrix, codes, oversampled


def training_matrix_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-first ordinal matrix split 70/20/10, with code tables and an oversampled training set."""
    matrix, _, _ = ordinal_outputs(spark, data_dir, work_root(spark, "training_matrix_ordinal"))
    return matrix


def period_payment_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Payment columns of the period's dataset rows, without computing features."""
    return period_rows(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "terminal"),
                       PERIOD_FIRST, PERIOD_LAST, columns)


def ordinal_code_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reusable ordinal codes of terminal names and merchant categories of the period."""
    return code_tables(period_payment_columns(spark, data_dir, "terminal_name", "mcc"))


def smote_oversample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training split plus synthetic frauds between exact nearest fraud neighbours."""
    _, _, oversampled = ordinal_outputs(spark, data_dir, work_root(spark, "smote_oversample"))
    return oversampled


def smote_oversample_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_oversample with neighbours found along a few projections only."""
    root = work_root(spark, "smote_oversample_approx")
    matrix, _ = period_ordinal_matrix(spark, data_dir, root)
    train = complete_rows(matrix.where(F.col("split") == "train"), ORDINAL_FEATURES)
    return materialise(smote(train, ORDINAL_FEATURES, seed=SMOTE_SEED, approximate=True),
                       os.path.join(root, "oversampled"))


def fraud_rate_by_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds and fraud percentage of each split and of the oversampled training set."""
    matrix, _, oversampled = ordinal_outputs(spark, data_dir, work_root(spark, "fraud_rate_by_split"))
    over = split_report(oversampled.withColumn("split", F.lit("train_oversampled")))
    return split_report(matrix).unionByName(over)


def one_hot_encode_fitted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card model and card type categories fitted on the period, applied to all
    current payments; unseen categories are rejected to a quarantine."""
    root = work_root(spark, "one_hot_encode_fitted")
    dataset = period_payment_columns(spark, data_dir, "card_model", "card_type")
    folder = os.path.join(root, "categories")
    tables = [E.ordinal_code_table(dataset, c).select(F.lit(c).alias("column_name"), "value", F.col("code").cast("int").alias("position"))
              for c in ("card_model", "card_type")]
    tables[0].unionByName(tables[1]).write.mode("overwrite").parquet(folder)
    categories = spark.read.parquet(folder)
    encoded = current_payments(read_table(spark, data_dir, "payment")).select("id", "card_model", "card_type")
    for c in ("card_model", "card_type"):
        known = categories.where(F.col("column_name") == c)
        encoded = (encoded.join(known.select(F.col("value").alias(c), F.col("position").alias(f"{c}_index")), c, "left")
                   .withColumn(f"{c}_width", F.lit(known.count()).cast("int")))
    unseen = [F.col(c).isNotNull() & F.col(f"{c}_index").isNull() for c in ("card_model", "card_type")]
    encoded = encoded.select("id", "card_model_index", "card_model_width", "card_type_index", "card_type_width",
                             (unseen[0] | unseen[1]).alias("rejected"), "card_model", "card_type")
    path = os.path.join(root, "encoded")
    encoded.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.where("rejected").write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    return stored.drop("card_model", "card_type")


def _dataset_cte() -> str:
    from cardwatch.plans.fraud_dataset import FRAUD_DATASET_SQL
    return f"WITH fd AS ({FRAUD_DATASET_SQL})\n"


# DuckDB reference SQL: ordinal codes of the period's terminal names and merchant categories.
ORDINAL_CODE_TABLE_SQL = _dataset_cte() + """
SELECT 'terminal_name' AS column_name, value, CAST(dense_rank() OVER (ORDER BY value) - 1 AS DOUBLE) AS code
FROM (SELECT DISTINCT terminal_name AS value FROM fd WHERE terminal_name IS NOT NULL)
UNION ALL
SELECT 'mcc', value, CAST(dense_rank() OVER (ORDER BY value) - 1 AS DOUBLE)
FROM (SELECT DISTINCT mcc AS value FROM fd WHERE mcc IS NOT NULL)
"""

# DuckDB reference SQL: card model / type positions fitted on the period, applied to all current payments.
ONE_HOT_ENCODE_FITTED_SQL = _dataset_cte() + """
, cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_at DESC NULLS LAST) AS rn FROM payment)
  WHERE rn = 1),
cm AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS pos
       FROM (SELECT DISTINCT card_model AS value FROM fd WHERE card_model IS NOT NULL)),
ct AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS pos
       FROM (SELECT DISTINCT card_type AS value FROM fd WHERE card_type IS NOT NULL))
SELECT cur.id, cm.pos AS card_model_index, CAST((SELECT count(*) FROM cm) AS INTEGER) AS card_model_width,
       ct.pos AS card_type_index, CAST((SELECT count(*) FROM ct) AS INTEGER) AS card_type_width,
       (cur.card_model IS NOT NULL AND cm.pos IS NULL) OR (cur.card_type IS NOT NULL AND ct.pos IS NULL) AS rejected
FROM cur LEFT JOIN cm ON cm.value = cur.card_model LEFT JOIN ct ON ct.value = cur.card_type
"""
