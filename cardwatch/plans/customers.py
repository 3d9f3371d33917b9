"""Customer features and segmentation.

The bank's customer export is reduced to four single-precision features
(age, dependants, an education score and an income score), validated, and
segmented into five clusters by k-means on the unscaled features.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import encoding as E
from cardwatch.operators.current import distinct_rows
from cardwatch.operators.kmeans import assign_nearest, fit_kmeans
from cardwatch.session import work_root
from cardwatch.sources.schemas import CUSTOMER_FEATURES
from cardwatch.sources.tables import read_table

# Education level -> score, matched exactly (case and spaces matter).
EDUCATION_SCORES: dict[str, int] = {
    "Uneducated": 0,
    "Unknown": 0,
    "High School": 1,
    "College": 2,
    "Graduate": 3,
    "Post-Graduate": 4,
    "Doctorate": 5,
}

# Income band -> score, matched exactly.
INCOME_SCORES: dict[str, int] = {
    "Unknown": 0,
    "Less than $40K": 1,
    "$40K - $60K": 2,
    "$60K - $80K": 3,
    "$80K - $120K": 4,
    "$120K +": 5,
}

# The new customer probed after fitting: age, dependants, education, income.
NEW_CUSTOMER: tuple[float, float, float, float] = (40.0, 3.0, 0.0, 3.0)

SEGMENTS = 5
SEGMENT_PASSES = 5
SEGMENT_SEED = 1729


def _score(col: str, scores: dict[str, int]):
    mapping = F.create_map(*[x for k, v in scores.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.col(col))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer export, one row per customer number."""
    return distinct_rows(read_table(spark, data_dir, "customer_profile"), ["CLIENTNUM"])


def build_customer_features(profile: DataFrame) -> DataFrame:
    """CLIENTNUM and the four float features; unmapped or null values give null."""
    return profile.select(
        "CLIENTNUM",
        F.col("Customer_Age").cast("float").alias("Customer_Age"),
        F.col("Dependent_count").cast("float").alias("Dependent_count"),
        _score("Education_Level", EDUCATION_SCORES).cast("float").alias("Education_Level_Quality"),
        _score("Income_Category", INCOME_SCORES).cast("float").alias("Income_Category_Quality"),
    )


def write_feature_matrix(features: DataFrame, path: str) -> None:
    """The four features as a headerless CSV, in feature order."""
    features.select(*CUSTOMER_FEATURES).write.mode("overwrite").option("header", "false").csv(path)


def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four single-precision customer features, also written as a headerless CSV matrix."""
    feats = build_customer_features(customers(spark, data_dir))
    write_feature_matrix(feats, os.path.join(work_root(spark, "customer_features"), "matrix"))
    return feats


CUSTOMER_FEATURES_SQL = """
SELECT DISTINCT CLIENTNUM, CAST(Customer_Age AS FLOAT) AS Customer_Age,
       CAST(Dependent_count AS FLOAT) AS Dependent_count,
       CAST(CASE Education_Level WHEN 'Uneducated' THEN 0 WHEN 'Unknown' THEN 0 WHEN 'High School' THEN 1
            WHEN 'College' THEN 2 WHEN 'Graduate' THEN 3 WHEN 'Post-Graduate' THEN 4 WHEN 'Doctorate' THEN 5
            END AS FLOAT) AS Education_Level_Quality,
       CAST(CASE Income_Category WHEN 'Unknown' THEN 0 WHEN 'Less than $40K' THEN 1 WHEN '$40K - $60K' THEN 2
            WHEN '$60K - $80K' THEN 3 WHEN '$80K - $120K' THEN 4 WHEN '$120K +' THEN 5
            END AS FLOAT) AS Income_Category_Quality
FROM customer_profile
"""


def rejected_customers(profile: DataFrame) -> DataFrame:
    """(CLIENTNUM, reason, value) for every rule a customer fails."""
    checks = F.array(
        F.when(F.col("Customer_Age").isNull(),
               F.struct(F.lit("null_age").alias("reason"), F.lit(None).cast("string").alias("value"))),
        F.when(F.col("Dependent_count").isNull(),
               F.struct(F.lit("null_dependants").alias("reason"), F.lit(None).cast("string").alias("value"))),
        F.when(_score("Education_Level", EDUCATION_SCORES).isNull(),
               F.struct(F.lit("unmapped_education").alias("reason"), F.col("Education_Level").alias("value"))),
        F.when(_score("Income_Category", INCOME_SCORES).isNull(),
               F.struct(F.lit("unmapped_income").alias("reason"), F.col("Income_Category").alias("value"))),
    )
    return (profile.select("CLIENTNUM", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("_r"))
            .select("CLIENTNUM", "_r.reason", "_r.value"))


def validate_customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that cannot become complete segmentation features, with every reason.

    The rejects are written to a quarantine table and returned from it.
    """
    path = os.path.join(work_root(spark, "validate_customer_profile"), "quarantine")
    rejected_customers(customers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_CUSTOMER_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profile)
SELECT CLIENTNUM, 'null_age' AS reason, CAST(NULL AS VARCHAR) AS value FROM c WHERE Customer_Age IS NULL
UNION ALL SELECT CLIENTNUM, 'null_dependants', NULL FROM c WHERE Dependent_count IS NULL
UNION ALL SELECT CLIENTNUM, 'unmapped_education', Education_Level FROM c
  WHERE Education_Level IS NULL OR Education_Level NOT IN
        ('Uneducated', 'Unknown', 'High School', 'College', 'Graduate', 'Post-Graduate', 'Doctorate')
UNION ALL SELECT CLIENTNUM, 'unmapped_income', Income_Category FROM c
  WHERE Income_Category IS NULL OR Income_Category NOT IN
        ('Unknown', 'Less than $40K', '$40K - $60K', '$60K - $80K', '$80K - $120K', '$120K +')
"""


def standard_scale_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer age and credit limit standardised by population mean and deviation."""
    profile = customers(spark, data_dir)
    stats = E.fit_standard_scaler(profile, ["Customer_Age", "Credit_Limit"])
    return profile.select("CLIENTNUM",
                          E.standard_scaled("Customer_Age", stats["Customer_Age"]).alias("age_scaled"),
                          E.standard_scaled("Credit_Limit", stats["Credit_Limit"]).alias("credit_limit_scaled"))


STANDARD_SCALE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profile),
s AS (SELECT avg(Customer_Age) AS ma, stddev_pop(Customer_Age) AS sa,
             avg(Credit_Limit) AS ml, stddev_pop(Credit_Limit) AS sl FROM c)
SELECT CLIENTNUM,
       CASE WHEN Customer_Age IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (Customer_Age - ma) / sa END AS age_scaled,
       CASE WHEN Credit_Limit IS NULL THEN NULL WHEN sl = 0 THEN 0.0 ELSE (Credit_Limit - ml) / sl END
         AS credit_limit_scaled
FROM c, s
"""


def column_transform_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled age and credit limit plus gender indicators; every other column dropped."""
    profile = customers(spark, data_dir)
    stats = E.fit_standard_scaler(profile, ["Customer_Age", "Credit_Limit"])
    genders = E.fit_categories(profile, "Gender")
    return profile.select(
        "CLIENTNUM",
        E.standard_scaled("Customer_Age", stats["Customer_Age"]).alias("Customer_Age"),
        E.standard_scaled("Credit_Limit", stats["Credit_Limit"]).alias("Credit_Limit"),
        *E.one_hot_columns("Gender", genders))


COLUMN_TRANSFORM_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_profile),
s AS (SELECT avg(Customer_Age) AS ma, stddev_pop(Customer_Age) AS sa,
             avg(Credit_Limit) AS ml, stddev_pop(Credit_Limit) AS sl FROM c)
SELECT CLIENTNUM,
       CASE WHEN Customer_Age IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (Customer_Age - ma) / sa END AS Customer_Age,
       CASE WHEN Credit_Limit IS NULL THEN NULL WHEN sl = 0 THEN 0.0 ELSE (Credit_Limit - ml) / sl END
         AS Credit_Limit,
       CAST(coalesce(Gender = 'F', false) AS INTEGER) AS Gender_F,
       CAST(coalesce(Gender = 'M', false) AS INTEGER) AS Gender_M
FROM c, s
"""

# Five given segment centres over (age, dependants, education, income), cluster 0-4.
GIVEN_CENTRES: list[list[float]] = [
    [30.0, 1.0, 1.0, 1.0],
    [40.0, 2.0, 3.0, 2.0],
    [50.0, 3.0, 2.0, 4.0],
    [60.0, 1.0, 4.0, 1.0],
    [45.0, 4.0, 0.0, 3.0],
]


def kmeans_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's nearest given centre and the distance to it."""
    feats = build_customer_features(customers(spark, data_dir))
    return assign_nearest(feats, CUSTOMER_FEATURES, GIVEN_CENTRES, "CLUSTER", "distance").select(
        "CLIENTNUM", "CLUSTER", "distance")


def _centre_distance_sql(i: int, c: list[float]) -> str:
    f = ["Customer_Age", "Dependent_count", "Education_Level_Quality", "Income_Category_Quality"]
    return " + ".join(f"(CAST({col} AS DOUBLE) - {v}) * (CAST({col} AS DOUBLE) - {v})" for col, v in zip(f, c))


KMEANS_ASSIGN_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
d AS (SELECT CLIENTNUM, Customer_Age, Dependent_count, Education_Level_Quality, Income_Category_Quality,
             {", ".join(f"{_centre_distance_sql(i, c)} AS d{i}" for i, c in enumerate(GIVEN_CENTRES))}
      FROM f),
b AS (SELECT *, least(d0, d1, d2, d3, d4) AS m FROM d)
SELECT CLIENTNUM,
       CAST(CASE WHEN m IS NULL THEN NULL WHEN d0 = m THEN 0 WHEN d1 = m THEN 1 WHEN d2 = m THEN 2
                 WHEN d3 = m THEN 3 ELSE 4 END AS INTEGER) AS CLUSTER,
       sqrt(m) AS distance
FROM b
"""


def complete_features(feats: DataFrame) -> DataFrame:
    """Rows whose four segmentation features are all present."""
    cond = F.lit(True)
    for f in CUSTOMER_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return feats.where(cond)


def fit_segments(feats: DataFrame, k: int = SEGMENTS, passes: int = SEGMENT_PASSES,
                 seed: int = SEGMENT_SEED) -> tuple[list[list[float]], list[int]]:
    """Seeded k-means centres and last-pass sizes of the complete rows."""
    return fit_kmeans(complete_features(feats), CUSTOMER_FEATURES, "CLIENTNUM", k, passes, seed)


def centres_table(spark: SparkSession, centres: list[list[float]], sizes: list[int]) -> DataFrame:
    """The centres as a table: cluster number, four coordinates, size."""
    rows = [(i, *c, s) for i, (c, s) in enumerate(zip(centres, sizes))]
    return spark.createDataFrame(rows, "cluster int, Customer_Age double, Dependent_count double, "
                                       "Education_Level_Quality double, Income_Category_Quality double, size long")


def load_centres(spark: SparkSession, path: str) -> list[list[float]]:
    """Centres saved by :func:`centres_table`, in cluster order."""
    rows = spark.read.parquet(path).orderBy("cluster").collect()
    return [[r[f] for f in CUSTOMER_FEATURES] for r in rows]


def kmeans_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means centres of the complete customer features, saved as a reusable table."""
    feats = build_customer_features(customers(spark, data_dir))
    centres, sizes = fit_segments(feats)
    path = os.path.join(work_root(spark, "kmeans_fit"), "centres")
    centres_table(spark, centres, sizes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_segments(spark: SparkSession, feats: DataFrame, out_dir: str,
                   new_customers: list[tuple[float, float, float, float]] | None = None) -> DataFrame:
    """Fit segments on complete rows, save centres and left-out rows, and label
    the complete rows plus ``new_customers`` (null CLIENTNUM)."""
    complete = complete_features(feats)
    (feats.join(complete.select("CLIENTNUM"), "CLIENTNUM", "left_anti")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "left_out")))
    centres, sizes = fit_segments(feats)
    centres_table(spark, centres, sizes).write.mode("overwrite").parquet(os.path.join(out_dir, "centres"))
    rows = complete
    if new_customers:
        extra = spark.createDataFrame([(None, *v) for v in new_customers], feats.schema)
        rows = rows.unionByName(extra)
    return assign_nearest(rows, CUSTOMER_FEATURES, centres, "CLUSTER")


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five customer segments; existing customers and one new customer labelled."""
    feats = build_customer_features(customers(spark, data_dir))
    return build_segments(spark, feats, work_root(spark, "customer_segments"), [NEW_CUSTOMER])


def customer_segment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each segment over existing customers."""
    seg = customer_segments_job(spark, data_dir).where(F.col("CLIENTNUM").isNotNull())
    return seg.groupBy("CLUSTER").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Customer_Age").alias("mean_age"), F.avg("Dependent_count").alias("mean_dependants"),
        F.avg("Education_Level_Quality").alias("mean_education"),
        F.avg("Income_Category_Quality").alias("mean_income"))
