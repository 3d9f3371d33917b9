"""Data-quality audits: schema constraints, unusable rows, column profiles.

The source database declared keys, not-null columns and text lengths. The
lake enforces none of them on write, so these jobs count and list the
violations instead. Jobs that set rows aside write a quarantine table and
the usable rows apart, below the session's checkpoint folder, and return
the quarantine read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.current import current_payments
from cardwatch.operators.profile import profile_columns
from cardwatch.plans.payments import CURRENT_PAYMENTS_SQL
from cardwatch.session import work_root
from cardwatch.sources.schemas import PAYMENT_TEXT_LIMITS, TERMINAL_TEXT_LIMITS
from cardwatch.sources.tables import read_table

_CUR = f"WITH cur AS ({CURRENT_PAYMENTS_SQL})\n"


def constraint_violations(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Violations of a primary key, its not-null rule and text-length limits.

    One aggregate pass counts every rule; the distinct key count is exact.
    """
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("pk"),
        F.count_if(F.col(key).isNull()).alias("nn"),
    ] + [F.count_if(F.length(F.col(c)) > F.lit(n)).alias(f"len_{c}") for c, n in limits.items()]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
                        F.col("pk").alias("violations")),
               F.struct(F.lit("not_null").alias("rule"), F.lit(key).alias("column_name"),
                        F.col("nn").alias("violations"))]
    entries += [F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
                         F.col(f"len_{c}").alias("violations")) for c in limits]
    return (wide.select(F.explode(F.array(*entries)).alias("_e"))
            .select(F.lit(table).alias("table_name"), "_e.rule", "_e.column_name",
                    F.col("_e.violations").cast("long").alias("violations")))


def audit_table_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and text-length violations in the raw payment and terminal tables."""
    pay = constraint_violations(read_table(spark, data_dir, "payment"), "payment", "id", PAYMENT_TEXT_LIMITS)
    term = constraint_violations(read_table(spark, data_dir, "terminal"), "terminal", "id",
                                 TERMINAL_TEXT_LIMITS)
    return pay.unionByName(term)


def _length_sql(table: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'max_length' AS rule, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {table}"
        for c, n in limits.items())


AUDIT_TABLE_CONSTRAINTS_SQL = f"""
SELECT 'payment' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
       count(*) - count(DISTINCT id) AS violations FROM payment
UNION ALL SELECT 'payment', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM payment
UNION ALL {_length_sql('payment', PAYMENT_TEXT_LIMITS)}
UNION ALL SELECT 'terminal', 'primary_key', 'id', count(*) - count(DISTINCT id) FROM terminal
UNION ALL SELECT 'terminal', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM terminal
UNION ALL {_length_sql('terminal', TERMINAL_TEXT_LIMITS)}
"""


def quarantine_reasons(cur: DataFrame, terminal: DataFrame) -> DataFrame:
    """``cur`` with ``reasons``, the array of every rule the row fails.

    Rules: null_card, null_time, unknown_terminal (null or unregistered),
    too_long (any text column over its schema limit). Values are checked as
    stored, without trimming or case folding.
    """
    terms = terminal.select(F.col("id").alias("_t_id")).distinct()
    joined = cur.join(terms, cur["fk_terminal_id"] == terms["_t_id"], "left")
    too_long = F.lit(False)
    for c, n in PAYMENT_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))
    reasons = F.filter(F.array(
        F.when(F.col("card_number").isNull(), F.lit("null_card")),
        F.when(F.col("payment_at").isNull(), F.lit("null_time")),
        F.when(F.col("_t_id").isNull(), F.lit("unknown_terminal")),
        F.when(too_long, F.lit("too_long")),
    ), lambda r: r.isNotNull())
    return joined.withColumn("reasons", reasons).drop("_t_id")


def split_usable_payments(cur: DataFrame, terminal: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the quarantine (id, reason) and the usable current payments apart.

    Returns the two table paths. Each is written in overwrite mode as one
    job, so a rerun replaces a failed or earlier attempt.
    """
    flagged = quarantine_reasons(cur, terminal)
    quarantine_path = os.path.join(out_dir, "quarantine")
    usable_path = os.path.join(out_dir, "usable")
    (flagged.select("id", F.explode("reasons").alias("reason"))
     .write.mode("overwrite").parquet(quarantine_path))
    (flagged.where(F.size("reasons") == 0).drop("reasons")
     .write.mode("overwrite").parquet(usable_path))
    return quarantine_path, usable_path


def quarantine_invalid_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each current payment is unusable for card features."""
    out = work_root(spark, "quarantine_invalid_payments")
    quarantine_path, _ = split_usable_payments(
        current_payments(read_table(spark, data_dir, "payment")), read_table(spark, data_dir, "terminal"), out)
    return spark.read.parquet(quarantine_path)


QUARANTINE_INVALID_PAYMENTS_SQL = _CUR + """
SELECT id, 'null_card' AS reason FROM cur WHERE card_number IS NULL
UNION ALL SELECT id, 'null_time' FROM cur WHERE payment_at IS NULL
UNION ALL SELECT id, 'unknown_terminal' FROM cur
  WHERE fk_terminal_id IS NULL OR fk_terminal_id NOT IN (SELECT id FROM terminal)
UNION ALL SELECT id, 'too_long' FROM cur
  WHERE length(card_number) > 200 OR length(terminal_name) > 200 OR length(card_type) > 200
     OR length(card_model) > 200 OR length(mcc) > 10 OR length(status) > 200 OR length(currency) > 10
     OR length(tenant_id) > 200
"""


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, non-null and exact distinct count of every raw payment column."""
    return profile_columns(read_table(spark, data_dir, "payment"))


def approx_table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the table profile, with an HLL estimate instead of the exact distinct count."""
    return profile_columns(read_table(spark, data_dir, "payment"), approximate=True)


_PROFILE_COLUMNS = [("id", "bigint"), ("fk_card_id", "bigint"), ("card_number", "string"),
                    ("fk_terminal_id", "bigint"), ("terminal_name", "string"), ("card_type", "string"),
                    ("card_model", "string"), ("payment_at", "timestamp"), ("mcc", "string"),
                    ("status", "string"), ("currency", "string"), ("amount", "double"),
                    ("create_at", "timestamp"), ("update_at", "timestamp"), ("tenant_id", "string"),
                    ("fraud", "double")]

TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM payment"
    for i, (c, t) in enumerate(_PROFILE_COLUMNS))
