"""Monitoring reports over the payment feed.

Every report is one or two aggregates that combine partially before their
shuffle, so hot cards, busy terminals and busy days cost one partial row per
partition rather than one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import distance_from_origin, safe_ratio, to_cents
from cardwatch.functions.time import (
    MICROS_PER_HOUR,
    epoch_micros,
    night_day_label,
    night_flag,
    seconds_truncated,
    utc_date,
    weekend_flag,
    weekend_label,
)
from cardwatch.operators.current import current_payments
from cardwatch.plans.payments import CURRENT_PAYMENTS_SQL
from cardwatch.sources.tables import read_table

_CUR = f"WITH cur AS ({CURRENT_PAYMENTS_SQL})\n"


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_payments(read_table(spark, data_dir, "payment"))


def _label_counts() -> list:
    return [
        F.count(F.lit(1)).alias("payments"),
        F.count("fraud").alias("labeled"),
        F.count_if(F.col("fraud") == 1).alias("frauds"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate", safe_ratio(F.col("frauds"), F.col("labeled")))


# --- hot keys -----------------------------------------------------------------

def build_top_cards(cur: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cards with most payments and their share of all payments.

    Counts per card combine partially; the top ``k`` is a per-partition
    top-k merged on one task (``k`` rows each). The grand total rides along
    as one extra row of that small result, so no join is needed.
    """
    per_card = cur.groupBy("card_number").agg(F.count(F.lit(1)).alias("payments"))
    top = (per_card.where(F.col("card_number").isNotNull())
           .orderBy(F.col("payments").desc(), F.col("card_number").asc())
           .limit(k)
           .withColumn("_total", F.lit(None).cast("long")))
    total = cur.agg(F.count(F.lit(1)).alias("_total")).select(
        F.lit(None).cast("string").alias("card_number"), F.lit(None).cast("long").alias("payments"), "_total")
    both = top.unionByName(total)
    everything = Window.partitionBy(F.lit(0))
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("payments").desc(), F.col("card_number").asc())
    return (both.withColumn("_grand", F.max("_total").over(everything))
            .where(F.col("card_number").isNotNull())
            .select(F.row_number().over(ordered).cast("int").alias("rank"), "card_number", "payments",
                    (F.col("payments") / F.col("_grand")).alias("share")))


def top_cards_by_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cards with the most current payments and their share of all payments."""
    return build_top_cards(_current(spark, data_dir), 20)


TOP_CARDS_BY_VOLUME_SQL = _CUR + """
, c AS (SELECT card_number, count(*) AS payments FROM cur WHERE card_number IS NOT NULL GROUP BY card_number),
r AS (SELECT *, row_number() OVER (ORDER BY payments DESC, card_number ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, card_number, payments,
       payments / (SELECT count(*) FROM cur) AS share
FROM r WHERE rank <= 20
"""


# --- daily and calendar summaries ---------------------------------------------

def daily_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: payments, labeled payments, frauds, fraud rate and total amount."""
    cur = _current(spark, data_dir).where(F.col("payment_at").isNotNull())
    agg = cur.groupBy(utc_date("payment_at").alias("day")).agg(
        *_label_counts(), F.sum(to_cents(F.col("amount"))).alias("_cents"))
    return _with_rate(agg).select("day", "payments", "labeled", "frauds", "fraud_rate",
                                  (F.col("_cents") / F.lit(100.0)).alias("amount_sum"))


DAILY_FRAUD_SUMMARY_SQL = _CUR + """
SELECT CAST(timezone('UTC', payment_at) AS DATE) AS day, count(*) AS payments, count(fraud) AS labeled,
       count(*) FILTER (WHERE fraud = 1) AS frauds,
       CASE WHEN count(fraud) > 0 THEN (count(*) FILTER (WHERE fraud = 1)) / count(fraud) END AS fraud_rate,
       sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS amount_sum
FROM cur WHERE payment_at IS NOT NULL GROUP BY 1
"""


def fraud_rate_by_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by night/day and weekend/weekday."""
    cur = _current(spark, data_dir).where(F.col("payment_at").isNotNull())
    agg = cur.groupBy(night_day_label(night_flag("payment_at")).alias("night_day"),
                      weekend_label(weekend_flag("payment_at")).alias("wkend_wkday")).agg(*_label_counts())
    return _with_rate(agg).select("night_day", "wkend_wkday", "payments", "labeled", "frauds", "fraud_rate")


FRAUD_RATE_BY_CALENDAR_SQL = _CUR + """
, c AS (SELECT timezone('UTC', payment_at) AS t, fraud FROM cur WHERE payment_at IS NOT NULL)
SELECT CASE WHEN hour(t) < 8 OR hour(t) >= 20 THEN 'night' ELSE 'day' END AS night_day,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 'wkend' ELSE 'wkday' END AS wkend_wkday,
       count(*) AS payments, count(fraud) AS labeled, count(*) FILTER (WHERE fraud = 1) AS frauds,
       CASE WHEN count(fraud) > 0 THEN (count(*) FILTER (WHERE fraud = 1)) / count(fraud) END AS fraud_rate
FROM c GROUP BY 1, 2
"""


def terminal_fraud_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered terminal: payments, labeled, frauds, fraud rate and distance from the origin.

    Payments are aggregated per terminal id before the join, so busy
    terminals collapse to one row each before meeting the register.
    """
    cur = _current(spark, data_dir)
    per_terminal = (cur.where(F.col("fk_terminal_id").isNotNull())
                    .groupBy("fk_terminal_id").agg(*_label_counts()))
    terms = read_table(spark, data_dir, "terminal").select("id", "coord_x", "coord_y")
    joined = per_terminal.join(terms, per_terminal["fk_terminal_id"] == terms["id"], "inner")
    return _with_rate(joined).select(
        F.col("fk_terminal_id").alias("terminal_id"), "payments", "labeled", "frauds", "fraud_rate",
        distance_from_origin(F.col("coord_x"), F.col("coord_y")).alias("distance"))


TERMINAL_FRAUD_SUMMARY_SQL = _CUR + """
SELECT t.id AS terminal_id, count(*) AS payments, count(cur.fraud) AS labeled,
       count(*) FILTER (WHERE cur.fraud = 1) AS frauds,
       CASE WHEN count(cur.fraud) > 0 THEN (count(*) FILTER (WHERE cur.fraud = 1)) / count(cur.fraud) END
         AS fraud_rate,
       any_value(sqrt(t.coord_x * t.coord_x + t.coord_y * t.coord_y)) AS distance
FROM cur JOIN terminal t ON cur.fk_terminal_id = t.id
GROUP BY t.id
"""


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments per fraud label value; unlabeled rows left out."""
    cur = _current(spark, data_dir)
    return cur.where(F.col("fraud").isNotNull()).groupBy("fraud").agg(F.count(F.lit(1)).alias("rows"))


CLASS_COUNTS_SQL = _CUR + """
SELECT fraud, count(*) AS rows FROM cur WHERE fraud IS NOT NULL GROUP BY fraud
"""


def orphan_terminal_refs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments whose non-null terminal reference matches no registered terminal."""
    cur = _current(spark, data_dir).where(F.col("fk_terminal_id").isNotNull())
    terms = read_table(spark, data_dir, "terminal").select("id")
    return (cur.join(terms, cur["fk_terminal_id"] == terms["id"], "left_anti")
            .select("id", "fk_terminal_id", "terminal_name"))


ORPHAN_TERMINAL_REFS_SQL = _CUR + """
SELECT id, fk_terminal_id, terminal_name FROM cur
WHERE fk_terminal_id IS NOT NULL AND fk_terminal_id NOT IN (SELECT id FROM terminal)
"""


# --- feed health ----------------------------------------------------------------

def late_arrival_report_job(spark: SparkSession, data_dir: str,
                            threshold_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per payment date: payments, those written more than the threshold after
    they happened, and the longest delay in whole seconds."""
    cur = _current(spark, data_dir).where(F.col("payment_at").isNotNull())
    delay = epoch_micros("create_at") - epoch_micros("payment_at")
    agg = cur.groupBy(utc_date("payment_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(delay > F.lit(threshold_micros)).alias("late"),
        F.max(delay).alias("_max_delay"))
    return agg.select("day", "payments", "late",
                      seconds_truncated(F.col("_max_delay")).alias("max_delay_seconds"))


LATE_ARRIVAL_REPORT_SQL = _CUR + """
, c AS (SELECT CAST(timezone('UTC', payment_at) AS DATE) AS day,
               epoch_us(create_at) - epoch_us(payment_at) AS delay FROM cur WHERE payment_at IS NOT NULL)
SELECT day, count(*) AS payments, count(*) FILTER (WHERE delay > 3600000000) AS late,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM c GROUP BY day
"""


def feed_repeat_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date the feed wrote rows: rows, exact re-deliveries, and
    versions superseded by a newer one (a null ``update_at`` ranks lowest).

    One shuffle of the narrow (id, update_at) projection by id serves both
    windows - the newest version of the id, and the first copy of each
    (id, update_at) - since partitioning by id also clusters each pair.
    """
    raw = read_table(spark, data_dir, "payment").select("id", "update_at")
    version = F.coalesce(epoch_micros("update_at"), F.lit(-(2**63)))
    per_id = Window.partitionBy("id")
    per_pair = Window.partitionBy("id", "update_at").orderBy(F.lit(0))
    flagged = (raw.withColumn("_newest", F.max(version).over(per_id))
               .withColumn("_first_copy", F.row_number().over(per_pair) == 1))
    return flagged.groupBy(utc_date("update_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_if("_first_copy")).alias("repeats"),
        F.count_if(F.col("_first_copy") & (version < F.col("_newest"))).alias("superseded"))


FEED_REPEAT_REPORT_SQL = """
WITH pairs AS (SELECT id, update_at, count(*) AS copies FROM payment GROUP BY id, update_at),
mx AS (SELECT id, max(update_at) AS newest FROM payment GROUP BY id)
SELECT CAST(timezone('UTC', p.update_at) AS DATE) AS day, CAST(sum(p.copies) AS BIGINT) AS rows,
       CAST(sum(p.copies) - count(*) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE (p.update_at IS NULL AND mx.newest IS NOT NULL) OR p.update_at < mx.newest)
         AS superseded
FROM pairs p JOIN mx ON mx.id = p.id
GROUP BY 1
"""


# --- sketches -------------------------------------------------------------------

HLL_LG_K = 14  # 16,384 registers: about 0.8% standard error, exact for small sets


def approx_distinct_cards_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: exact payments and an HLL estimate of distinct active cards.

    The sketch is mergeable, so the aggregate combines partially and the
    per-day state stays a few kilobytes however many cards pay.
    """
    cur = _current(spark, data_dir).where(F.col("payment_at").isNotNull())
    return cur.groupBy(utc_date("payment_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "card_number"), HLL_LG_K)).alias("cards"))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per merchant category: the exact number of amounts and approximate
    median, 90th and 99th percentile (rank error at most 1/accuracy)."""
    cur = _current(spark, data_dir).where(F.col("mcc").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("mcc").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
            .select("mcc", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
