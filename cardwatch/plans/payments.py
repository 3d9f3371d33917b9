"""Payment-level feature jobs over the current payments.

Each ``*_job(spark, data_dir)`` reads the source tables from ``data_dir``
and returns a lazy DataFrame; the ``build_*`` functions take DataFrames so
they can be composed with other jobs or fed from a stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numeric import distance_from_origin
from cardwatch.functions.time import (
    night_day_label,
    night_flag,
    utc_date,
    utc_day_of_year,
    utc_hour,
    weekend_flag,
    weekend_label,
)
from cardwatch.operators.current import current_payments
from cardwatch.operators.ordering import with_time_order
from cardwatch.operators.velocity import (
    card_day_totals,
    card_features_for,
    card_velocity_as_of,
    with_card_features,
)
from cardwatch.plans.fraud_dataset import PERIOD_FIRST, PERIOD_LAST, in_period
from cardwatch.session import work_root
from cardwatch.sources.tables import read_table
from cardwatch.streaming.current import merge_feed

# DuckDB reference SQL: the current version of every payment id.
CURRENT_PAYMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_at DESC NULLS LAST) AS rn FROM payment)
WHERE rn = 1
"""

_CUR = f"WITH cur AS ({CURRENT_PAYMENTS_SQL})\n"


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_payments(read_table(spark, data_dir, "payment"))


def payment_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment feed, read with its declared schema, upserted by id into a
    keyed current-state table holding each id's newest version."""
    root = work_root(spark, "payment_current")
    return merge_feed(spark, read_table(spark, data_dir, "payment"), root, batch_id="feed")


def card_day_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean amount of current payments per card and UTC date."""
    return card_day_totals(_current(spark, data_dir))


CARD_DAY_TOTALS_SQL = _CUR + """
, k AS (SELECT card_number, CAST(timezone('UTC', payment_at) AS DATE) AS day,
               CAST(round(amount * 100) AS BIGINT) AS cents FROM cur
        WHERE card_number IS NOT NULL AND payment_at IS NOT NULL)
SELECT card_number, day, count(*) AS payments, count(cents) AS amounts,
       sum(cents) / 100.0 AS amount_sum,
       CASE WHEN count(cents) > 0 THEN sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents))
            // (2 * count(cents))) / 100.0 END AS amount_avg
FROM k GROUP BY card_number, day
"""


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir).select("id", "card_number", "payment_at", "amount")
    return with_card_features(cur)


def card_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card counts and mean amounts over 1, 7 and 32 dates for every current payment."""
    return _features(spark, data_dir).select("id", "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d")


_CARD_PAIRS = _CUR + """
, p AS (SELECT id, card_number, epoch_us(payment_at) AS us, CAST(timezone('UTC', payment_at) AS DATE) AS d,
               CAST(round(amount * 100) AS BIGINT) AS cents FROM cur)
"""

CARD_VELOCITY_SQL = _CARD_PAIRS + """
, w AS (
  SELECT s.id,
         count(*) FILTER (WHERE q.d = s.d) AS n1, count(q.cents) FILTER (WHERE q.d = s.d) AS a1,
         sum(q.cents) FILTER (WHERE q.d = s.d) AS c1,
         count(*) FILTER (WHERE q.d >= s.d - 6) AS n7, count(q.cents) FILTER (WHERE q.d >= s.d - 6) AS a7,
         sum(q.cents) FILTER (WHERE q.d >= s.d - 6) AS c7,
         count(*) AS n30, count(q.cents) AS a30, sum(q.cents) AS c30
  FROM p s JOIN p q ON q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d
  GROUP BY s.id)
SELECT p.id, CAST(w.n1 AS BIGINT) AS tx_1d,
       CASE WHEN w.a1 > 0 THEN sign(w.c1) * ((2 * abs(w.c1) + w.a1) // (2 * w.a1)) / 100.0 END AS avg_1d,
       CAST(w.n7 AS BIGINT) AS tx_7d,
       CASE WHEN w.a7 > 0 THEN sign(w.c7) * ((2 * abs(w.c7) + w.a7) // (2 * w.a7)) / 100.0 END AS avg_7d,
       CAST(w.n30 AS BIGINT) AS tx_30d,
       CASE WHEN w.a30 > 0 THEN sign(w.c30) * ((2 * abs(w.c30) + w.a30) // (2 * w.a30)) / 100.0 END AS avg_30d
FROM p LEFT JOIN w ON w.id = p.id
"""


def card_velocity_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card counts and means over 1, 7 and 32 dates that see only payments at or
    before each payment's time: the leak-free windows a live scorer can compute."""
    cur = _current(spark, data_dir).select("id", "card_number", "payment_at", "amount")
    return card_velocity_as_of(cur)


CARD_VELOCITY_AS_OF_SQL = CARD_VELOCITY_SQL.replace(
    "q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d",
    "q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d AND q.us <= s.us")


def card_gap_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous payment, unbounded and within the same date."""
    return _features(spark, data_dir).select("id", "gap_any", "gap_same_day")


CARD_GAP_SECONDS_SQL = _CARD_PAIRS + """
, g AS (
  SELECT s.id, max(q.us) AS prev_any, max(q.us) FILTER (WHERE q.d = s.d) AS prev_day
  FROM p s JOIN p q ON q.card_number = s.card_number AND q.us < s.us
  GROUP BY s.id)
SELECT p.id,
       CAST(coalesce((p.us - g.prev_any + 500000) // 1000000, 0) AS BIGINT) AS gap_any,
       CAST(coalesce((p.us - g.prev_day + 500000) // 1000000, 0) AS BIGINT) AS gap_same_day
FROM p LEFT JOIN g ON g.id = p.id
"""


def global_time_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current payments numbered by time, with the seconds to the next payment."""
    cur = _current(spark, data_dir).select("id", "payment_at").where(F.col("payment_at").isNotNull())
    return with_time_order(cur).select("id", "seq", "seconds_to_next")


GLOBAL_TIME_ORDER_SQL = _CUR + """
, o AS (SELECT id, epoch_us(payment_at) AS us,
               row_number() OVER (ORDER BY payment_at, id) AS seq,
               lead(epoch_us(payment_at)) OVER (ORDER BY payment_at, id) AS next_us
        FROM cur WHERE payment_at IS NOT NULL)
SELECT id, CAST(seq AS BIGINT) AS seq,
       CAST(coalesce((next_us - us + 500000) // 1000000, 0) AS BIGINT) AS seconds_to_next
FROM o
"""


def build_calendar_flags(cur: DataFrame) -> DataFrame:
    """UTC date, hour, night/day and weekend/weekday flags, day of year."""
    night = night_flag("payment_at")
    wkend = weekend_flag("payment_at")
    return (cur.where(F.col("payment_at").isNotNull()).select(
        "id",
        utc_date("payment_at").alias("day"),
        utc_hour("payment_at").alias("hour"),
        night_day_label(night).alias("night_day"),
        night.alias("ic_night_day"),
        weekend_label(wkend).alias("wkend_wkday"),
        wkend.alias("ic_wkend_wkday"),
        utc_day_of_year("payment_at").alias("day_of_year"),
    ))


def payment_calendar_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, night/day, weekend/weekday and day of year of every current payment, in UTC."""
    return build_calendar_flags(_current(spark, data_dir))


PAYMENT_CALENDAR_FLAGS_SQL = _CUR + """
, c AS (SELECT id, timezone('UTC', payment_at) AS t FROM cur WHERE payment_at IS NOT NULL)
SELECT id, CAST(t AS DATE) AS day, CAST(hour(t) AS INTEGER) AS hour,
       CASE WHEN hour(t) < 8 OR hour(t) >= 20 THEN 'night' ELSE 'day' END AS night_day,
       CASE WHEN hour(t) < 8 OR hour(t) >= 20 THEN 1 ELSE 0 END AS ic_night_day,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 'wkend' ELSE 'wkday' END AS wkend_wkday,
       CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS ic_wkend_wkday,
       CAST(dayofyear(t) AS INTEGER) AS day_of_year
FROM c
"""


def build_payments_with_terminal(cur: DataFrame, terminal: DataFrame) -> DataFrame:
    """Inner join on the terminal id; the terminal register is small per
    payment and Spark broadcasts it when its measured size allows."""
    terms = terminal.select(F.col("id").alias("_t_id"), "coord_x", "coord_y")
    return (cur.join(terms, cur["fk_terminal_id"] == terms["_t_id"], "inner")
            .select("id", "fk_terminal_id", "terminal_name", "coord_x", "coord_y",
                    distance_from_origin(F.col("coord_x"), F.col("coord_y")).alias("distance")))


def payments_with_terminal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments with a registered terminal, its coordinates and distance from the origin."""
    return build_payments_with_terminal(_current(spark, data_dir), read_table(spark, data_dir, "terminal"))


PAYMENTS_WITH_TERMINAL_SQL = _CUR + """
SELECT cur.id, cur.fk_terminal_id, cur.terminal_name, t.coord_x, t.coord_y,
       sqrt(t.coord_x * t.coord_x + t.coord_y * t.coord_y) AS distance
FROM cur JOIN terminal t ON cur.fk_terminal_id = t.id
"""


def payments_in_period_job(spark: SparkSession, data_dir: str,
                           first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """Current payments whose UTC date lies from ``first`` to ``last``, both included."""
    return (_current(spark, data_dir).where(in_period("payment_at", first, last))
            .select("id", "card_number", "payment_at", "amount"))


PAYMENTS_IN_PERIOD_SQL = _CUR + """
SELECT id, card_number, payment_at, amount FROM cur
WHERE CAST(timezone('UTC', payment_at) AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-05-31'
"""


def build_card_latest_features(payment: DataFrame, terminal: DataFrame,
                               cards: list[str] | None = None, current: bool = False) -> DataFrame:
    """Per card, its newest current payment that has a registered terminal,
    with velocity windows over all the card's payments and the unbounded gap
    to its previous payment. ``cards`` restricts the lookup to those card
    numbers (exact text); a card without such a payment gives no row. With
    ``current``, ``payment`` holds one row per id already.

    The newest payment per card is an aggregate (``max_by``) that combines
    partially before the shuffle, so a hot card does not land in one task.
    """
    cur = (payment if current else current_payments(payment)).select(
        "id", "card_number", "payment_at", "amount", "fk_terminal_id", "card_model", "card_type")
    if cards is not None:
        cur = cur.where(F.col("card_number").isin(list(cards)))
    terms = terminal.select(F.col("id").alias("_t_id"), "coord_x", "coord_y")
    linked = (cur.where(F.col("card_number").isNotNull() & F.col("payment_at").isNotNull())
              .join(terms, cur["fk_terminal_id"] == terms["_t_id"], "inner"))
    latest = (linked.groupBy("card_number")
              .agg(F.max_by(F.struct("id", "payment_at", "card_model", "card_type", "coord_x", "coord_y"),
                            F.struct("payment_at", "id")).alias("_r"))
              .select("card_number", "_r.*"))
    feats = card_features_for(cur.select("id", "card_number", "payment_at", "amount"), latest)
    return feats.select(
        "card_number", "payment_at", "card_model", "card_type", "coord_x", "coord_y",
        "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d",
        F.col("gap_any").alias("time_btw_cc_tx"))


def card_latest_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup feature row of every card."""
    return build_card_latest_features(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "terminal"))


CARD_LATEST_FEATURES_SQL = _CARD_PAIRS.replace(
    "CAST(round(amount * 100) AS BIGINT) AS cents FROM cur",
    "CAST(round(amount * 100) AS BIGINT) AS cents, payment_at, fk_terminal_id, card_model, card_type FROM cur") + """
, latest AS (
  SELECT * FROM (
    SELECT p.*, t.coord_x, t.coord_y,
           row_number() OVER (PARTITION BY p.card_number ORDER BY p.payment_at DESC, p.id DESC) AS rn
    FROM p JOIN terminal t ON p.fk_terminal_id = t.id
    WHERE p.card_number IS NOT NULL AND p.payment_at IS NOT NULL)
  WHERE rn = 1),
w AS (
  SELECT s.card_number,
         count(*) FILTER (WHERE q.d = s.d) AS n1, count(q.cents) FILTER (WHERE q.d = s.d) AS a1,
         sum(q.cents) FILTER (WHERE q.d = s.d) AS c1,
         count(*) FILTER (WHERE q.d >= s.d - 6) AS n7, count(q.cents) FILTER (WHERE q.d >= s.d - 6) AS a7,
         sum(q.cents) FILTER (WHERE q.d >= s.d - 6) AS c7,
         count(*) AS n30, count(q.cents) AS a30, sum(q.cents) AS c30
  FROM latest s JOIN p q ON q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d
  GROUP BY s.card_number),
g AS (
  SELECT s.card_number, max(q.us) AS prev_us
  FROM latest s JOIN p q ON q.card_number = s.card_number AND q.us < s.us
  GROUP BY s.card_number)
SELECT l.card_number, l.payment_at, l.card_model, l.card_type, l.coord_x, l.coord_y,
       CAST(w.n1 AS BIGINT) AS tx_1d,
       CASE WHEN w.a1 > 0 THEN sign(w.c1) * ((2 * abs(w.c1) + w.a1) // (2 * w.a1)) / 100.0 END AS avg_1d,
       CAST(w.n7 AS BIGINT) AS tx_7d,
       CASE WHEN w.a7 > 0 THEN sign(w.c7) * ((2 * abs(w.c7) + w.a7) // (2 * w.a7)) / 100.0 END AS avg_7d,
       CAST(w.n30 AS BIGINT) AS tx_30d,
       CASE WHEN w.a30 > 0 THEN sign(w.c30) * ((2 * abs(w.c30) + w.a30) // (2 * w.a30)) / 100.0 END AS avg_30d,
       CAST(coalesce((l.us - g.prev_us + 500000) // 1000000, 0) AS BIGINT) AS time_btw_cc_tx
FROM latest l JOIN w ON w.card_number = l.card_number LEFT JOIN g ON g.card_number = l.card_number
"""
