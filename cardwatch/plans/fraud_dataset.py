"""The per-payment fraud feature table.

For a period of UTC dates, one row per current payment dated in the period
whose terminal is registered, with 25 columns: card velocity windows
computed over *all* of the card's current payments (any date, with or
without terminal), the same-day gap to the card's previous payment,
calendar flags, terminal coordinates, a 1-based ``id`` numbering the rows by
time (then payment id), and ``time_btw_tx``, the seconds to the next row.

Note the windows compare dates: a row's counts and means include payments
made later the same day. That matches how the training data has always been
built; a live scorer cannot see those later payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import (
    night_day_label,
    night_flag,
    utc_date,
    utc_day_of_year,
    weekend_flag,
    weekend_label,
)
from cardwatch.operators.current import current_payments
from cardwatch.operators.ordering import with_time_order
from cardwatch.operators.velocity import with_card_features
from cardwatch.session import staged
from cardwatch.sources.schemas import FRAUD_DATASET
from cardwatch.sources.tables import read_table

PERIOD_FIRST = "2024-04-01"
PERIOD_LAST = "2024-05-31"
# the longest card window reaches back so many dates
WINDOW_DAYS = 31

_PAYMENT_COLUMNS = ["id", "fk_card_id", "card_number", "fk_terminal_id", "terminal_name", "card_type",
                    "card_model", "payment_at", "mcc", "amount", "fraud"]


def day_number(day: str | dt.date) -> int:
    """Days since 1970-01-01 of an ISO date."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (d - dt.date(1970, 1, 1)).days


def in_period(ts: str, first: str, last: str):
    """UTC date of ``ts`` from ``first`` to ``last``, both included."""
    d = utc_date(ts)
    return (d >= F.lit(first).cast("date")) & (d <= F.lit(last).cast("date"))


def stored_payments(payment: DataFrame, first: str = PERIOD_FIRST, last: str = PERIOD_LAST) -> DataFrame:
    """The current payments that the table of ``first``..``last`` depends on, written once.

    Functions that take ``current`` read them several times without searching
    the feed for the newest versions again. Earlier payments than a card
    window reaches are left out, so ``gap_any`` is not to be used with them.
    """
    day = utc_date("payment_at")
    near = (day >= F.date_sub(F.lit(first).cast("date"), WINDOW_DAYS)) & (day <= F.lit(last).cast("date"))
    # a version dated elsewhere still replaces older ones, but nothing else of it has to travel
    versions = payment.select("id", "update_at", *[F.when(near, F.col(c)).alias(c) for c in _PAYMENT_COLUMNS if c != "id"])
    return staged(current_payments(versions).where(F.col("payment_at").isNotNull()).select(*_PAYMENT_COLUMNS), "current-payments")


def period_features(payment: DataFrame, terminal: DataFrame, first: str, last: str,
                    as_of: bool = False, current: bool = False) -> DataFrame:
    """Current payments of the period that have a registered terminal, with
    card features, coordinates and calendar columns (before global numbering).
    ``as_of`` counts only payments at or before each payment's time. With
    ``current``, ``payment`` holds one row per id already."""
    cur = (payment if current else current_payments(payment)).select(*_PAYMENT_COLUMNS)
    feats = with_card_features(cur, only_days=(day_number(first), day_number(last)), as_of=as_of)
    terms = terminal.select(F.col("id").alias("_t_id"), "coord_x", "coord_y")
    joined = feats.join(terms, feats["fk_terminal_id"] == terms["_t_id"], "inner").drop("_t_id")
    night = night_flag("payment_at")
    wkend = weekend_flag("payment_at")
    return (joined
            .withColumn("ic_night_day", night)
            .withColumn("night_day", night_day_label(F.col("ic_night_day")))
            .withColumn("ic_wkend_wkday", wkend)
            .withColumn("wkend_wkday", weekend_label(F.col("ic_wkend_wkday")))
            .withColumn("day_of_year", utc_day_of_year("payment_at")))


def period_rows(payment: DataFrame, terminal: DataFrame, first: str, last: str,
                columns: tuple[str, ...] = ("id", "payment_at"), current: bool = False) -> DataFrame:
    """The payment ``columns`` of the rows the table keeps: current payments
    dated in the period whose terminal is registered. A cheap skeleton of
    :func:`period_features` (no windows) for row counts and category lists."""
    cur = (payment if current else current_payments(payment)).select(*dict.fromkeys([*columns, "payment_at", "fk_terminal_id"]))
    terms = terminal.select(F.col("id").alias("_t_id"))
    return (cur.where(in_period("payment_at", first, last))
            .join(terms, cur["fk_terminal_id"] == terms["_t_id"], "left_semi")
            .select(*columns))


def build_fraud_dataset(payment: DataFrame, terminal: DataFrame,
                        first: str = PERIOD_FIRST, last: str = PERIOD_LAST, as_of: bool = False,
                        current: bool = False) -> DataFrame:
    """The 25-column fraud feature table for ``first``..``last`` (UTC dates).

    By default the card windows count every payment of a date, including
    later ones (the table's historical definition); ``as_of`` builds the
    leak-free variant whose windows stop at each payment's time. With
    ``current``, ``payment`` comes from :func:`stored_payments`.
    """
    rows = period_features(payment, terminal, first, last, as_of, current)
    ordered = with_time_order(rows, ts="payment_at", tiebreak="id", seq_col="_seq", gap_col="time_btw_tx",
                              counts_from=period_rows(payment, terminal, first, last, current=current))
    return ordered.select(
        F.col("_seq").alias("id"),
        "fk_card_id", "card_number", "terminal_name", "coord_x", "coord_y", "card_type", "card_model",
        "payment_at", "mcc", "amount", "night_day", "ic_night_day", "wkend_wkday", "ic_wkend_wkday",
        "day_of_year", "tx_1d", "avg_1d", "tx_7d", "avg_7d", "tx_30d", "avg_30d", "time_btw_tx",
        F.col("gap_same_day").alias("time_btw_cc_tx"),
        F.round("fraud").cast("int").alias("fraud"),
    )


def fraud_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud feature table for the standard training period."""
    df = build_fraud_dataset(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "terminal"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FRAUD_DATASET.fields])


def fraud_dataset_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud feature table with leak-free windows: only payments at or
    before each payment's time count, as a live scorer would see them."""
    df = build_fraud_dataset(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "terminal"),
                             as_of=True)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FRAUD_DATASET.fields])


# Reference SQL (DuckDB) for the fraud feature table, written with self-joins
# so that it shares nothing with the window-based plan above.
FRAUD_DATASET_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_at DESC NULLS LAST) AS rn FROM payment)
  WHERE rn = 1),
p AS (
  SELECT *, epoch_us(payment_at) AS us, CAST(timezone('UTC', payment_at) AS DATE) AS d,
         CAST(round(amount * 100) AS BIGINT) AS cents
  FROM cur),
sel AS (
  SELECT p.*, t.coord_x, t.coord_y FROM p JOIN terminal t ON p.fk_terminal_id = t.id
  WHERE p.d BETWEEN DATE '2024-04-01' AND DATE '2024-05-31'),
win AS (
  SELECT s.id,
         count(*) FILTER (WHERE q.d = s.d) AS n1, count(q.cents) FILTER (WHERE q.d = s.d) AS a1,
         sum(q.cents) FILTER (WHERE q.d = s.d) AS c1,
         count(*) FILTER (WHERE q.d >= s.d - 6) AS n7, count(q.cents) FILTER (WHERE q.d >= s.d - 6) AS a7,
         sum(q.cents) FILTER (WHERE q.d >= s.d - 6) AS c7,
         count(*) AS n30, count(q.cents) AS a30, sum(q.cents) AS c30,
         max(q.us) FILTER (WHERE q.d = s.d AND q.us < s.us) AS prev_us
  FROM sel s JOIN p q ON q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d
  GROUP BY s.id),
num AS (
  SELECT s.*, row_number() OVER (ORDER BY s.payment_at, s.id) AS seq,
         lead(s.us) OVER (ORDER BY s.payment_at, s.id) AS next_us
  FROM sel s)
SELECT CAST(num.seq AS BIGINT) AS id, num.fk_card_id, num.card_number, num.terminal_name,
       num.coord_x, num.coord_y, num.card_type, num.card_model, num.payment_at, num.mcc, num.amount,
       CASE WHEN hour(timezone('UTC', num.payment_at)) < 8 OR hour(timezone('UTC', num.payment_at)) >= 20
            THEN 'night' ELSE 'day' END AS night_day,
       CASE WHEN hour(timezone('UTC', num.payment_at)) < 8 OR hour(timezone('UTC', num.payment_at)) >= 20
            THEN 1 ELSE 0 END AS ic_night_day,
       CASE WHEN dayofweek(num.d) IN (0, 6) THEN 'wkend' ELSE 'wkday' END AS wkend_wkday,
       CASE WHEN dayofweek(num.d) IN (0, 6) THEN 1 ELSE 0 END AS ic_wkend_wkday,
       CAST(dayofyear(num.d) AS INTEGER) AS day_of_year,
       CAST(w.n1 AS BIGINT) AS tx_1d,
       CASE WHEN w.a1 > 0 THEN sign(w.c1) * ((2 * abs(w.c1) + w.a1) // (2 * w.a1)) / 100.0 END AS avg_1d,
       CAST(w.n7 AS BIGINT) AS tx_7d,
       CASE WHEN w.a7 > 0 THEN sign(w.c7) * ((2 * abs(w.c7) + w.a7) // (2 * w.a7)) / 100.0 END AS avg_7d,
       CAST(w.n30 AS BIGINT) AS tx_30d,
       CASE WHEN w.a30 > 0 THEN sign(w.c30) * ((2 * abs(w.c30) + w.a30) // (2 * w.a30)) / 100.0 END AS avg_30d,
       CAST(coalesce((num.next_us - num.us + 500000) // 1000000, 0) AS BIGINT) AS time_btw_tx,
       CAST(coalesce((num.us - w.prev_us + 500000) // 1000000, 0) AS BIGINT) AS time_btw_cc_tx,
       CAST(round(num.fraud) AS INTEGER) AS fraud
FROM num LEFT JOIN win w ON w.id = num.id
"""

# Reference SQL (DuckDB) for the leak-free table: windows stop at each payment's time.
FRAUD_DATASET_AS_OF_SQL = FRAUD_DATASET_SQL.replace(
    "FROM sel s JOIN p q ON q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d",
    "FROM sel s JOIN p q ON q.card_number = s.card_number AND q.d BETWEEN s.d - 31 AND s.d AND q.us <= s.us")
