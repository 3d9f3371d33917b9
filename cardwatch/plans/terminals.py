"""Terminals at which cards may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import MICROS_PER_DAY, epoch_micros, hour_bucket
from cardwatch.operators.current import current_payments
from cardwatch.plans.payments import CURRENT_PAYMENTS_SQL
from cardwatch.sources.tables import read_table

DAYS = 30


def compromised_terminals(current: DataFrame, terminal: DataFrame, days: int = DAYS) -> DataFrame:
    """Per terminal, how many of its cards suffer fraud within ``days`` of an honest use there.

    ``lift`` compares the terminal's share of such cards with that of all cards.

    Time is cut into periods of ``days``. The next fraud within reach of a
    use lies in the use's own period, where it is enough to know the card's
    last fraud, or in the next one, where it is enough to know the first.
    So uses and frauds are reduced to their first and last times per card
    and period before they are joined, and a card that holds a large share
    of all payments costs no task more than a few rows for each terminal.
    """
    reach = days * MICROS_PER_DAY
    timed = (current.where(F.col("card_number").isNotNull() & F.col("payment_at").isNotNull())
             .select("card_number", "fk_terminal_id", (F.coalesce("fraud", F.lit(0.0)) == 1).alias("is_fraud"),
                     epoch_micros("payment_at").alias("at"), hour_bucket("payment_at", reach).alias("period")))
    frauds = timed.where("is_fraud").groupBy("card_number", "period").agg(F.min("at").alias("first_fraud"), F.max("at").alias("last_fraud"))
    own = frauds.select("card_number", "period", "last_fraud")
    following = frauds.select("card_number", (F.col("period") - 1).alias("period"), "first_fraud")
    uses = (timed.where(~F.col("is_fraud")).join(terminal.select(F.col("id").alias("fk_terminal_id")), "fk_terminal_id", "left_semi")
            .groupBy("card_number", "fk_terminal_id", "period").agg(F.min("at").alias("first_use"), F.max("at").alias("last_use")))
    hit = (F.col("first_use") < F.col("last_fraud")) | (F.col("first_fraud") <= F.col("last_use") + reach)
    cards = (uses.join(own, ["card_number", "period"], "left").join(following, ["card_number", "period"], "left")
             .groupBy("fk_terminal_id", "card_number").agg(F.max(F.coalesce(hit, F.lit(False)).cast("int")).alias("hit")))
    overall = cards.groupBy("card_number").agg(F.max("hit").alias("hit")).agg(F.avg("hit").alias("overall"))
    share = F.col("hit_cards") / F.col("cards")
    return (cards.groupBy(F.col("fk_terminal_id").alias("terminal_id"))
            .agg(F.count(F.lit(1)).alias("cards"), F.sum("hit").alias("hit_cards"))
            .crossJoin(F.broadcast(overall))  # a single row
            .select("terminal_id", "cards", "hit_cards", share.alias("share"),
                    F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift")))


def compromised_terminals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals whose cards often suffer fraud in the 30 days after being used there."""
    return compromised_terminals(current_payments(read_table(spark, data_dir, "payment")), read_table(spark, data_dir, "terminal"))


# DuckDB reference SQL: every use is looked up among all frauds of its card.
COMPROMISED_TERMINALS_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
f AS (SELECT card_number, payment_at FROM cur WHERE fraud = 1 AND card_number IS NOT NULL AND payment_at IS NOT NULL),
u AS (
  SELECT fk_terminal_id, card_number, EXISTS (
    SELECT 1 FROM f WHERE f.card_number = cur.card_number AND f.payment_at > cur.payment_at
      AND f.payment_at <= cur.payment_at + INTERVAL 720 HOUR) AS hit
  FROM cur WHERE card_number IS NOT NULL AND payment_at IS NOT NULL AND fraud IS DISTINCT FROM 1
    AND fk_terminal_id IN (SELECT id FROM terminal)),
o AS (SELECT count(DISTINCT card_number) FILTER (hit) / count(DISTINCT card_number) AS overall FROM u)
SELECT fk_terminal_id AS terminal_id, count(DISTINCT card_number) AS cards,
  count(DISTINCT card_number) FILTER (hit) AS hit_cards, hit_cards / cards AS share,
  CASE WHEN max(overall) > 0 THEN share / max(overall) END AS lift
FROM u, o GROUP BY 1
"""
