"""Per-card velocity windows and gaps between a card's payments.

Definitions (all on current payments, UTC dates, card compared as exact text):

* ``tx_Nd`` counts the card's payments dated ``d-k .. d`` where ``d`` is the
  payment's date and ``k`` is 0, 6 and 31 by default (so the "30 day" window
  spans 32 dates). Later payments of the same date count too.
* ``avg_Nd`` is the mean of their non-null amounts, rounded to the cent half
  away from zero; null when there is none.
* ``gap_any`` is the seconds since the card's latest strictly earlier
  payment on any date; ``gap_same_day`` only looks at the same date. Equal
  timestamps are not predecessors. Half seconds round up; no predecessor
  gives 0.
* A null card or time matches nothing: counts and means are null, gaps 0.

Skew: one card can hold a large share of all payments, so nothing here is
partitioned by the card alone. Payments are pre-aggregated per card and
time bucket (a minute by default); the day windows run over the small
card-day table and the gap look-back over the card-bucket table, then both
are joined back on (card, bucket). The only full-row shuffle is by (card,
bucket), which spreads a hot card over every minute it pays in; the windows
partitioned by card alone see at most one row per bucket or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import mean_cents_half_away, to_cents
from cardwatch.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
    seconds_half_up,
)

DEFAULT_LOOKBACKS: tuple[tuple[str, int], ...] = (("1d", 0), ("7d", 6), ("30d", 31))

_US, _DAY, _BUCKET, _CENTS = "_cw_us", "_cw_day", "_cw_bucket", "_cw_cents"


def _keyed(df: DataFrame, card: str, ts: str, amount: str, bucket_micros: int) -> DataFrame:
    if MICROS_PER_DAY % bucket_micros:
        raise ValueError("bucket width must divide a day")
    us = epoch_micros(ts)
    return (df.where(F.col(card).isNotNull() & F.col(ts).isNotNull())
              .withColumn(_US, us)
              .withColumn(_DAY, floor_div(F.col(_US), MICROS_PER_DAY))
              .withColumn(_BUCKET, floor_div(F.col(_US), bucket_micros))
              .withColumn(_CENTS, to_cents(F.col(amount))))


def card_day_totals(cur: DataFrame, card: str = "card_number", ts: str = "payment_at",
                    amount: str = "amount") -> DataFrame:
    """Count and mean amount per card and UTC date.

    Columns: card, day, payments, amounts, amount_sum, amount_avg. The
    aggregate combines partially before its shuffle, so a hot card costs one
    small row per partition and day.
    """
    keyed = _keyed(cur, card, ts, amount, MICROS_PER_DAY)
    agg = keyed.groupBy(card, _DAY).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(_CENTS).alias("amounts"),
        F.sum(_CENTS).alias("_cents_sum"),
    )
    return agg.select(
        F.col(card),
        F.date_from_unix_date(F.col(_DAY).cast("int")).alias("day"),
        "payments",
        "amounts",
        (F.col("_cents_sum") / F.lit(100.0)).alias("amount_sum"),
        mean_cents_half_away(F.col("_cents_sum"), F.col("amounts")).alias("amount_avg"),
    )


def _bucket_features(keyed: DataFrame, card: str, lookbacks: Sequence[tuple[str, int]],
                     bucket_micros: int, as_of: bool = False) -> tuple[DataFrame, list[str]]:
    """Per (card, bucket): the latest time in earlier buckets and the day windows.

    With ``as_of``, the day windows cover only whole earlier dates and the
    bucket carries the sums of earlier buckets of its own date; the rows add
    their running sums inside the bucket.
    """
    buckets = keyed.groupBy(card, _BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(_CENTS).alias("_na"),
        F.sum(_CENTS).alias("_cs"),
        F.max(_US).alias("_max_us"),
    ).withColumn(_DAY, floor_div(F.col(_BUCKET) * F.lit(bucket_micros), MICROS_PER_DAY))

    # Day windows run directly on the card-bucket table: a RANGE frame on the
    # day number takes every bucket of dates d-k .. d (later buckets of the
    # same date included), so no separate card-day table or join is needed,
    # and both windows below share one shuffle by card.
    wd = Window.partitionBy(card).orderBy(_DAY)
    window_cols = []
    feature_names: list[str] = []
    for label, k in lookbacks:
        if as_of:
            frame = wd.rangeBetween(-k, -1)
            window_cols += [F.coalesce(F.sum(c).over(frame), F.lit(0)).alias(f"_p{c}_{label}")
                            for c in ("_n", "_na", "_cs")]
        else:
            frame = wd.rangeBetween(-k, 0)
            n = F.sum("_n").over(frame)
            na = F.sum("_na").over(frame)
            cs = F.sum("_cs").over(frame)
            window_cols += [n.alias(f"tx_{label}"), mean_cents_half_away(cs, na).alias(f"avg_{label}")]
        feature_names += [f"tx_{label}", f"avg_{label}"]

    wb = Window.partitionBy(card).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    bucket_cols = [F.col(card), F.col(_BUCKET), F.max("_max_us").over(wb).alias("_prev_bucket_us"), *window_cols]
    if as_of:
        # earlier buckets of the same date = every earlier bucket of the card
        # minus every bucket of earlier dates; both frames share the shuffle
        earlier_days = wd.rangeBetween(Window.unboundedPreceding, -1)
        bucket_cols += [(F.coalesce(F.sum(c).over(wb), F.lit(0))
                         - F.coalesce(F.sum(c).over(earlier_days), F.lit(0))).alias(f"_sd{c}")
                        for c in ("_n", "_na", "_cs")]
    bucket_features = buckets.select(*bucket_cols)
    return bucket_features, feature_names


def _as_of_windows(lookbacks: Sequence[tuple[str, int]]) -> list:
    """tx_* and avg_* from the running, same-date and earlier-date parts."""
    cols = []
    for label, _ in lookbacks:
        n = F.col("_in_n") + F.col("_sd_n") + F.col(f"_p_n_{label}")
        na = F.col("_in_na") + F.col("_sd_na") + F.col(f"_p_na_{label}")
        cs = F.col("_in_cs") + F.col("_sd_cs") + F.col(f"_p_cs_{label}")
        cols += [n.cast("long").alias(f"tx_{label}"), mean_cents_half_away(cs, na).alias(f"avg_{label}")]
    return cols


def _gap_columns(joined: DataFrame) -> DataFrame:
    prev_bucket = F.col("_prev_bucket_us")
    prev_any = F.coalesce(F.col("_prev_in_bucket"), prev_bucket)
    prev_same = F.coalesce(
        F.col("_prev_in_bucket"),
        F.when(floor_div(prev_bucket, MICROS_PER_DAY) == F.col(_DAY), prev_bucket))
    us = F.col(_US)
    return (joined
            .withColumn("gap_any", F.coalesce(seconds_half_up(us - prev_any), F.lit(0).cast("long")))
            .withColumn("gap_same_day", F.coalesce(seconds_half_up(us - prev_same), F.lit(0).cast("long"))))


def _null_features(df: DataFrame, feature_names: list[str]) -> DataFrame:
    return df.select(
        *df.columns,
        *[F.lit(None).cast("long" if f.startswith("tx_") else "double").alias(f) for f in feature_names],
        F.lit(0).cast("long").alias("gap_any"),
        F.lit(0).cast("long").alias("gap_same_day"),
    )


def with_card_features(cur: DataFrame, card: str = "card_number", ts: str = "payment_at",
                       amount: str = "amount",
                       lookbacks: Sequence[tuple[str, int]] = DEFAULT_LOOKBACKS,
                       bucket_micros: int = MICROS_PER_MINUTE,
                       only_days: tuple[int, int] | None = None, as_of: bool = False) -> DataFrame:
    """``cur`` with ``tx_*``, ``avg_*``, ``gap_any`` and ``gap_same_day`` added.

    Every input row is kept; rows with a null card or time get null windows
    and zero gaps. With ``only_days`` (first and last day number since
    1970-01-01), only rows dated in that range are returned; the windows and
    gaps still see every row of ``cur``. The restriction is applied before
    the full-row shuffle, so a short period costs little.

    With ``as_of``, the windows only count payments at or before each
    payment's time (ties included): the value a live scorer sees at that
    moment. The running part shares the (card, bucket) partitioning of the
    gap, so it adds no shuffle.
    """
    keyed = _keyed(cur, card, ts, amount, bucket_micros)
    bucket_features, feature_names = _bucket_features(keyed, card, lookbacks, bucket_micros, as_of)

    in_bucket = Window.partitionBy(card, _BUCKET).orderBy(_US)
    wi = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    row_src = keyed
    if only_days is not None:
        row_src = keyed.where(F.col(_DAY).between(only_days[0], only_days[1]))
    rows = row_src.withColumn("_prev_in_bucket", F.max(_US).over(wi))
    if as_of:
        upto = in_bucket.rangeBetween(Window.unboundedPreceding, 0)
        rows = (rows.withColumn("_in_n", F.count(F.lit(1)).over(upto))
                .withColumn("_in_na", F.count(_CENTS).over(upto))
                .withColumn("_in_cs", F.coalesce(F.sum(_CENTS).over(upto), F.lit(0))))
    joined = rows.join(bucket_features, [card, _BUCKET], "inner")
    if as_of:
        joined = joined.select("*", *_as_of_windows(lookbacks))
    with_feats = _gap_columns(joined).select(*cur.columns, *feature_names, "gap_any", "gap_same_day")

    unmatched_src = cur.where(F.col(card).isNull() | F.col(ts).isNull())
    if only_days is not None:
        day = floor_div(epoch_micros(ts), MICROS_PER_DAY)
        unmatched_src = unmatched_src.where(day.between(only_days[0], only_days[1]))
    return with_feats.unionByName(_null_features(unmatched_src, feature_names))


def card_features_for(cur: DataFrame, targets: DataFrame, key: str = "id", card: str = "card_number",
                      ts: str = "payment_at", amount: str = "amount",
                      lookbacks: Sequence[tuple[str, int]] = DEFAULT_LOOKBACKS,
                      bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Card features for a few ``targets`` rows, with the windows over all of ``cur``.

    ``targets`` holds rows of ``cur`` (at least ``key``, ``card`` and
    ``ts``, ``key`` unique) with non-null card and time. The in-bucket predecessor comes from an
    equi-join of the targets with the narrow (card, bucket, time) projection
    of ``cur``, so no window over full payment rows is needed.
    """
    keyed = _keyed(cur, card, ts, amount, bucket_micros)
    bucket_features, feature_names = _bucket_features(keyed, card, lookbacks, bucket_micros)
    tkeyed = (targets.withColumn(_US, epoch_micros(ts))
              .withColumn(_DAY, floor_div(F.col(_US), MICROS_PER_DAY))
              .withColumn(_BUCKET, floor_div(F.col(_US), bucket_micros)))
    others = keyed.select(F.col(card).alias("_o_card"), F.col(_BUCKET).alias("_o_bucket"),
                          F.col(_US).alias("_o_us"))
    prev = (tkeyed.select(key, card, _BUCKET, _US)
            .join(others, (F.col(card) == F.col("_o_card")) & (F.col(_BUCKET) == F.col("_o_bucket"))
                  & (F.col("_o_us") < F.col(_US)), "inner")
            .groupBy(key).agg(F.max("_o_us").alias("_prev_in_bucket")))
    joined = (tkeyed.join(prev, key, "left")
              .join(bucket_features, [card, _BUCKET], "inner"))
    return _gap_columns(joined).select(*targets.columns, *feature_names, "gap_any", "gap_same_day")


def card_velocity_as_of(cur: DataFrame, card: str = "card_number", ts: str = "payment_at",
                        amount: str = "amount", lookbacks: Sequence[tuple[str, int]] = DEFAULT_LOOKBACKS,
                        bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Card windows that only see payments at or before each payment's time.

    Same dates as :func:`with_card_features` (``d-k .. d``), but a payment
    made later the same day does not count, so a live scorer can reproduce
    the value at the moment of the payment. Payments at the identical time
    count (they are simultaneous). Composed from three exact parts: whole
    earlier dates from the card-day table, earlier time buckets of the same
    date from the card-bucket table, and a running count inside the bucket.
    Returns ``cur``'s key column ``id`` with ``tx_*`` and ``avg_*``.
    """
    feats = with_card_features(cur, card, ts, amount, lookbacks, bucket_micros, as_of=True)
    return feats.select("id", *[x for label, _ in lookbacks for x in (f"tx_{label}", f"avg_{label}")])
