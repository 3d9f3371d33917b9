"""Card windows and gaps on a small hand-built table of edge cases.

The rows are made up for the test: ties, a NULL card / time / amount, a
half-cent mean, a half-second gap, the last second of a period and a
midnight reset.
"""

from __future__ import annotations

import datetime as dt

from cardwatch.operators.velocity import with_card_features

UTC = dt.timezone.utc


def _t(s: str | None):
    if s is None:
        return None
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# id, card, time, amount | tx_1d, avg_1d, tx_7d, avg_7d, tx_30d, avg_30d, gap_any, gap_same_day
EDGE_ROWS = [
    (1, "A", "2024-03-01 12:00:00", 100.0, 1, 100.0, 1, 100.0, 1, 100.0, 0, 0),
    (2, "A", "2024-03-26 12:00:00", 10.0, 1, 10.0, 1, 10.0, 2, 55.0, 2160000, 0),
    (3, "A", "2024-04-01 07:59:59", 20.0, 3, 30.0, 4, 25.0, 5, 40.0, 503999, 0),
    (4, "A", "2024-04-01 08:00:00", 30.0, 3, 30.0, 4, 25.0, 5, 40.0, 1, 1),
    (5, "A", "2024-04-01 08:00:00", 40.0, 3, 30.0, 4, 25.0, 5, 40.0, 1, 1),
    (6, "A", "2024-04-02 20:00:00", 50.0, 1, 50.0, 4, 35.0, 5, 30.0, 129600, 0),
    (7, "B", "2024-04-06 19:59:59", None, 1, None, 1, None, 1, None, 0, 0),
    (8, "B", "2024-04-07 10:00:00", 1.00, 2, 1.01, 3, 1.01, 3, 1.01, 50401, 0),
    (9, "B", "2024-04-07 10:00:01.5", 1.01, 2, 1.01, 3, 1.01, 3, 1.01, 2, 2),
    (10, "B", "2024-05-31 23:59:59", 5.0, 1, 5.0, 1, 5.0, 1, 5.0, 4715998, 0),
    (11, "B", "2024-06-01 00:00:00", 7.0, 1, 7.0, 2, 6.0, 2, 6.0, 1, 0),
    (12, None, "2024-04-10 09:00:00", 8.0, None, None, None, None, None, None, 0, 0),
    (13, None, "2024-04-10 09:30:00", 9.0, None, None, None, None, None, None, 0, 0),
    (14, "A", None, 9.0, None, None, None, None, None, None, 0, 0),
]


def test_edge_rows(spark):
    df = spark.createDataFrame([(r[0], r[1], _t(r[2]), r[3]) for r in EDGE_ROWS],
                               "id long, card_number string, payment_at timestamp, amount double")
    got = {r.id: r for r in with_card_features(df).collect()}
    assert len(got) == len(EDGE_ROWS)
    for row in EDGE_ROWS:
        g = got[row[0]]
        assert (g.tx_1d, g.avg_1d, g.tx_7d, g.avg_7d, g.tx_30d, g.avg_30d, g.gap_any, g.gap_same_day) == row[4:], row


def test_edge_rows_with_hour_buckets(spark):
    df = spark.createDataFrame([(r[0], r[1], _t(r[2]), r[3]) for r in EDGE_ROWS],
                               "id long, card_number string, payment_at timestamp, amount double")
    got = {r.id: (r.tx_1d, r.avg_1d, r.tx_7d, r.avg_7d, r.tx_30d, r.avg_30d, r.gap_any, r.gap_same_day)
           for r in with_card_features(df, bucket_micros=3_600_000_000).collect()}
    assert got == {r[0]: r[4:] for r in EDGE_ROWS}


def test_negative_and_half_cent_means_round_away_from_zero(spark):
    rows = [(1, "C", _t("2024-04-01 10:00:00"), -1.00), (2, "C", _t("2024-04-01 11:00:00"), -1.01)]
    df = spark.createDataFrame(rows, "id long, card_number string, payment_at timestamp, amount double")
    assert {r.avg_1d for r in with_card_features(df).collect()} == {-1.01}


# The same rows with as-of windows: only payments at or before each payment's
# time count (tx_1d, avg_1d, tx_7d, avg_7d, tx_30d, avg_30d), worked out by hand.
AS_OF = {
    1: (1, 100.0, 1, 100.0, 1, 100.0),
    2: (1, 10.0, 1, 10.0, 2, 55.0),
    3: (1, 20.0, 2, 15.0, 3, 43.33),
    4: (3, 30.0, 4, 25.0, 5, 40.0),
    5: (3, 30.0, 4, 25.0, 5, 40.0),
    6: (1, 50.0, 4, 35.0, 5, 30.0),
    7: (1, None, 1, None, 1, None),
    8: (1, 1.0, 2, 1.0, 2, 1.0),
    9: (2, 1.01, 3, 1.01, 3, 1.01),
    10: (1, 5.0, 1, 5.0, 1, 5.0),
    11: (1, 7.0, 2, 6.0, 2, 6.0),
    12: (None,) * 6,
    13: (None,) * 6,
    14: (None,) * 6,
}


def test_edge_rows_as_of(spark):
    from cardwatch.operators.velocity import card_velocity_as_of
    df = spark.createDataFrame([(r[0], r[1], _t(r[2]), r[3]) for r in EDGE_ROWS],
                               "id long, card_number string, payment_at timestamp, amount double")
    got = {r.id: (r.tx_1d, r.avg_1d, r.tx_7d, r.avg_7d, r.tx_30d, r.avg_30d)
           for r in card_velocity_as_of(df).collect()}
    assert got == AS_OF
