"""Card windows and gaps against a direct Python computation of their definitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.operators.velocity import with_card_features

BASE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
LOOKBACK = {"1d": 0, "7d": 6, "30d": 31}


def _round_mean(cents: list[int]) -> float | None:
    if not cents:
        return None
    s, n = sum(cents), len(cents)
    mag = (2 * abs(s) + n) // (2 * n)
    return (mag if s >= 0 else -mag) / 100.0


def _brute(rows, as_of=False):
    out = {}
    for rid, card, t, cents in rows:
        if card is None or t is None:
            out[rid] = (None,) * 6 + (0, 0)
            continue
        d = t.date()
        vals = []
        for label in ("1d", "7d", "30d"):
            k = LOOKBACK[label]
            mates = [r for r in rows if r[1] == card and r[2] is not None
                     and d - dt.timedelta(days=k) <= r[2].date() <= d and (not as_of or r[2] <= t)]
            vals += [len(mates), _round_mean([r[3] for r in mates if r[3] is not None])]
        earlier = [r[2] for r in rows if r[1] == card and r[2] is not None and r[2] < t]
        same_day = [x for x in earlier if x.date() == d]

        def gap(prev):
            if not prev:
                return 0
            micros = (t - max(prev)) // dt.timedelta(microseconds=1)
            return (micros + 500_000) // 1_000_000
        out[rid] = tuple(vals) + (gap(earlier), gap(same_day))
    return out


row = st.tuples(st.sampled_from(["A", "B", "C", None]),
                st.one_of(st.none(), st.tuples(st.integers(0, 45), st.integers(0, 5), st.sampled_from([0, 500_000]))),
                st.one_of(st.none(), st.integers(-500, 5000)))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=40), st.booleans())
def test_windows_and_gaps_match_definitions(spark, raw, as_of):
    rows = []
    for i, (card, when, cents) in enumerate(raw):
        t = None if when is None else BASE + dt.timedelta(days=when[0], hours=when[1] * 5, microseconds=when[2])
        rows.append((i, card, t, cents))
    df = spark.createDataFrame([(i, c, t, None if a is None else a / 100.0) for i, c, t, a in rows],
                               "id long, card_number string, payment_at timestamp, amount double")
    got = {r.id: (r.tx_1d, r.avg_1d, r.tx_7d, r.avg_7d, r.tx_30d, r.avg_30d, r.gap_any, r.gap_same_day)
           for r in with_card_features(df, as_of=as_of).collect()}
    assert got == _brute(rows, as_of)
