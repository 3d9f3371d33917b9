"""Compromised terminals against a lookup of every use, with a card that holds most payments."""

from __future__ import annotations

import datetime as dt
import random

from oracle import assert_same_rows

from cardwatch.plans.terminals import COMPROMISED_TERMINALS_SQL, compromised_terminals, compromised_terminals_job


def test_matches_reference(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same_rows(compromised_terminals_job(spark, folder), folder, COMPROMISED_TERMINALS_SQL)


def test_equals_brute_force_with_a_hot_card(spark):
    rng = random.Random(5)
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    # invented payments; exact multiples of a day put frauds on the edge of the 30 days
    rows = [(i, "hot" if i % 3 else f"c{rng.randint(0, 30)}", rng.randint(1, 12), start + rng.randint(0, 200) * day,
             1.0 if rng.random() < 0.03 else rng.choice([0.0, None])) for i in range(900)]
    rows += [(1000, None, 1, start, 0.0), (1001, "c1", None, start, 1.0), (1002, "c2", 99, start, 0.0), (1003, "c3", 1, None, 1.0)]
    cur = spark.createDataFrame(rows, "id long, card_number string, fk_terminal_id long, payment_at timestamp, fraud double")
    got = {r.terminal_id: r for r in compromised_terminals(cur, spark.createDataFrame([(i,) for i in range(1, 13)], "id long")).collect()}
    frauds = [(c, at) for _, c, _, at, f in rows if f == 1 and c and at]
    uses = [(t, c, any(c == x and at < y <= at + 30 * day for x, y in frauds)) for _, c, t, at, f in rows
            if f != 1 and c and at and t in range(1, 13)]
    overall = len({c for _, c, hit in uses if hit}) / len({c for _, c, _ in uses})
    assert got.keys() == {t for t, _, _ in uses}
    for t, r in got.items():
        cards, hits = {c for u, c, _ in uses if u == t}, {c for u, c, hit in uses if u == t and hit}
        assert (r.cards, r.hit_cards) == (len(cards), len(hits))
        assert abs(r.share - len(hits) / len(cards)) < 1e-12 and abs(r.lift - r.share / overall) < 1e-9
