"""The interval join against a plain loop, on made-up spans."""

from __future__ import annotations

import datetime as dt
import random

from starmold.operators.intervals import join_in_force
from tests.made_up_workbooks import utc


def test_join_matches_a_plain_loop(spark):
    rng = random.Random(5)
    day = lambda n: utc(2024, 1, 1, 0) + dt.timedelta(days=n)
    spans, moments = [], []
    for key in ("a", "b", None):
        cuts = sorted(rng.sample(range(0, 400), 9))
        spans += [(key, n, day(i), day(j) if j is not None else None) for n, (i, j) in enumerate(zip(cuts, [*cuts[1:], None])) if n != 4]
        moments += [(key, k, day(rng.choice([*cuts, rng.uniform(-50, 450)]))) for k in range(60)]
    moments += [("a", 99, None), ("c", 99, day(7))]
    got = join_in_force(spark.createDataFrame(moments, "key string, n int, at timestamp"),
                        spark.createDataFrame(spans, "key string, version int, since timestamp, until timestamp"), ["key"], "at", "since", "until", 5 * 86400)
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()
    expected = [(k, n, next((v for key, v, a, b in spans if key == k and t and a <= t and (b is None or t < b)), None)) for k, n, t in moments]
    assert sorted(map(repr, ((r.key, r.n, r.version) for r in got.collect()))) == sorted(map(repr, expected))
