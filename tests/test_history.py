"""Score periods and as-of evidence on small rows; the jobs over landed tables are compared with SQL elsewhere."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from bioevidence.operators import history

DAY = datetime(2025, 1, 1)
OCCURRENCE = "disease_id string, target_id string, response_id long, row_pos int, fetched_at timestamp_ntz, score double"


def test_any_earlier_state_can_be_looked_up(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        at = DAY + timedelta(hours=rng.randint(0, 60))
        rows.append((rng.choice("ab"), rng.choice(["x", "y", None]), i % 90, i, at, rng.choice([0.1, 0.1, 0.2, None])))
    periods = history.score_periods(spark.createDataFrame(rows, OCCURRENCE).repartition(4))
    for hour in (0, 1, 17, 33, 61):
        moment = DAY + timedelta(hours=hour)
        want = {}
        for disease, target, response, pos, at, score in rows:
            if at <= moment:
                key, found = (disease, target), (at, response, -pos, score)
                want[key] = max(want.get(key, found), found, key=lambda f: f[:3])
        got = {(r.disease_id, r.target_id): r.score for r in history.scores_at(periods, moment).collect()}
        assert got == {k: f[3] for k, f in want.items()}


@pytest.mark.parametrize("block", ["hour", "day", "year"])
def test_only_what_had_happened_is_known(spark, block):
    rng = random.Random(4)
    at = lambda: DAY + timedelta(hours=rng.randint(0, 80), minutes=30 * rng.randint(0, 1))
    events = [(rng.choice("aaab"), at(), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(200)]
    asked = sorted({(rng.choice("abc"), at()) for _ in range(60)})
    got = history.known_by(
        spark.createDataFrame(asked, "key string, at timestamp_ntz"), spark.createDataFrame(events, "key string, at timestamp_ntz, value double"), block
    )
    found = {(r.key, r.at): (r.n_known, r.best_known, r.last_known, r.n_all) for r in got.collect()}
    assert set(found) == set(asked)
    for key, moment in asked:
        known = [(t, v) for k, t, v in events if k == key and t <= moment]
        best = max((v for _, v in known if v is not None), default=None)
        assert found[key, moment] == (len(known), best, max((t for t, _ in known), default=None), sum(k == key for k, _, _ in events))
