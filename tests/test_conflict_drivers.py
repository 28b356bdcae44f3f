"""Instigators, the firmness of yearly ranks, and events that precede fights."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrank.operators.hubs import sender_receiver_scores
from eventrank.plans import conflict_drivers
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["conflict_instigators", "conflict_rank_stability", "escalating_event_codes"])
def test_jobs_equal_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    found = getattr(conflict_drivers, name)(spark, data_dir)
    expected = duck_for(data_dir).sql(getattr(conflict_drivers, f"{name.upper()}_SQL")).select(*found.columns).fetchall()
    assert_same_rows(found.collect(), expected)


def test_scores_of_senders_and_receivers(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 8), rng.randint(4, 12), rng.randint(1, 10**15)) for _ in range(60)]
    matrix = np.zeros((13, 13))
    for src, dst, n in edges:
        matrix[src, dst] += n / 1e15
    sends = np.ones(13)
    for _ in range(7):
        receives = matrix.T @ sends
        sends = matrix @ receives
    frame = spark.createDataFrame(edges, "src int, dst int, n long")
    found = {r["id"]: (r["sends"], r["receives"]) for r in sender_receiver_scores(frame, rounds=7, weight="n").collect()}
    assert set(found) == {end for src, dst, _ in edges for end in (src, dst)}
    for i, scores in found.items():
        assert scores == pytest.approx((sends[i] / sends.sum(), receives[i] / receives.sum()), rel=1e-9)
    doubled = sender_receiver_scores(frame.union(frame).withColumn("g", F.lit(1)), ["g"], 7, "n")
    assert {r["id"]: pytest.approx((r["sends"], r["receives"]), rel=1e-9) for r in doubled.collect()} == found
    assert sender_receiver_scores(frame.limit(0), weight="n").count() == 0
