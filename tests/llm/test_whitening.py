"""Whitening of vectors against a dense decomposition of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from eventrank.llm.tables import StoredTables
from eventrank.llm.whitening import fit_whitening, identity_error, squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def dense(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.unique(np.floor(256 * vectors), axis=0)
    values, components = np.linalg.eigh(np.cov(steps.T, bias=True))
    return values[::-1], components[:, ::-1]


def test_whitening_matches_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 9)) * [5, 4, 3, 2, 1, 1, 0.5, 0.1, 0] + 7).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] * 2
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [float("nan")], [float("-inf")] * 9, [1e30] * 9, [1.0] * 4]
    frame = spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], SCHEMA)
    distinct, fitted = fit_whitening(frame, StoredTables(spark, "test"))
    values, components = dense(vectors.astype(float))
    assert fitted.n == 300
    assert fitted.variances == pytest.approx(values[:4], rel=1e-12)
    assert fitted.explained == pytest.approx(values[:4] / values.sum(), rel=1e-12)
    assert np.abs((fitted.components * components[:, :4]).sum(axis=0)) == pytest.approx(1, abs=1e-12)
    assert identity_error(distinct, fitted) < 1e-10

    found = whiten(frame, fitted)
    assert sorted(found.columns) == ["deviation", "embedding", "vec_id", "whitened"]
    found = found.collect()
    steps = np.floor(256 * vectors.astype(float))
    sums = steps.sum(axis=0)
    assert len(found) == 600
    for row in found:
        x = steps[row["vec_id"]]
        assert row["deviation"] == int(((300 * x - sums) ** 2).sum())
        assert row["whitened"] == pytest.approx((x - sums / 300) @ fitted.components / np.sqrt(values[:4]), abs=1e-9)


def test_equal_variances_are_all_found(spark):
    corners = np.vstack([np.eye(6), -np.eye(6)])
    frame = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(corners)], SCHEMA)
    distinct, fitted = fit_whitening(frame, StoredTables(spark, "test"))
    assert fitted.variances == pytest.approx([256**2 / 6] * 4)
    assert fitted.components.T @ fitted.components == pytest.approx(np.eye(4), abs=1e-12)
    assert identity_error(distinct, fitted) < 1e-12


def test_fewer_directions_than_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0], "") for i in range(5)], SCHEMA)
    assert fit_whitening(line, StoredTables(spark, "test"))[1].explained == pytest.approx([1.0])
    for rows in ([], [(1, [1.0, 2.0], "")] * 3, [(1, None, "")]):
        assert fit_whitening(spark.createDataFrame(rows, SCHEMA), StoredTables(spark, "test"))[1] is None


def test_deviations_beyond_64_bits(spark):
    frame = spark.createDataFrame([(i, [float(i * 4_000_000)], "") for i in range(3)], SCHEMA)
    _, fitted = fit_whitening(frame, StoredTables(spark, "test"))
    assert squared_deviations(np.array([[0], [1_024_000_000], [2_048_000_000]]), fitted) == [None, 0, None]
