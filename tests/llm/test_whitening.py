"""Whitening against plain arithmetic. All rows are made up."""

from decimal import Decimal

import numpy as np
import pytest

from stockcast.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("largest", [1, 90, 1 << 40])
def test_cross_products_are_exact(largest):
    rows = np.random.default_rng(4).integers(-largest, largest + 1, (130, 5))
    want = rows.astype(object).T @ rows.astype(object)
    assert (cross_products(rows) == want).all()


def test_whitened_components_are_uncorrelated_projections(spark):
    draw = np.random.default_rng(5)
    values = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) / 4).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist(), "mine") for k, v in enumerate(values)], "vec_id long, embedding array<float>, width string")
    got = whiten(rows, components=4).collect()
    x = np.floor(values.astype(float) * 64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    out = np.zeros((n, 4))
    for r in got:
        out[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(variances[-r["component"]] / variances.sum())
    want = (centred @ axes)[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(got) == 4 * n and np.allclose(out * np.sign(out[0]), want * np.sign(want[0]))
    exact = (n * x.astype(object) - x.sum(axis=0).astype(int).astype(object)) ** 2
    assert {r["vec_id"]: r["deviation"] for r in got} == {k: Decimal(int(v.sum())) for k, v in enumerate(exact)}


def test_odd_vectors_have_a_defined_result(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [3.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, []), (6, [1e300]), (7, [-1e300])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["component"]): r for r in whiten(vectors).collect()}
    assert set(got) == {(1, 1), (1, 2), (None, 1), (None, 2), (6, 1), (7, 1)}
    assert abs(got[None, 1]["whitened"]) == pytest.approx(2**0.5) and got[1, 2]["whitened"] is None
    assert abs(got[6, 1]["whitened"]) == pytest.approx(1) and got[1, 1]["n"] == 3
    assert whiten(vectors.where("vec_id > 90")).count() == 0
