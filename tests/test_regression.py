"""Least-squares fits against numpy, and fits that aren't unique. All scores are made up."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from starhouse.plans.regression import FACTORS, SCORE, happiness_factors

SCHEMA = "id_country long, year int, " + ", ".join(f"{c} decimal(10,4)" for c in [*FACTORS, SCORE])


def scores(n, seed=1):
    rng = random.Random(seed)
    return [[Decimal(rng.randint(0, 20000)) / 10000 for _ in FACTORS] + [Decimal(rng.randint(20000, 80000)) / 10000] for _ in range(n)]


def fitted(spark, rows):
    table = spark.createDataFrame([(k, 2015, *r) for k, r in enumerate(rows)], SCHEMA)
    found = happiness_factors(table).collect()
    assert [r.factor for r in found] == ["constant", *FACTORS]
    return [r.coefficient for r in found], [r.std_error for r in found], {r.countries for r in found}


def test_fit_equals_numpy(spark):
    rows = scores(60)
    data = np.array(rows, float)
    x, y = np.c_[np.ones(60), data[:, :-1]], data[:, -1]
    expected, (squares,), *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(squares / 53 * np.diag(np.linalg.inv(x.T @ x)))
    weights, found, count = fitted(spark, rows + [[None, *rows[0][1:]], [*rows[0][:-1], None]])
    assert np.allclose(weights, expected) and np.allclose(found, errors) and count == {60}


@pytest.mark.parametrize("rows, unique, judged", [
    (scores(7), True, False), (scores(6), False, False), ([], False, False),
    ([[*r[:5], r[0] + r[1], r[6]] for r in scores(30)], False, False), (scores(8), True, True)])
def test_fits_that_are_not_unique_are_null(spark, rows, unique, judged):
    weights, errors, count = fitted(spark, rows)
    assert all((w is not None) == unique for w in weights) and all((e is not None) == judged for e in errors)
    assert count == {len(rows)}
