"""How much each survey factor adds to happiness when the others are held equal.

Ordinary least squares needs only the sums of products of every two columns. Spark adds
them up as whole numbers, whatever the number of countries, and the few equations that
they make are solved exactly, so factors that determine one another are told for certain.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import INTEGER, scaled_units
from .loads import FACT_YEAR
from .reports import FACT_SCALE

SCORE = "happiness_score"
FACTORS = ["economy_score", "family_score", "health_score", "freedom_score", "gov_corruption", "generosity_score"]


def inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The exact inverse, or None for a singular matrix."""
    n = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(n))] for i, row in enumerate(matrix)]
    for k in range(n):
        pivot = next((i for i in range(k, n) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [row[n:] for row in rows]


def happiness_factors(fact: DataFrame, year: int = FACT_YEAR) -> DataFrame:
    """The constant and the weight of each factor, with standard errors and the number of
    countries used: those with a score and all factors. Coefficients are NULL when several fits
    are equally good, errors also when no country is left over to judge the fit by."""
    names = ["constant", *FACTORS, SCORE]
    complete = fact.filter(F.col("year") == year).select(*FACTORS, SCORE).dropna()
    units = complete.select(F.lit(10 ** FACT_SCALE).cast(INTEGER).alias("constant"),
                            *[scaled_units(c, FACT_SCALE).alias(c) for c in names[1:]])
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = units.agg(F.count(F.lit(1)), *[F.sum((F.col(names[i]) * F.col(names[j])).cast(INTEGER)) for i, j in pairs]).first()
    count, product = sums[0], {}
    for (i, j), total in zip(pairs, sums[1:]):
        product[i, j] = product[j, i] = Fraction(int(total or 0))
    n = len(names) - 1
    inverted = inverse([[product[i, j] for j in range(n)] for i in range(n)])
    weights = errors = [None] * n
    if inverted:
        exact = [sum(a * product[j, n] for j, a in enumerate(row)) for row in inverted]
        weights = [float(w) for w in exact]
        left = product[n, n] - sum(w * product[i, n] for i, w in enumerate(exact))
        if count > n:
            errors = [sqrt(left / (count - n) * inverted[i][i]) for i in range(n)]
    return fact.sparkSession.createDataFrame(
        [(name, w, e, count) for name, w, e in zip(names, weights, errors)],
        "factor string, coefficient double, std_error double, countries long")
