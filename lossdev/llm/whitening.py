"""Whitened embeddings: principal components from an exact characteristic polynomial.

Entries are rounded down to whole steps of 1 / ``scale``, so that all sums over the vectors are whole
numbers and the same in whatever order Spark adds them up. Their scatter matrix n * sum(x x') - S S' is
n * n times the covariance. Its size is the vectors' length and doesn't grow with their number, so the
driver may hold it. The components follow in four steps:

1. the matrix's characteristic polynomial, by reduction to Hessenberg form modulo many primes, one
   prime a row in Spark, and the Chinese remainder theorem;
2. its largest roots, each shut in between two neighbouring binary fractions: all roots are real, so the
   changes of sign in the coefficients of p(x + t) count the roots beyond t exactly;
3. for each root the vector that the matrix less the root sends to nearly nothing, by inverse iteration
   in 80-digit arithmetic; equal roots get vectors at right angles;
4. the projection of each vector, less the mean, on each component, over the root of its variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.llm.components import stored

ROOT_BITS = 110
DIGITS = 80


def whole(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """A column of equally long arrays of whole numbers as a matrix."""
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of y[i] * y[j] over a partition, for i <= j and y the vector behind a 1: (i, j, total)."""
    total = 0
    for batch in batches:
        x = whole(batch, 0)
        y = np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1)
        most = max(1, int(np.abs(y.astype(float)).max(initial=0)) + 1) ** 2
        rows = 2**53 // most  # so many products add up exactly in floating point
        if rows:
            parts = (y[at : at + rows].astype(float) for at in range(0, len(y), rows))
            total = total + sum((p.T @ p).astype(np.int64).astype(object) for p in parts)
        else:
            total = total + y.astype(object).T @ y.astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``bits`` bits."""
    small = [p for p in range(3, math.isqrt(limit) + 1, 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))]
    found, at = [], limit - 1 | 1
    while bits >= 0:
        at -= 2
        if all(at % p for p in small):
            found.append(at)
            bits -= at.bit_length() - 1
    return found


def polynomial(matrix: np.ndarray, p: int) -> list[int]:
    """The coefficients of the matrix's characteristic polynomial modulo the prime p, from the constant one up."""
    a, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(a[k + 1 :, k])
        if not len(below):
            continue
        pivot = [k + 1 + below[0], k + 1]
        a[pivot] = a[pivot[::-1]]
        a[:, pivot] = a[:, pivot[::-1]]
        factor = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2 :] = (a[k + 2 :] - factor[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factor % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    found[0, 0] = 1
    for k in range(d):
        weight, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = int(a[i, k]) * chain % p
            chain = chain * int(a[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weight[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[d].tolist()


def characteristic(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a positive semidefinite matrix of whole numbers."""
    d, trace = len(matrix), int(np.trace(matrix))
    bits = d * (trace // d + 2).bit_length() + 2  # no coefficient exceeds (1 + trace / d) ** d
    primes = primes_below(2**31, bits)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"p": rows["p"], "c": [polynomial(matrix, int(p)) for p in rows["p"]]})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(8).mapInPandas(reduce, "p long, c array<long>").collect()
    product = math.prod(primes)
    shares = [(product // r["p"] * pow(product // r["p"], -1, r["p"]), r["c"]) for r in rows]
    found = [sum(share * c[i] for share, c in shares) % product for i in range(d + 1)]
    return [c - product if 2 * c > product else c for c in found]


def roots_beyond(coefficients: list[int], t: int) -> int:
    """How many roots of a polynomial with real roots only are larger than t, repeated ones counted each time."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += t * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], n: int, bound: int) -> list[Decimal]:
    """The ``n`` largest roots above 0 of a polynomial with real roots up to ``bound``, falling."""
    d, shift = len(coefficients) - 1, max(0, ROOT_BITS - bound.bit_length())
    scaled, high, found = [c << shift * (d - i) for i, c in enumerate(coefficients)], bound << shift, []
    for k in range(1, min(n, roots_beyond(scaled, 0)) + 1):
        low = 0
        while high - low > max(1, high >> ROOT_BITS - 20):
            middle = (low + high) // 2
            low, high = (middle, high) if roots_beyond(scaled, middle) >= k else (low, middle)
        found.append(Decimal(low + high) / 2 / 2**shift)
    return found


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Elimination with the largest pivot of each column; a pivot that vanishes counts as a very small one."""
    a, d = np.concatenate([matrix, right[:, None]], axis=1), len(matrix)
    tiny = max(abs(matrix.flat[i]) for i in range(0, d * d, d + 1)) * Decimal(10) ** (10 - DIGITS) or Decimal(1)
    for k in range(d):
        at = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    x = a[:, d]
    for k in range(d - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1 : d] * x[k + 1 :]).sum()) / a[k, k]
    return x


def components_of(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit vector for each root, at right angles to those before it."""
    found, random = [], np.random.default_rng(0)
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    for root in roots:
        x = np.array([Decimal(int(v)) for v in random.integers(1, 1000, len(matrix))], object)
        shifted = exact - np.diag([root] * len(matrix))
        for _ in range(3):
            x = solve(shifted, x)
            for _ in range(2):
                for other in found:
                    x = x - (x * other).sum() * other
                x = x / (x * x).sum().sqrt()
        found.append(x)
    return found


def projected(n: int, sums: list[int], directions: np.ndarray):
    """(id, deviation, whitened) for (id, x); directions: a column for each component."""
    total = np.array(sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = n * whole(batch, 1).astype(object) - total
                deviation = pa.array([Decimal(v) for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
                values = (centred / n).astype(float) @ directions
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(values))], ["id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component, at most ``components``, numbered from 1 by falling variance.

    n: distinct rounded vectors; mean and covariance are theirs, so copies count once. deviation: the squared
    distance of n times the rounded vector from the sum of all, exact. whitened: the coordinate on the component,
    in units of its standard deviation. explained: the component's share of the variance. identity_error: the
    largest entry of the whitened covariance less the identity, as measured on the distinct vectors.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those whose length isn't
    the commonest (of equals the largest). A component without variance has no rows, so neither has a table whose
    vectors are all equal. Repeated keys keep their rows. Entries times ``scale`` must fit into 62 bits.
    """
    spark, x = vectors.sparkSession, F.col(vector)
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(usable).select(F.col(key).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x"))
    kind = rows.schema["id"].dataType.simpleString()
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    directions, explained, n, sums, error = np.zeros((0, 0)), [], 0, [], 0.0
    if length:
        rows = rows.where(F.size("x") == length["d"])
        fit = stored(rows.select("x").distinct())
        cells = fit.mapInArrow(products, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
        moments = np.zeros((length["d"] + 1,) * 2, object)
        for i, j, total in cells:
            moments[i, j] = moments[j, i] = int(total)
        n, sums = moments[0, 0], moments[0, 1:].tolist()
        scatter = n * moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        trace = int(np.trace(scatter))
        if trace:
            with localcontext(prec=DIGITS):
                roots = largest_roots(characteristic(spark, scatter), components, trace)
                directions = np.array([v * n / r.sqrt() for v, r in zip(components_of(scatter, roots), roots, strict=True)], object).astype(float).T
                explained = [float(r / trace) for r in roots]
            table = fit.select(F.lit(0).alias("id"), "x").mapInArrow(projected(n, sums, directions), "id int, deviation decimal(38,0), whitened array<double>")
            pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
            found = table.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
            error = max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))
    if not explained:
        rows = rows.limit(0)
        directions = np.zeros((length["d"] if length else 1, 0))
    placed = rows.mapInArrow(projected(n, sums, directions), f"id {kind}, deviation decimal(38,0), whitened array<double>")
    share = F.array(*[F.lit(e) for e in explained]) if explained else F.array().cast("array<double>")
    return placed.select("id", "deviation", F.posexplode("whitened").alias("component", "whitened")).select(
        F.col("id").alias(key), (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )
