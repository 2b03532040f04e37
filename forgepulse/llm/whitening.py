"""Whitens embeddings: independent directions, each with variance one, by order of variance.

Tasks centre their rows and reduce them to a small triangle by QR, block by
block; the triangles are merged until one is left. The driver brings that one to
bidiagonal form, finds its singular values with shifted quotient-difference steps,
which keep small ones accurate, and the directions with twisted factorisations.
The covariance matrix is never formed, so nothing is lost by squaring.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.tables import Scratch
from forgepulse.llm.vector_search import matrix

COMPONENTS = 16
#: Rows that one QR step takes, and triangles that one task merges.
BLOCK, MERGE = 4096, 16
_EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``b`` in ``r = u b v'``, and ``v``, by Householder reflections."""
    r, d = r.copy(), len(r)
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x / (np.abs(x).max() or 1)
        w[0] += math.copysign(np.linalg.norm(w), w[0])
        return w / (np.linalg.norm(w) or 1)

    for k in range(d):
        w = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k + 2 < d:
            w = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One quotient-difference step. The last number is negative if the shift was above the smallest value."""
    d, out_q, out_e = q[0] - shift, [], []
    for k in range(len(e)):
        if d < 0:
            return out_q, out_e, -1.0
        top = d + e[k]
        ratio = q[k + 1] / top if top else 1.0
        out_q.append(top)
        out_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*out_q, d], out_e, d


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    found, parts = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while parts:
        q, e, sigma = parts.pop()
        while len(q) > 1:
            # Negligible links split the problem.
            cut = next((k for k in reversed(range(len(e))) if e[k] <= _EPS * _EPS * (sigma + min(q[k], q[k + 1]))), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], sigma))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            # The last two rows hint at the smallest value; what links them to the rest is taken off.
            x, y, z = q[-2] + e[-1], q[-1], q[-1] * e[-1]
            low = y * q[-2] / ((x + y) / 2 + math.hypot((x - y) / 2, math.sqrt(z))) if x + y else 0.0
            link = math.sqrt(q[-2] * e[-2]) if len(q) > 2 else 0.0
            shift = max(0.0, low - link) if link else low * (1 - 4 * _EPS)
            while (step := _dqds(q, e, shift))[2] < 0:
                shift = shift / 4 if shift > 1e-3 * low else 0.0
            q, e, sigma = step[0], step[1], sigma + shift
        found.append(sigma + q[0])
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of ``b'b`` for a squared singular value, from factorisations that meet in the middle."""
    n, tiny = len(a), np.finfo(float).tiny ** 0.5
    down, up, lower, upper = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    down[0] = -value
    for k in range(n - 1):
        pivot = down[k] + a[k] * a[k] or tiny
        lower[k] = a[k] * b[k] / pivot
        down[k + 1] = b[k] * b[k] * (down[k] / pivot) - value
    up[-1] = a[-1] * a[-1] - value
    for k in reversed(range(n - 1)):
        pivot = up[k + 1] + b[k] * b[k] or tiny
        upper[k] = a[k] * b[k] / pivot
        up[k] = a[k] * a[k] * (up[k + 1] / pivot) - value
    z, twist = np.zeros(n), int(np.abs(down + up + value).argmin())
    z[twist] = 1
    for k in reversed(range(twist)):
        z[k] = -lower[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -upper[k] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest squared singular values of ``r`` and their right singular vectors, in columns."""
    scale = np.abs(r).max(initial=0)
    if not scale:
        return np.zeros(min(count, len(r))), np.eye(len(r))[:, :count]
    a, b, v = bidiagonal(r / scale)
    size = np.abs(a).max()
    a[np.abs(a) < _EPS * size] = 0
    b[np.abs(b) < _EPS * size] = 0
    cuts = [0, *(np.flatnonzero(b == 0) + 1), len(a)]
    pairs = []
    for from_, to in zip(cuts[:-1], cuts[1:]):
        x, y = a[from_:to], b[from_ : to - 1]
        pairs += [(value, from_, to) for value in squared_singular_values(x, y)]
    pairs = sorted(pairs, key=lambda p: -p[0])[:count]
    z = np.zeros((len(a), len(pairs)))
    for k, (value, from_, to) in enumerate(pairs):
        z[from_:to, k] = _twisted(a[from_:to], b[from_ : to - 1], value) if to - from_ > 1 else 1
    values = np.array([p[0] for p in pairs])
    if np.abs(z.T @ z - np.eye(len(pairs))).max() > 1e-9:
        z = _separate(a, b, values, z)
    return values * scale**2, v @ z


def _separate(a: np.ndarray, b: np.ndarray, values: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Makes directions of nearly equal values independent: inverse iteration on each such group as a whole."""
    t = np.diag(a) + np.diag(b, 1)
    t = t.T @ t
    groups = np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > 1e-6 * values[0]) + 1)
    rng = np.random.default_rng(1)
    for group in groups:
        if len(group) > 1:
            basis = rng.standard_normal((len(a), len(group)))
            near = t - (values[group].mean() + 1e-9 * values[0]) * np.eye(len(a))
            for _ in range(4):
                basis = np.linalg.qr(np.linalg.solve(near, basis))[0]
            turn = np.linalg.eigh(basis.T @ t @ basis)[1][:, ::-1]
            z[:, group] = basis @ turn
    q, r = np.linalg.qr(z)
    return q * np.sign(np.diag(r))


def _sum_arrays(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Adds up what ``part`` returns for each batch, first within tasks, then by position."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = rows.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("at").collect()])


def _triangle(rows: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The triangular factor of all centred rows: one triangle per task, merged until one is left."""

    def reduce(batches: Iterator[pa.RecordBatch], part: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                r = np.linalg.qr(np.concatenate([r, part(batch.slice(k, BLOCK))]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def triangles(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.frombuffer(r, np.float64).reshape(-1, width) for r in batch["r"].to_pylist()])

    merged, parts = rows.mapInArrow(lambda batches: reduce(batches, centred), "r binary"), rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // MERGE)
        merged = merged.repartition(parts).mapInArrow(lambda batches: reduce(batches, triangles), "r binary")
    r = np.frombuffer(merged.first()["r"], np.float64).reshape(-1, width)
    return np.concatenate([r, np.zeros((width - len(r), width))])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row with its coordinates along the ``components`` directions of greatest variance.

    ``vectors`` needs a column ``vector`` of whole numbers (embeddings on a grid);
    further columns of any name are allowed. The directions fit each distinct
    vector once. Returns ``row`` (the other columns), ``n`` (distinct vectors),
    ``deviation`` (the sum of the squares of ``n`` times the vector less the sum of
    all; exact, and null where it does not fit 64 bits), ``whitened`` (one number
    per direction), ``explained`` (each direction's share of the variance) and
    ``identity_error`` (how far the covariance of what was fitted is from the
    identity, at most). Rows whose vector is null or holds nulls are left out, a
    shorter vector counts as ending in zeros, and repeated rows get equal
    results. A direction without variance has null for ``whitened``; a table
    without vectors gives no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    rest = [F.col(f"`{c}`") for c in vectors.columns if c != "vector"]
    rows = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = rows.select((F.struct(*rest) if rest else F.struct(F.lit(None).alias("none"))).alias("row"), "vector")
    fit = scratch.save(rows.select("vector").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    names = ["row", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = rows.select(
        "row", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("deviation"),
        *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")), F.lit(None).cast("double").alias("identity_error"),
    ).schema
    if not n or not width:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _sum_arrays(fit, lambda batch: matrix(batch["vector"], width).sum(axis=0), "long")

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """Exact until the last step, so large offsets cost no digits."""
        return (n * matrix(batch["vector"], width) - sums) / n

    r = _triangle(fit, centred, width)
    values, directions = principal_directions(r, components)
    variance = values / n
    flat = values <= (_EPS * width) ** 2 * n * max(values[0], np.abs(sums).max() / n)
    scaled = directions / np.sqrt(np.where(flat, 1, variance))
    total = (r * r).sum() / n
    explained = (variance / total if total else variance).tolist()

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = centred(batch) @ scaled[:, ~flat]
        return np.concatenate([(w.T @ w).reshape(-1), w.sum(axis=0)])

    error = None
    if not flat.all():
        k = int((~flat).sum())
        found = _sum_arrays(fit, moments, "double") / n
        error = float(np.abs(found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :]) - np.eye(k)).max())
    scratch.keep_only()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * matrix(batch["vector"], width) - sums
            if np.abs(away).max(initial=0) < 2**31 / math.sqrt(width):
                deviation = (away * away).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in (sum(x * x for x in row) for row in away.tolist())]
            whitened = (away / n) @ scaled
            lists = pa.array(whitened.reshape(-1), mask=np.tile(flat, len(whitened)))
            ends = np.arange(len(whitened) + 1) * len(flat)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([n] * len(away), pa.int64()), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists),
                 pa.array([explained] * len(away), pa.list_(pa.float64())), pa.array([error] * len(away), pa.float64())],
                names=names,
            )

    return rows.mapInArrow(project, schema)


def by_component(whitened: DataFrame) -> DataFrame:
    """One row per vector (``vec_id``) and direction, numbered from 1."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "value")
    return whitened.select("row.vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
