"""Newton's method for a few shared parameters plus per-type parameters for any number of types.

Types are coupled only through the shared parameters, so each type's Hessian block is solved on the
executors and only its Schur complement is aggregated to the driver. Per-type parameters stay in a
DataFrame and the lifetime records are never shuffled: regardless of its size, a type sends one
small matrix per task and iteration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize, register_pickle_by_value
from shopspan.jobs import log
from shopspan.models.bounded_likelihood import truncated_log_likelihood_derivatives
from shopspan.operators.lookup import Lookup

register_pickle_by_value(__name__)

TYPE_COLUMN = "business_type"

_MAX_ITERATIONS = 60
# Convergence is quadratic, so a step gaining less than this per record reaches the maximum.
_GAIN_TOLERANCE = 1e-9
# Clip per-type steps: far from the maximum, the Newton step for a rare type overshoots badly.
_MAX_GROUP_STEP = 2.0
# Directions with at most this fraction of the largest curvature are treated as unidentifiable.
_FLATNESS_TOLERANCE = 1e-11
_TYPES_PER_BATCH = 2_000

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_BLOCK_SCHEMA = pa.schema({TYPE_COLUMN: pa.string(), "lives": pa.binary()})
_SUMS_SCHEMA = pa.schema(
    {TYPE_COLUMN: pa.string(), "own": _DOUBLE_ARRAY_TYPE, "sums": _DOUBLE_ARRAY_TYPE}
)


def sql_array(numbers: np.ndarray | list[float]) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def sql_dot(left: str, right: str) -> str:
    """Build SQL for the dot product of two arrays, treating missing or null elements as 0."""
    products = f"zip_with({left}, {right}, (a, b) -> coalesce(a * b, 0D))"
    return (
        f"coalesce(aggregate({products}, 0D, (total, product) -> total + product), 0D)"
    )


def _pack_lifetimes_by_type(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one binary row per type for later iterations to join and read."""
    for batch in filter(len, batches):
        types = batch[TYPE_COLUMN].dictionary_encode(null_encoding="encode")
        codes = types.indices.to_numpy()
        lifetimes = batch["life"].flatten().to_numpy()
        lifetimes = lifetimes.reshape(len(batch), -1)[np.argsort(codes, kind="stable")]
        blocks = np.split(lifetimes, np.cumsum(np.bincount(codes))[:-1])
        yield pa.record_batch(
            [types.dictionary, [block.tobytes() for block in blocks]], _BLOCK_SCHEMA
        )


@dataclass(frozen=True)
class OptimisationResult:
    """The fitted ``shared`` parameters, per-type parameters and objective ``value``.

    ``types`` holds each type's parameters (``own``), their sensitivity to the shared parameters
    (``response``) and the inverse of its negated Hessian block (``spread``).
    ``curvature`` is the negated Hessian of the shared parameters, with per-type ones profiled out.
    ``volume`` is the log ratio of posterior to prior volume, summed over the types.
    """

    shared: np.ndarray
    types: DataFrame
    value: float
    curvature: np.ndarray
    volume: float

    def standard_error(self, weights: np.ndarray) -> float | None:
        """Return the standard error of ``weights @ shared``, or None if it is unidentifiable."""
        solution = np.linalg.lstsq(self.curvature, weights, rcond=_FLATNESS_TOLERANCE)[
            0
        ]
        is_identifiable = np.allclose(self.curvature @ solution, weights, atol=1e-6)
        return math.sqrt(max(weights @ solution, 0)) if is_identifiable else None


@dataclass(frozen=True)
class PenalisedLikelihood:
    """A penalised likelihood in which each type adds offsets to the leading shared coefficients."""

    distribution: str
    shared_penalty: np.ndarray
    own_penalty: np.ndarray

    def sum_task(
        self, shared_params: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, dict] = {}
        for block in (block for batch in batches for block in batch.to_pylist()):
            parameters = shared_params.copy()
            parameters[1 : 1 + len(self.own_penalty)] += block["own"]
            lifetimes = np.frombuffer(block.pop("lives")).reshape(
                -1, len(shared_params) + 2
            )
            total = totals.setdefault(block[TYPE_COLUMN], block | {"sums": 0})
            total["sums"] += truncated_log_likelihood_derivatives(
                self.distribution, parameters, lifetimes
            ).ravel()
            if len(totals) == _TYPES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(list(totals.values()), _SUMS_SCHEMA)
                totals.clear()
        yield pa.RecordBatch.from_pylist(list(totals.values()), _SUMS_SCHEMA)

    def solve_type(self, partial_sums: pa.Table) -> pa.Table:
        """Solve for a type's step, ``response . [1, -shared step]``, and Schur complement ``rest``."""
        size = len(self.shared_penalty) + 1
        type_params = np.array(partial_sums["own"][0].as_py())
        sums = np.sum(partial_sums["sums"].to_numpy()).reshape(size, size).copy()
        type_slice = slice(2, 2 + len(type_params))
        sums[0, 0] -= type_params @ self.own_penalty @ type_params / 2
        rhs = sums[type_slice].copy()
        rhs[:, 0] -= self.own_penalty @ type_params
        covariance = np.full_like(self.own_penalty, np.nan)
        log_volume = np.float64(np.nan)
        if np.isfinite(sums).all():
            covariance = np.linalg.pinv(
                sums[type_slice, type_slice] + self.own_penalty, hermitian=True
            )
            log_volume = np.linalg.slogdet(covariance @ self.own_penalty)[1] / 2
        response = covariance @ rhs
        solution = {
            "response": response,
            "spread": covariance,
            "volume": log_volume,
            "value": sums[0, 0],
        }
        solution["rest"] = (sums - rhs.T @ response).ravel()
        passthrough = {name: partial_sums[name][:1] for name in (TYPE_COLUMN, "own")}
        return pa.table(
            passthrough | {name: [values.tolist()] for name, values in solution.items()}
        )


def _evaluate(
    likelihood: PenalisedLikelihood, blocks_df: DataFrame, shared_params: np.ndarray
) -> Lookup:
    key_fields = f"{TYPE_COLUMN} string, own array<double>"
    array_type = "array<double>"
    matrix_fields = f"response array<{array_type}>, spread array<{array_type}>"
    solved_df = (
        blocks_df.mapInArrow(
            partial(likelihood.sum_task, shared_params),
            f"{key_fields}, sums {array_type}",
        )
        .groupBy(TYPE_COLUMN)
        .applyInArrow(
            lambda partial_sums: likelihood.solve_type(partial_sums),
            f"{key_fields}, {matrix_fields}, volume double, value double, rest {array_type}",
        )
    )
    schur_sums = ", ".join(
        f"sum(rest[{i}])" for i in range((len(shared_params) + 1) ** 2)
    )
    totals = {name: F.sum(name) for name in ("value", "volume")}
    return Lookup(solved_df, **totals, rest=F.expr(f"array({schur_sums})"))


def _newton_ascent_step(curvature: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return the Newton step, reversed on axes where delayed entry makes the likelihood convex."""
    eigvals, eigvecs = np.linalg.eigh(curvature)
    is_identifiable = abs(eigvals) > _FLATNESS_TOLERANCE * abs(eigvals).max()
    return eigvecs[:, is_identifiable] @ (
        gradient @ eigvecs[:, is_identifiable] / abs(eigvals[is_identifiable])
    )


def _update_group_parameters(shared_step: np.ndarray, step_size: float = 1.0) -> Column:
    """Return ``own`` after the per-type step implied by ``shared_step``, scaled and clipped."""
    step = f"{step_size!r}D * {sql_dot('row', sql_array([1.0, *-shared_step]))}"
    clipped_step = f"greatest(least({step}, {_MAX_GROUP_STEP}D), -{_MAX_GROUP_STEP}D)"
    return F.expr(f"zip_with(own, response, (now, row) -> now + {clipped_step}) AS own")


def maximise(
    likelihood: PenalisedLikelihood, lives: DataFrame, start: np.ndarray, count: int
) -> OptimisationResult:
    """Maximise the likelihood from ``start``, which is also the centre of the shared penalty.

    ``lives`` has ``count`` rows, each with a type and a ``life`` array holding the entry age, the
    two lifetime bounds and the model terms. A step that worsens the objective is halved.
    Unidentifiable directions are not updated.
    """
    blocks_df = materialize(
        lives.mapInArrow(_pack_lifetimes_by_type, f"{TYPE_COLUMN} string, lives binary")
    )
    trial_df = blocks_df.withColumn(
        "own", F.array_repeat(F.lit(0.0), len(likelihood.own_penalty))
    )
    penalty = likelihood.shared_penalty
    shared_params = start
    step = np.zeros_like(start)
    step_size = 1.0
    best_value = -math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = _evaluate(likelihood, trial_df, shared_params + step_size * step)
        offset = shared_params + step_size * step - start
        value = candidate.totals["value"] - offset @ penalty @ offset / 2
        schur = np.reshape(candidate.totals["rest"], (len(start) + 1, -1))
        if np.isfinite(schur).all() and value >= best_value - 1e-12 * abs(best_value):
            accepted = candidate
            shared_params = start + offset
            step_size = 1.0
            best_value = value
            gradient = schur[0, 1:] - penalty @ offset
            curvature = schur[1:, 1:] + penalty
            step = _newton_ascent_step(curvature, gradient)
            gain = (candidate.totals["value"] - schur[0, 0] + gradient @ step) / 2
            if gain < _GAIN_TOLERANCE * count:
                types_df = accepted.table.select(
                    TYPE_COLUMN, _update_group_parameters(step), "response", "spread"
                )
                return OptimisationResult(
                    shared_params + step,
                    types_df,
                    best_value + gain,
                    curvature,
                    accepted.totals["volume"],
                )
        else:
            step_size /= 2
        trial_df = accepted.join(blocks_df, [TYPE_COLUMN], null_safe=True)
        trial_df = trial_df.select(
            TYPE_COLUMN, "lives", _update_group_parameters(step, step_size)
        )
    log.warning(
        "the likelihood still rose after %d passes; it may have no maximum",
        _MAX_ITERATIONS,
    )
    types_df = accepted.table.select(TYPE_COLUMN, "own", "response", "spread")
    return OptimisationResult(
        shared_params, types_df, best_value, curvature, accepted.totals["volume"]
    )
