"""Forecast how many BOMs in the next delivery will need each material.

A forecast is a weighted sum of the material's shares in past deliveries. A long-term average works best for
low-volume materials, and the latest delivery and its trend for high-volume ones. Materials are therefore
bucketed by volume, and each volume class uses the weighting with the lowest backtest error.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import total
from bomlens.operators.metrics import count_files
from bomlens.workspace import materialize


class _Weighting(NamedTuple):
    """Exponential `decay` per delivery; `trend` extrapolates the latest delivery's deviation from the average."""

    decay: float
    trend: float = 0.0


# The first is the default when there are too few deliveries to backtest.
_CANDIDATE_WEIGHTINGS = (
    _Weighting(0.5),
    _Weighting(0.0),
    _Weighting(0.25),
    _Weighting(0.75),
    _Weighting(1.0),
    _Weighting(0.5, trend=0.5),
    _Weighting(0.5, trend=1.0),
)
# Weightings are backtested on every past delivery, and older errors are discounted by this factor per delivery.
_TRIAL_DECAY = 0.5


def forecast_demand(
    usage: DataFrame, batch_sizes: Mapping[int, int], next_size: int
) -> DataFrame:
    """Return `forecast_files` for each material in a delivery of `next_size` files.

    `usage` holds the `files` count per past `batch_seq` and `material`; `batch_sizes` holds the total per batch.
    """
    batches = sorted(batch_sizes)

    def backtest_error(weighting: _Weighting) -> Column:
        weighted_errors = [
            F.abs(
                _forecast_demand(
                    weighting, batch_sizes, batches[:index], batch_sizes[batch]
                )
                - _batch_file_count(batch)
            )
            * _TRIAL_DECAY ** (len(batches) - 1 - index)
            for index, batch in enumerate(batches[1:], start=1)
        ]
        return sum(weighted_errors, F.lit(0.0))

    materials = materialize(
        usage.groupBy("material").agg(
            F.floor(F.log(4.0, F.sum("files"))).alias("volume_class"),
            F.array(
                *[backtest_error(weighting) for weighting in _CANDIDATE_WEIGHTINGS]
            ).alias("errors"),
            F.array(
                *[
                    _forecast_demand(weighting, batch_sizes, batches, next_size)
                    for weighting in _CANDIDATE_WEIGHTINGS
                ]
            ).alias("forecasts"),
        ),
        "forecasts",
    )
    # Safe to broadcast: a 64-bit count allows at most 32 volume classes.
    best_weightings = (
        materials.select(
            "volume_class", F.posexplode("errors").alias("choice", "error")
        )
        .groupBy("volume_class", "choice")
        .agg(F.sum("error").alias("error"))
        .groupBy("volume_class")
        .agg(F.min(F.struct("error", "choice"))["choice"].alias("choice"))
    )
    joined = materials.join(F.broadcast(best_weightings), "volume_class")
    return joined.select(
        "material", F.col("forecasts")[F.col("choice")].alias("forecast_files")
    )


def backtest_demand(lines: DataFrame) -> DataFrame:
    """Forecast the latest batch from earlier ones, with actuals and a naive baseline from the previous batch."""
    counts = count_files(lines, [("batch_seq", "material"), ("batch_seq",)])
    batch_sizes = dict(counts.per("batch_seq").select("batch_seq", "files").collect())
    held_out_batch = max(batch_sizes, default=0)
    held_out_size = batch_sizes.pop(held_out_batch, 0)
    previous_batch = max(batch_sizes, default=held_out_batch)

    usage = counts.per("batch_seq", "material")
    forecasts = forecast_demand(
        usage.filter(F.col("batch_seq") < held_out_batch), batch_sizes, held_out_size
    )
    actuals_and_baseline = usage.groupBy("material").agg(
        _batch_file_count(held_out_batch).alias("actual_files"),
        (
            held_out_size
            * (_batch_file_count(previous_batch) / batch_sizes.get(previous_batch, 1))
        ).alias("naive_files"),
    )
    return actuals_and_baseline.join(forecasts, "material")


def _batch_file_count(batch: int) -> Column:
    return total(F.when(F.col("batch_seq") == batch, F.col("files")))


def _forecast_demand(
    weighting: _Weighting,
    batch_sizes: Mapping[int, int],
    past_batches: list[int],
    target_size: int,
) -> Column:
    """Return the median of a Poisson distribution with the forecast mean, which minimizes absolute error."""
    if not past_batches:
        return F.lit(0.0)
    decay_weights = {
        batch: weighting.decay**age for age, batch in enumerate(reversed(past_batches))
    }
    scale = target_size / sum(
        weight * batch_sizes[batch] for batch, weight in decay_weights.items()
    )
    weights = {batch: weight * scale for batch, weight in decay_weights.items()}
    if weighting.trend:
        weights = {
            batch: -weighting.trend * weight for batch, weight in weights.items()
        }
        weights[past_batches[-1]] += (
            (1 + weighting.trend) * target_size / batch_sizes[past_batches[-1]]
        )
    when_clauses = " ".join(
        f"WHEN {batch} THEN {weight!r}D" for batch, weight in weights.items()
    )
    # Round so that the result doesn't depend on floating-point summation order.
    mean = f"bround(sum(files * CASE batch_seq {when_clauses} ELSE 0D END), 7)"
    return F.expr(f"double(least({target_size}, greatest(0, floor({mean} + 1 / 3))))")
