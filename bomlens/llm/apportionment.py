"""Proportional allocation with per-party caps, as fractional shares or as whole seats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.operators.groups import repartition_evenly
from bomlens.operators.numbering import number_rows

_QUOTIENTS_PER_ROW = 1024
_INITIAL_MARGIN = 1 / 64


def capped_share(parties: DataFrame, budget: float) -> Column:
    """Return each party's share of the budget by `weight`, capped at `limit`, with the excess redistributed.

    Uses water-filling: the share per unit of weight increases until no further party reaches its limit.
    """
    share_per_weight = 0.0
    while True:
        is_capped = F.col("limit") <= F.col("weight") * share_per_weight
        agg_exprs = F.sum(F.when(is_capped, F.col("limit"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_total, uncapped_weight = parties.agg(*agg_exprs).first()
        next_share = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else share_per_weight
        )
        if next_share <= share_per_weight:
            return F.least(
                F.col("limit").cast("double"), F.col("weight") * share_per_weight
            )
        share_per_weight = next_share


def allocate_sainte_lague(parties: DataFrame, total_seats: int) -> DataFrame:
    """Allocate `total_seats` by the highest quotients `votes` / (2k + 1), with at most `max_seats` per `party`.

    Returns one row per `seat`, numbered from 0 in allocation order, with its `party` and the party's `turn` k.
    Ties go to the smaller party value. Every prefix of the seats is itself a Sainte-Lague apportionment.
    """
    candidates = _with_candidate_seat_counts(
        parties.filter("votes > 0"), total_seats
    ).filter("claims > 0")
    last_turn = F.col("claims") - 1
    batches = candidates.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_turn, F.lit(_QUOTIENTS_PER_ROW)))
    )
    turns = F.sequence(
        "first", F.least(F.col("first") + _QUOTIENTS_PER_ROW - 1, last_turn)
    )
    quotients = repartition_evenly(batches, "party", "first").select(
        "party", "votes", F.explode(turns).alias("turn")
    )
    ranked = number_rows(
        quotients, [(F.col("votes") / (2 * F.col("turn") + 1)).desc(), "party"], "rank"
    )
    return ranked.select((F.col("rank") - 1).alias("seat"), "party", "turn").filter(
        F.col("seat") < total_seats
    )


def _with_candidate_seat_counts(parties: DataFrame, total_seats: int) -> DataFrame:
    """Add `claims`, the number of a party's quotients that reach a divisor low enough to fill all seats.

    Quotients below that divisor cannot win a seat.
    """
    total_votes, available_seats = parties.agg(
        F.sum("votes"), F.sum("max_seats")
    ).first()
    margin = _INITIAL_MARGIN
    while True:
        seats_per_vote = total_seats / (total_votes or 1) * (1 + margin)
        candidates = parties.withColumn(
            "claims",
            F.least("max_seats", F.floor(F.col("votes") * seats_per_vote + 0.5)),
        )
        if (candidates.agg(F.sum("claims")).first()[0] or 0) >= min(
            total_seats, available_seats or 0
        ):
            return candidates
        margin *= 4
