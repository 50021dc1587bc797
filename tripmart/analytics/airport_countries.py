"""Infer an airport's country from its flights to help correct the airport reference data.

Uses weighted neighbour voting: each airport with a known country votes for that country at every airport it shares
a route with. The best weighting depends on the network, since a global hub is a weak predictor of a neighbour's
country and a regional airport is a strong one. Several weightings are therefore evaluated, and the one with the
highest leave-one-out accuracy on the training airports is selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tripmart.functions.quoting import literal
from tripmart.session import checkpoint

# Listed airports whose code ends in one of these letters are held out from training to measure accuracy.
HELD_OUT_SUFFIXES = tuple("ABCDE")

# Candidate vote weights, based on the flights shared with the voter and the voter's total flights.
VOTE_WEIGHTS = {
    "flights": "flights",
    "busiest_neighbour": "if(nth_neighbour = 1, flights, flights / 1e9)",
    "damped_by_size": "flights / sqrt(voter_flights)",
    "share_of_voter": "flights / voter_flights",
}


def known_countries(airports: DataFrame) -> DataFrame:
    """Return ``node``, ``country`` and ``held_out`` for each airport code that maps to exactly one country."""
    return (
        airports.filter("AirportCode IS NOT NULL")
        .groupBy(F.expr("AirportCode AS node"))
        .agg(F.expr("min(CountryName) AS country"), F.expr("max(CountryName) AS other"))
        .filter("country = other")
        .selectExpr(
            "node", "country", f"right(node, 1) IN {HELD_OUT_SUFFIXES} AS held_out"
        )
    )


def infer_countries(routes_df: DataFrame, airports: DataFrame) -> DataFrame:
    """Predict the country of each airport in ``routes_df`` that is held out or has no known country.

    ``confidence`` is the predicted country's share of the weighted votes. Airports with no neighbour in the training
    set fall back to its most common country, with confidence 0. ``listed_country`` is included for evaluation only.
    """
    labels_df = known_countries(airports)
    train_df = checkpoint(labels_df.filter("NOT held_out").drop("held_out"))
    edges_df = checkpoint(
        routes_df.selectExpr("stack(2, src, dst, dst, src) AS (node, voter)", "weight")
        .groupBy("node", "voter")
        .agg(F.expr("sum(weight) AS flights"))
    )
    voter_totals_df = edges_df.groupBy("voter").agg(
        F.expr("sum(flights) AS voter_flights")
    )
    top_votes_df = checkpoint(
        _select_top_votes(
            edges_df.join(
                train_df.toDF("voter", "vote").join(voter_totals_df, "voter"), "voter"
            )
        )
    )

    # An airport never votes for itself, so scoring the training airports is leave-one-out validation.
    scores_df = (
        top_votes_df.join(train_df, "node")
        .groupBy("weighting")
        .agg(F.expr("count_if(vote = country) AS hits"))
    )
    best_score = scores_df.orderBy(desc("hits"), "weighting").first()
    most_common = (
        train_df.groupBy("country").count().orderBy(desc("count"), "country").first()
    )
    predictions_df = top_votes_df.filter(
        f"weighting = '{best_score.weighting if best_score else 'flights'}'"
    )
    return (
        voter_totals_df.selectExpr("voter AS node")
        .join(labels_df, "node", "left")
        .filter("coalesce(held_out, true)")
        .join(predictions_df, "node", "left")
        .selectExpr(
            "node AS AirportCode",
            "held_out IS NOT NULL AS held_out",
            f"coalesce(vote, {literal(most_common.country if most_common else None)}) AS predicted_country",
            "coalesce(confidence, 0) AS confidence",
            "country AS listed_country",
        )
    )


def _select_top_votes(votes_df: DataFrame) -> DataFrame:
    """Return the top ``vote`` per node and weighting. Weights are summed as decimals for deterministic results."""
    weight_exprs = ", ".join(
        f"'{name}', CAST({expr} AS decimal(28, 12))"
        for name, expr in VOTE_WEIGHTS.items()
    )
    return (
        votes_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY flights DESC, voter) AS nth_neighbour",
        )
        .selectExpr(
            "node",
            "vote",
            f"stack({len(VOTE_WEIGHTS)}, {weight_exprs}) AS (weighting, weight)",
        )
        .groupBy("node", "weighting", "vote")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("node", "weighting")
        .agg(
            F.expr("min(struct(-weight, vote)).vote AS vote"),
            F.expr(
                "try_divide(double(max(weight)), double(sum(weight))) AS confidence"
            ),
        )
    )


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the number of held-out airports and the prediction accuracy on them."""
    return predictions_df.filter("held_out").selectExpr(
        "count(*) AS held_out_airports",
        "avg(if(predicted_country = listed_country, 1D, 0D)) AS accuracy",
    )
