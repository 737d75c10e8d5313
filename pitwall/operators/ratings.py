"""Driver ratings that control for car performance and opponent strength.

There is one coefficient per driver or team, and their number grows with the archive. They are
therefore stored in DataFrames and solved with joins, not held in a vector on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitwall.functions.missing import all_not_null
from pitwall.operators.fixed_point import solve_fixed_point
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage


def driver_car_effects(
    results: DataFrame, penalty: float = 20, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate each driver's finish in an average car, and each team's with an average driver.

    A classified finish is modelled as the overall mean plus a driver effect plus a team effect,
    fitted by ridge regression. With one set of effects fixed the other has a closed form, so the
    fit uses alternating least squares over one row per driver-team pair.
    """
    pair_totals = stage(
        results.where(all_not_null(["finish_position", "driver_id", "constructor_id"]))
        .groupBy("driver_id", "constructor_id")
        .agg(count("*").alias("n"), expr("sum(double(finish_position)) AS places"))
    )
    mean_finish = pair_totals.selectExpr("coalesce(sum(places) / sum(n), 0)").first()[0]

    def fit_effects(
        entity_key: str, other_key: str, other_effects: DataFrame
    ) -> DataFrame:
        effect_lookup = other_effects.selectExpr(f"id AS {other_key}", "x")
        return (
            join_group_summary(pair_totals, effect_lookup, [other_key])
            .groupBy(expr(f"{entity_key} AS id"))
            .agg(
                expr("sum(n) AS n_results"),
                expr(
                    f"sum(places - n * ({mean_finish!r}D + x)) / (sum(n) + double({penalty})) AS x"
                ),
            )
        )

    def fit_driver_effects(team_effects: DataFrame) -> DataFrame:
        return fit_effects("driver_id", "constructor_id", team_effects)

    def fit_team_effects(driver_effects: DataFrame) -> DataFrame:
        return fit_effects("constructor_id", "driver_id", driver_effects)

    team_ids = pair_totals.selectExpr("constructor_id AS id").distinct()
    solution = solve_fixed_point(
        team_ids,
        lambda team_effects: fit_team_effects(fit_driver_effects(team_effects)),
        tolerance,
    )
    driver_effects = fit_driver_effects(solution)
    columns = [
        "id AS entity_id",
        "n_results",
        f"{mean_finish!r}D + x AS expected_finish",
    ]
    return driver_effects.selectExpr("'driver' AS entity_kind", *columns).union(
        fit_team_effects(driver_effects).selectExpr("'constructor'", *columns)
    )


def strength_ratings(
    matchups: DataFrame, prior: float = 10, tolerance: float = 1e-7
) -> DataFrame:
    """Fit Bradley-Terry strengths to the wins and losses from ``teammates.head_to_head``.

    Strength s beats strength t with probability s / (s + t). Each driver also gets ``prior``
    pseudo-wins and as many pseudo-losses against strength 1, which shrinks short careers toward 1
    and puts disconnected groups on one scale. Uses Newman's (2023) update on the log-strengths.
    """
    win_loss_records = stage(
        matchups.where("a_ahead + b_ahead > 0").selectExpr(
            """stack(2, driver_a, driver_b, a_ahead, b_ahead, driver_b, driver_a, b_ahead, a_ahead)
               AS (id, opponent, won, lost)"""
        )
    )

    def update_log_strengths(log_strengths: DataFrame) -> DataFrame:
        prior_term = f"{prior} / (s + 1)"
        win_term = "sum(won * t / (s + t))"
        loss_term = "sum(lost / (s + t))"
        opponents = log_strengths.selectExpr("id AS opponent", "x AS other")
        return (
            join_group_summary(
                join_group_summary(win_loss_records, opponents, ["opponent"]),
                log_strengths,
                ["id"],
            )
            .selectExpr("id", "won", "lost", "exp(x) AS s", "exp(other) AS t")
            .groupBy("id", "s")
            .agg(
                expr(
                    f"ln(({win_term} + {prior_term}) / ({loss_term} + {prior_term})) AS x"
                )
            )
        )

    driver_totals = win_loss_records.groupBy("id").agg(
        expr("sum(won + lost) AS n_duels"), F.sum("won").alias("n_won")
    )
    solution = solve_fixed_point(
        driver_totals.select("id"), update_log_strengths, tolerance
    )
    return driver_totals.join(solution, "id").selectExpr(
        "id AS driver_id", "n_duels", "n_won", "exp(x) AS strength"
    )
