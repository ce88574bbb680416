"""Churn forecast: how likely each active player is to stay away for the next thirty days.

What a player did before a date is summed up as days since the last session,
days since the first, and sessions, each on a coarse logarithmic scale. Earlier
dates, whose following thirty days are over, show how often players like that
stayed away. A logistic regression is fitted to those counts: one small table of
players per combination of steps, whatever the number of players.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.config import Config

HORIZON_DAYS = 30
STEPS_PER_UNIT = 4  # steps of the logarithmic scale
FEATURES = ("days_idle", "days_known", "sessions")
FIT_STEPS = 30


def _ago(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)


def activity_before(session_fact: DataFrame, days: list[dt.date]) -> DataFrame:
    """``(day, player_id, features, stayed_away, gone)`` of the players active in the thirty days before each day.

    Features see only sessions before the day. ``stayed_away`` tells whether the
    thirty days from it on have no session, ``gone`` whether no later day has
    one. All days are worked out in one aggregation per player.
    """
    daily = session_fact.groupBy("player_id", "session_date").agg(F.count("*").alias("n"))
    date, aggs = F.col("session_date"), []
    for k, day in enumerate(days):
        before, after = date < F.lit(day), date >= F.lit(day)
        aggs += [F.max(F.when(before, date)).alias(f"last{k}"), F.min(F.when(before, date)).alias(f"first{k}"),
                 F.sum(F.when(before, F.col("n"))).alias(f"n{k}"), F.min(F.when(after, date)).alias(f"next{k}")]
    rows = F.array(*[F.struct(
        F.lit(day).alias("day"), F.datediff(F.lit(day), f"last{k}").alias("days_idle"),
        F.datediff(F.lit(day), f"first{k}").alias("days_known"), F.col(f"n{k}").alias("sessions"),
        F.coalesce(F.col(f"next{k}") >= F.date_add(F.lit(day), HORIZON_DAYS), F.lit(True)).alias("stayed_away"),
        F.col(f"next{k}").isNull().alias("gone")) for k, day in enumerate(days)])
    return (daily.groupBy("player_id").agg(*aggs).select("player_id", F.explode(rows).alias("r")).select("player_id", "r.*")
            .where(F.col("days_idle") <= HORIZON_DAYS))


def _step(feature: str) -> Column:
    return F.floor(F.log1p(F.col(feature)) * STEPS_PER_UNIT + 0.5).cast("int")


def fitted_weights(counts: list) -> list[float]:
    """Logistic weights (constant first) from ``(steps..., players, stayed away)`` rows, held near 0 by a light prior.

    Without rows all weights are 0, a probability of one half.
    """
    table = np.array([[float(v) for v in row] for row in counts]).reshape(-1, len(FEATURES) + 2)
    x = np.column_stack([np.ones(len(table)), table[:, :-2] / STEPS_PER_UNIT])
    players, away, weights = table[:, -2], table[:, -1], np.zeros(len(FEATURES) + 1)
    for _ in range(FIT_STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (away - players * p) - weights
        weights = weights + np.linalg.solve((x.T * (players * p * (1 - p))) @ x + np.eye(len(weights)), slope)
    return weights.tolist()


def churn_forecast(session_fact: DataFrame, config: Config = Config()) -> DataFrame:
    """Churn probability of the active players at the as-of date and, with its outcome, thirty days before it.

    The model of a date is fitted on dates at least thirty days earlier, so
    nothing that happened on the date or later has a part in it.
    """
    scored = [config.as_of_date, _ago(config.as_of_date, HORIZON_DAYS)]
    span = (config.as_of_date - config.window_start_date).days // HORIZON_DAYS
    days = [_ago(config.as_of_date, HORIZON_DAYS * k) for k in range(max(span, 2))]
    active = activity_before(session_fact, days)
    counts = active.groupBy("day", *[_step(f).alias(f) for f in FEATURES]).agg(
        F.count("*").alias("players"), F.count_if("stayed_away").alias("away")).collect()
    chance = F.lit(None).cast("double")
    for day in scored:
        weights = fitted_weights([row[1:] for row in sorted(counts) if row["day"] <= _ago(day, HORIZON_DAYS)])
        odds = F.lit(weights[0])
        for weight, feature in zip(weights[1:], FEATURES):
            odds = odds + F.lit(weight) * _step(feature) / STEPS_PER_UNIT
        chance = F.when(F.col("day") == F.lit(day), 1 / (1 + F.exp(-odds))).otherwise(chance)
    return active.where(F.col("day").isin(scored)).select(
        F.col("day").alias("scoring_date"), "player_id", chance.alias("churn_probability"),
        F.when(F.col("day") < F.lit(config.as_of_date), F.col("gone")).alias("churned"))
