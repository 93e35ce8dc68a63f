"""Anomaly scores for bot-like or cheating behaviour, used to prioritize accounts for manual review."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from arenamart.functions.events import FINISH, JOIN, is_kind
from arenamart.functions.times import HOUR, period_number, utc_date
from arenamart.functions.values import known, coalesce_zero
from arenamart.opponents.pairs import head_to_head
from arenamart.opponents.seats import final_places
from arenamart.quality.audits import ledger_checks, score_outliers
from arenamart.scratch import materialize
from arenamart.session import run_concurrently

SIGNALS = ("stamina", "pace", "scores", "balances", "opponents")

# Flag days with joins in at least this many distinct hours, which leaves a human too little time to sleep.
_EXCESSIVE_ACTIVE_HOURS = 18
# Flag games shorter than this fraction of the tournament's median play duration.
_SHORT_GAME_RATIO = 0.1


def suspicious_player_scores(events: DataFrame) -> DataFrame:
    """Return one row per account with the evidence for each signal, the total score and the `main_signal`.

    Each signal counts an account's anomalous actions:

    - stamina: days with an excessive number of active hours,
    - pace: games finished in a small fraction of the tournament's median duration,
    - scores: games with a score far above the tournament's typical range,
    - balances: events whose balance does not reconcile with the previous one,
    - opponents: the largest head-to-head margin (wins minus losses) against a single opponent.

    The evidence is the log-likelihood ratio of the account's anomaly rate against the population baseline, or
    0 if the rate does not exceed it. It grows with both the rate and the number of actions, so a single anomaly
    on a new account contributes little. Values above about 10 are unlikely to occur by chance.
    """
    counters = (
        _count_excessive_activity_days,
        _count_short_games,
        _count_score_outliers,
        _count_ledger_breaks,
        _count_collusive_wins,
    )
    counts = run_concurrently(
        events.sparkSession, *(partial(counter, events) for counter in counters)
    )
    signal_dfs = [
        df.withColumn("signal", lit(name))
        for name, df in zip(SIGNALS, counts, strict=True)
    ]
    signals = materialize(
        reduce(DataFrame.unionByName, signal_dfs), "suspicion-signals"
    )

    # One row per signal. Accounts are weighted equally so that one very active account cannot skew the baseline.
    baselines = signals.groupBy("signal").agg(
        avg(F.col("odd") / F.col("actions")).alias("usual_rate")
    )
    evidence_df = signals.join(broadcast(baselines), "signal").select(
        "player_id", "signal", _log_likelihood_ratio().alias("evidence")
    )
    accounts = events.filter(known("player_id")).select("player_id")
    evidence = F.col("evidence")
    signal = F.col("signal")
    return (
        accounts.unionByName(evidence_df, allowMissingColumns=True)
        .groupBy("player_id")
        .agg(
            *(
                coalesce_zero(F.sum(when(signal == name, evidence))).alias(
                    f"{name}_evidence"
                )
                for name in SIGNALS
            )
        )
        .transform(_with_suspicion_score)
    )


def _with_suspicion_score(accounts: DataFrame) -> DataFrame:
    evidence_cols = {name: F.col(f"{name}_evidence") for name in SIGNALS}
    max_evidence = greatest(*evidence_cols.values())
    main_signal = coalesce(
        *(
            when((col > 0) & (col == max_evidence), name)
            for name, col in evidence_cols.items()
        )
    )
    return accounts.select(
        "player_id",
        sum(evidence_cols.values()).alias("suspicion_score"),
        main_signal.alias("main_signal"),
        *evidence_cols.values(),
    )


def _log_likelihood_ratio() -> Column:
    anomalous = F.col("odd")
    normal = F.col("actions") - F.col("odd")
    rate = anomalous / F.col("actions")
    baseline = F.col("usual_rate")
    log_ratio = anomalous * log(try_divide(rate, baseline)) + coalesce_zero(
        normal * log(try_divide(1 - rate, 1 - baseline))
    )
    return when(rate > baseline, greatest(log_ratio, lit(0.0))).otherwise(0.0)


def _count_excessive_activity_days(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_kind(JOIN) & known("player_id", "timestamp_utc"))
        .groupBy("player_id", utc_date("timestamp_utc"))
        .agg(
            (
                count_distinct(period_number("timestamp_utc", HOUR))
                >= _EXCESSIVE_ACTIVE_HOURS
            ).alias("is_odd")
        )
        .transform(_count_anomalies)
    )


def _count_short_games(events: DataFrame) -> DataFrame:
    finishes = events.filter(
        is_kind(FINISH)
        & known("player_id", "tournament_id")
        & (F.col("play_duration") >= 0)
    )
    medians = finishes.groupBy("tournament_id").agg(
        percentile_approx("play_duration", 0.5).alias("usual_duration")
    )
    with_median = finishes.join(
        materialize(medians, "usual-durations"), "tournament_id"
    )
    return _count_anomalies(
        with_median.withColumn(
            "is_odd",
            F.col("play_duration") < _SHORT_GAME_RATIO * F.col("usual_duration"),
        )
    )


def _count_score_outliers(events: DataFrame) -> DataFrame:
    finishes = events.filter(is_kind(FINISH) & known("player_id", "score"))
    return _join_anomaly_counts(
        finishes,
        score_outliers(events).groupBy("player_id").agg(count("*").alias("odd")),
    )


def _count_ledger_breaks(events: DataFrame) -> DataFrame:
    checks = ledger_checks(events).filter(F.col("checked_count") > 0)
    return checks.select(
        "player_id",
        F.col("checked_count").alias("actions"),
        F.col("break_count").alias("odd"),
    )


def _count_collusive_wins(events: DataFrame) -> DataFrame:
    margin = F.col("a_ahead") - F.col("b_ahead")
    leader = when(margin > 0, F.col("player_a")).otherwise(F.col("player_b"))
    max_margins = (
        head_to_head(events)
        .groupBy(leader.alias("player_id"))
        .agg(F.max(F.abs(margin)).alias("odd"))
    )
    return _join_anomaly_counts(final_places(events), max_margins)


def _count_anomalies(actions: DataFrame) -> DataFrame:
    return actions.groupBy("player_id").agg(
        count("*").alias("actions"), count_if("is_odd").alias("odd")
    )


def _join_anomaly_counts(actions: DataFrame, anomaly_counts: DataFrame) -> DataFrame:
    action_counts = actions.groupBy("player_id").agg(count("*").alias("actions"))
    return action_counts.join(anomaly_counts, "player_id", "left").withColumn(
        "odd", coalesce_zero("odd")
    )
