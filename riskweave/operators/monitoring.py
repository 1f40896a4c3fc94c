"""Monitoring reports for analysts: money flows per account, day and week, and metrics for rule-based flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.arithmetic import named_expressions, null_to_zero, total
from riskweave.operators.labels import with_alerted, with_label
from riskweave.operators.metrics import with_rates
from riskweave.operators.profiles import compute_account_totals, incoming, outgoing
from riskweave.operators.skew import skew_join
from riskweave.operators.transfers import (
    PAIR_KEY,
    Period,
    explode_endpoints,
    with_day_index,
)

# Maps each rule name to the SQL predicate that flags a transfer.
FLAG_RULES = {
    "late_night": "is_late_night = 1",
    "round_amount": "is_round_number_txn = 1",
    "unregistered": "is_registered_txn = 0",
}


def risk_summary(flagged_transfers: DataFrame) -> DataFrame:
    """Summarize ``flag_registered`` output per account: total flows, and late-night and unregistered outflows."""
    summary = compute_account_totals(
        flagged_transfers,
        null_to_zero(F.avg(outgoing("is_late_night"))).alias(
            "late_night_out_txn_ratio"
        ),
        (1 - null_to_zero(F.avg(outgoing("is_registered_txn")))).alias(
            "unregistered_ratio"
        ),
        total(F.when(F.col("is_registered_txn") == 0, outgoing("amount"))).alias(
            "unregistered_out_amount"
        ),
    )
    return summary.drop("total_in_txns", "total_out_txns")


def daily_channel_totals(flagged_transfers: DataFrame) -> DataFrame:
    """Aggregate volume and flag counts by date and channel; a null date or channel forms its own group."""
    return flagged_transfers.groupBy("transfer_date", "channel_type").agg(
        F.count("*").alias("txns"),
        F.count_distinct("from_acct").alias("senders"),
        total("amount").alias("total_amount"),
        F.sum("is_late_night").alias("late_night_txns"),
        F.sum("is_round_number_txn").alias("round_txns"),
        F.sum("is_registered_txn").alias("registered_txns"),
    )


def rule_metrics(flagged_transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Evaluate ``FLAG_RULES`` against alerts. A rule flags an account if most of its outgoing transfers match."""
    majority_exprs = {
        rule: f"2 * count_if(sent AND {predicate}) > count_if(sent)"
        for rule, predicate in FLAG_RULES.items()
    }
    predictions = (
        explode_endpoints(flagged_transfers)
        .groupBy("acct")
        .agg(*named_expressions(majority_exprs))
    )
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.expr(f"count_if({rule} AND label = 1) AS tp"),
            F.expr(f"count_if({rule} AND label = 0) AS fp"),
            F.expr(f"count_if(NOT {rule} AND label = 1) AS fn"),
            F.expr(f"count_if(NOT {rule} AND label = 0) AS tn"),
        )
        for rule in FLAG_RULES
    ]
    return with_rates(
        with_label(predictions, alerts)
        .agg(F.array(*rule_counts).alias("rules"))
        .select(F.inline("rules"))
    )


def weekly_snapshots(transfers: DataFrame) -> DataFrame:
    """Build end-of-week snapshots of each sender's cumulative features, starting from its first active week.

    A transfer is counted once, in its own week, and a payee in the week of its first payment.
    Snapshots are running sums over a sender's weeks, and inactive weeks are forward-filled.
    """
    period = Period.of(transfers)
    last_week = ((period.last_day or 0) + 6) // 7
    with_week = with_day_index(transfers, period).withColumn(
        "week", F.expr("int((day_idx + 6) DIV 7)")
    )
    weekly_totals = with_week.groupBy("from_acct", "week").agg(
        F.count("*").alias("txns"),
        F.count("amount").alias("amounts"),
        total("amount").alias("amount"),
        F.sum("is_late_night").alias("late"),
        F.expr("bit_count(bit_or(shiftleft(1, day_idx % 7))) AS days"),
        F.min("day_idx").alias("first_day"),
        F.max("day_idx").alias("last_day"),
    )
    new_payees = (
        with_week.groupBy(*PAIR_KEY)
        .agg(F.min("week").alias("week"))
        .groupBy("from_acct", "week")
        .count()
    )

    week_window = Window.partitionBy("from_acct").orderBy("week")
    active_weeks = weekly_totals.filter("week IS NOT NULL").join(
        new_payees, ["from_acct", "week"], "left"
    )
    running_cols = {
        "total_out_txns": F.sum("amounts").over(week_window),
        "total_out_amount": F.sum("amount").over(week_window),
        "unique_to_accts": F.sum("count").over(week_window),
        "unique_out_txn_days": F.sum("days").over(week_window),
        "account_lifespan_days": F.col("last_day")
        - F.min("first_day").over(week_window),
        "late_night_out_txn_ratio": F.sum("late").over(week_window)
        / F.sum("txns").over(week_window),
    }
    snapshots = active_weeks.withColumns(
        {
            **running_cols,
            "until": F.lead("week", 1, last_week + 1).over(week_window) - 1,
        }
    )
    return snapshots.selectExpr(
        "from_acct AS acct", "explode(sequence(week, until)) AS week_no", *running_cols
    )


def find_pass_through_accounts(transfers: DataFrame) -> DataFrame:
    """Find accounts that receive and send money on the same day, with their pass-through amounts."""
    valid_transfers = transfers.filter(
        "from_acct != to_acct AND amount > 0 AND transfer_date IS NOT NULL"
    )
    daily_flows = (
        explode_endpoints(valid_transfers)
        .groupBy("acct", "transfer_date")
        .agg(
            total(incoming("amount")).alias("received"),
            total(outgoing("amount")).alias("paid"),
        )
        .withColumn("passed", F.least("received", "paid"))
    )
    return (
        daily_flows.groupBy("acct")
        .agg(
            F.count_if(F.col("passed") > 0).alias("pass_days"),
            F.sum("passed").alias("passed_amount"),
            F.try_divide(F.sum("passed"), F.sum("received")).alias("passed_share"),
        )
        .filter("pass_days > 0")
    )


def alert_exposure(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each account's total and alerted counterparties, and sum the amounts exchanged with alerted ones.

    An account does not count as its own counterparty.
    """
    endpoints = explode_endpoints(transfers)
    counterparty_flows = endpoints.groupBy("acct", "counterparty").agg(
        F.sum(outgoing("amount")).alias("paid"),
        F.sum(incoming("amount")).alias("received"),
    )
    alerted_accounts = alerts.selectExpr(
        "acct AS counterparty", "true AS listed"
    ).distinct()
    is_other_account = F.col("acct") != F.col("counterparty")
    is_alerted_counterparty = is_other_account & F.col("listed")
    exposure = (
        skew_join(
            counterparty_flows, alerted_accounts, ["counterparty"], keys_like=endpoints
        )
        .groupBy("acct")
        .agg(
            F.count_if(is_other_account).alias("counterparties"),
            F.count_if(is_alerted_counterparty).alias("alerted_counterparties"),
            total(F.when(is_alerted_counterparty, F.col("paid"))).alias(
                "sent_to_alerted"
            ),
            total(F.when(is_alerted_counterparty, F.col("received"))).alias(
                "received_from_alerted"
            ),
        )
    )
    return with_alerted(exposure, alerts).select(
        "acct", "alerted", *exposure.columns[1:]
    )
