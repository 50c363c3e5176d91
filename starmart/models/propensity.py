"""Customer propensity models for inactivity (churn) and tier membership."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    pmod,
    to_date,
    unix_date,
    when,
)

from starmart.functions.totals import AggregateSpec, count_of, max_of, min_of
from starmart.models.fitting import fit_probability, percentile_ranks, training_set
from starmart.models.segments import compute_trading_features
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

HISTORY_FEATURES = (
    "idle_days",
    "past_facts",
    "tenure_days",
    "last_quarter",
    "last_year",
)


def inactivity_risk(
    mart: Mart, cutoff: date = date(2024, 5, 17), horizon_days: int = 365
) -> DataFrame:
    """Return each customer's ``risk`` of not trading in the ``horizon_days`` from ``cutoff``, with the actual outcome.

    The model is trained on features as of one horizon earlier, so all labels are known by the cutoff.
    To prevent leakage, no data on or after the cutoff is used as a feature or a training label.
    """
    as_of_dates = {"earlier": cutoff - timedelta(days=horizon_days), "current": cutoff}
    aggregates = {
        f"{period}_{name}": spec
        for period, as_of in as_of_dates.items()
        for name, spec in _build_history_aggregates(as_of, horizon_days).items()
    }
    customers = materialize(
        mart.named(mart.totals("customer_id", **aggregates)), "histories"
    )

    def build_dataset(period: str) -> DataFrame:
        columns = [
            col(f"{period}_{name}").alias(name)
            for name in (*HISTORY_FEATURES, "later_facts")
        ]
        with_history = customers.select(CUSTOMER_KEY, *columns).filter(
            col("past_facts") > 0
        )
        return with_history.withColumn("went_inactive", col("later_facts") == 0)

    inputs = [log1p(name) for name in HISTORY_FEATURES]
    training_rows = build_dataset("earlier")
    with training_set(training_rows, [CUSTOMER_KEY], training_rows.count()) as examples:
        risk = fit_probability(examples, inputs, col("went_inactive"))
    return build_dataset("current").select(
        CUSTOMER_KEY, "past_facts", "idle_days", "went_inactive", risk.alias("risk")
    )


def gold_propensity(mart: Mart, tier: str = "Gold", folds: int = 5) -> DataFrame:
    """Score each customer's propensity for ``tier`` from age, account and trading features.

    Customers are hashed by key into ``folds`` folds and scored out of fold. A customer's own tier therefore never
    leaks into their score, and a high score outside the tier indicates an upgrade candidate.
    """
    account_stats = mart.accounts.groupBy("customer_id").agg(
        avg("limit_budget").alias("mean_limit"), count("*").alias("accounts")
    )
    customers = mart.customers.select(
        "customer_id",
        CUSTOMER_KEY,
        (col("tier") == tier).alias("is_gold"),
        unix_date("birthdate").alias("born"),
        pmod(F.hash(CUSTOMER_KEY), lit(folds)).alias("fold"),
    )
    joined = customers.join(account_stats, "customer_id", "left").join(
        compute_trading_features(mart), "customer_id", "left"
    )
    profiles = materialize(
        joined.fillna(0, ["mean_limit", "accounts", "facts"]), "profiles"
    )

    ranks = percentile_ranks(
        profiles, ["mean_limit", "accounts", "facts", "mean_size", "buy_share", "born"]
    )
    ranked = profiles.withColumns(
        {f"{name}_rank": rank for name, rank in ranks.items()}
    )
    inputs = [col(f"{name}_rank") for name in ranks]
    with training_set(
        ranked.dropna(subset="is_gold"), [CUSTOMER_KEY], profiles.count()
    ) as examples:
        training_splits = [
            examples.filter(col("fold") != fold) for fold in range(folds)
        ]
        fold_scores = run_concurrently(
            profiles.sparkSession,
            [
                partial(fit_probability, df, inputs, col("is_gold"))
                for df in training_splits
            ],
        )
    return ranked.select(
        CUSTOMER_KEY,
        "is_gold",
        "mean_limit",
        array(*fold_scores)[col("fold")].alias("propensity"),
    )


def _build_history_aggregates(
    as_of: date, horizon_days: int
) -> dict[str, AggregateSpec]:
    """Build aggregates for ``HISTORY_FEATURES`` before ``as_of`` and the trade count in the horizon starting on it."""
    days_ago = datediff(lit(as_of), to_date("transaction_date"))
    days_since_trade = when(days_ago > 0, days_ago)
    return {
        "idle_days": min_of(days_since_trade),
        "past_facts": count_of(days_ago > 0),
        "tenure_days": max_of(days_since_trade),
        "last_quarter": count_of(days_since_trade <= 90),
        "last_year": count_of(days_since_trade <= 365),
        "later_facts": count_of(days_ago.between(1 - horizon_days, 0)),
    }
