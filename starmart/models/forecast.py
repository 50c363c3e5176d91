"""Forecast monthly trade counts per symbol, one year ahead.

Most symbols trade too rarely to estimate their own seasonality or trend, so all share one pooled Poisson regression.
The baseline is the symbol's recent level times the market's seasonal index. The model learns from earlier years how
to correct it for growth and the symbol's long-term level. All years are used, with older ones down-weighted.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    year,
    zeroifnull,
)

from starmart.models.fitting import features, linear_combination, training_set
from starmart.sources.scratch import materialize

HORIZON_MONTHS = 12
# Pseudocount added to summed counts, so the logarithm stays finite for a year with no trades.
PRIOR_TRADES = 0.5


def volume_forecast(
    trades: DataFrame,
    cutoff: date = date(2024, 5, 1),
    yearly_decay: float = 0.6,
    freak_factor: float | None = 2.0,
) -> DataFrame:
    """Return twelve months of actual, prior-year and forecast counts per symbol traded before the ``cutoff`` month.

    Each year has ``yearly_decay`` times the weight of the following year. Outlier months, such as a burst of resent
    trades, are capped for training at ``freak_factor`` times the symbol's 90th percentile, plus 3. Pass ``None`` to
    disable the cap.
    """
    start = cutoff.replace(day=1)
    # Months are offsets from the cutoff. The calendar spans 120,000 months, which bounds the size of a symbol's map.
    month_offset = (
        (year("transaction_date") - start.year) * 12
        + F.month("transaction_date")
        - start.month
    ).alias("month")
    monthly_counts = (
        trades.filter(col("symbol").isNotNull()).groupBy("symbol", month_offset).count()
    )
    histories = monthly_counts.groupBy("symbol").agg(
        map_from_entries(sort_array(collect_list(struct("month", "count")))).alias(
            "counts"
        ),
        F.min("month").alias("first_month"),
    )
    symbols = materialize(
        histories.filter("first_month < 0").withColumn(
            "usual", _cap_outliers(freak_factor)
        ),
        "months",
    )
    seasonal_indices = _compute_seasonal_indices(symbols, yearly_decay)

    # A symbol's partial first year would teach the model spurious growth, so training uses only forecast origins
    # on anniversaries of the cutoff that fall one to two years after a trade.
    anniversaries = transform(
        map_keys("usual"), lambda offset: (ceil(offset / 12) * 12 + 12).cast("int")
    )
    origins = symbols.withColumn(
        "origin", explode(array_distinct(anniversaries))
    ).filter("origin < 0")
    rate = exp(
        col("baseline")
        + _fit_correction(
            _expand_forecast_horizon(origins, seasonal_indices, yearly_decay),
            yearly_decay,
        )
    )
    return _expand_forecast_horizon(
        symbols.withColumn("origin", lit(0)), seasonal_indices, yearly_decay
    ).select(
        "symbol",
        add_months(lit(start), "month").alias("month_start"),
        _count_for_month("counts", col("month")).alias("actual_count"),
        _count_for_month("counts", col("month") - 12).alias("last_year_count"),
        _poisson_median(rate).alias("forecast_count"),
    )


def _cap_outliers(freak_factor: float | None) -> Column:
    """Return a symbol's pre-cutoff counts, optionally capped at ``freak_factor`` times its 90th percentile, plus 3."""
    past_counts = map_filter("counts", lambda month, _: month < 0)
    if freak_factor is None:
        return past_counts
    p90 = get(
        sort_array(map_values(past_counts)),
        floor(0.9 * (size(past_counts) - 1)).cast("int"),
    )
    return transform_values(
        past_counts, lambda _, count: least(count, freak_factor * p90 + 3)
    )


def _compute_seasonal_indices(symbols: DataFrame, yearly_decay: float) -> list[float]:
    """Return market volume relative to the monthly average for each calendar month, starting with the cutoff month."""
    past_counts = symbols.select(explode("usual").alias("month", "count"))
    market_counts = dict(past_counts.groupBy("month").sum("count").collect())
    full_years = range(-min(market_counts, default=0) // 12)
    totals = [
        1
        + sum(
            yearly_decay**lag * market_counts.get(month - 12 * (lag + 1), 0)
            for lag in full_years
        )
        for month in range(12)
    ]
    return [12 * total / sum(totals) for total in totals]


def _expand_forecast_horizon(
    origins: DataFrame, seasonal_indices: list[float], yearly_decay: float
) -> DataFrame:
    """Expand each symbol's ``origin`` into one row per forecast month, with its levels as of that origin."""
    origin, month = col("origin"), col("month")
    observed_months = greatest(origin - col("first_month"), lit(1))

    def compute_log_level(lookback_months: Column, decay: float) -> Column:
        def add_weighted_count(acc: Column, entry: Column) -> Column:
            return acc + entry["value"] * F.pow(decay, origin - 1 - entry["key"])

        window_counts = map_entries(
            map_filter(
                "usual",
                lambda offset, _: offset.between(origin - lookback_months, origin - 1),
            )
        )
        total_weight = (
            lookback_months
            if decay == 1
            else (1 - F.pow(decay, lookback_months)) / (1 - decay)
        )
        return log(
            aggregate(window_counts, lit(PRIOR_TRADES), add_weighted_count)
            / total_weight
        )

    recent_level = compute_log_level(least(observed_months, lit(HORIZON_MONTHS)), 1.0)
    long_term_level = compute_log_level(observed_months, yearly_decay ** (1 / 12))
    with_levels = origins.withColumns(
        {"level": recent_level, "longer_view": long_term_level - recent_level}
    )
    return with_levels.withColumn(
        "month", explode(sequence(origin, origin + HORIZON_MONTHS - 1))
    ).withColumns(
        {
            "baseline": col("level") + log(lit(seasonal_indices)[month - origin]),
            "outcome": _count_for_month("usual", month),
        }
    )


def _fit_correction(history: DataFrame, yearly_decay: float) -> Column:
    """Fit an additive correction to the log baseline; return zero if there is too little history to train on."""
    inputs = [col("longer_view")]
    row_count, total_trades = history.agg(F.count("*"), F.sum("outcome")).first()
    if not total_trades:
        return lit(0.0)
    weight = F.pow(yearly_decay, -col("origin") / 12 - 1).alias("weight")
    training_rows = history.select(
        "symbol", "month", "baseline", "outcome", weight, features(inputs)
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="outcome",
        offsetCol="baseline",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-3,
    )
    with training_set(training_rows, ["symbol", "month"], row_count) as examples:
        model = regression.fit(examples)
    return linear_combination(model.coefficients.toArray(), inputs, model.intercept)


def _count_for_month(counts_column: str, month: Column) -> Column:
    return zeroifnull(try_element_at(counts_column, month))


def _poisson_median(rate: Column) -> Column:
    """Approximate the Poisson median, which minimises the expected absolute error."""
    return greatest(rint(rate + 1 / 3 - 0.02 / rate - 0.5), lit(0.0))
