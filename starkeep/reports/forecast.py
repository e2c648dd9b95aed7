"""Order-line volume forecasts for the future dates in the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from starkeep.locations import join_sales_partial_sums, read_sales_tables
from starkeep.operators.joins import lookup_join
from starkeep.runtime.frames import aggregate, feature_vector
from starkeep.runtime.scratch import checkpoint_with_metrics

HOLDOUT_DAYS = 56

_YEARLY_HARMONICS = 3
# Log-scale standard deviations of the daily noise and of the prior for each kind of term.
_NOISE = 0.3
_LEVEL = 100.0
_GROWTH = 0.3
_WEEKDAY = 2.0
_SEASON = 0.15


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast hyperparameters. The fit uses every training day, regardless of history length.

    - `curve_half_life`, `share_half_life`: the age in days at which an observation's weight halves.
    - `growth_days`: the trend is extrapolated this far and then held flat, so long forecasts stay bounded.
    - `freak_day_factor`: outlier cap for share estimation, as a multiple of a day's expected volume.
    - `break_evidence`, `min_days_after_break`: the squared t-statistic a changepoint must exceed,
      and the minimum number of days in the segment after it.
    - `breaks`: the maximum number of successive changepoints to detect.
    """

    curve_half_life: float = 730
    share_half_life: float = 45
    growth_days: int = 365
    freak_day_factor: float = 4
    break_evidence: float = 16
    min_days_after_break: int = 3
    breaks: int = 2


def forecast_volume(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    settings: ForecastSettings | None = None,
) -> DataFrame:
    """Forecast each `series` for the dates in `calendar_df` after the training period, with actuals where known.

    `daily_df` has the `lines` per `series` and `calendar_date`. Its last `holdout_days` are excluded from training.

    All series share one curve of trend and weekly and yearly seasonality, fitted to their daily total. Each is
    forecast from its recent share of that curve, or its share since a changepoint such as a rename, launch or end.
    """
    settings = settings or ForecastSettings()
    daily_df, metrics = checkpoint_with_metrics(
        daily_df, first="min(calendar_date)", last="max(calendar_date)"
    )
    last_observed_date = metrics["last"] or date.max
    cutoff = last_observed_date - timedelta(holdout_days)
    training_df = daily_df.filter(f"calendar_date <= DATE '{cutoff}'")
    dates_in_range_df = calendar_df.filter(
        f"calendar_date >= DATE '{metrics['first'] or date.max}'"
    )
    calendar_df = dates_in_range_df.selectExpr(
        "calendar_date", f"datediff(calendar_date, DATE '{cutoff}') AS ahead"
    ).distinct()
    curve_df, offset_bounds = checkpoint_with_metrics(
        _fit_shared_curve(training_df, calendar_df, settings),
        back="least(min(ahead), 0)",
        ahead="greatest(max(ahead), 1)",
    )

    def densify_series(
        series_df: DataFrame, start_offset: int, end_offset: int
    ) -> DataFrame:
        # One row per series and day, so the size scales with the calendar rather than the fact count.
        expanded_df = lookup_join(
            series_df.selectExpr(
                "*", f"explode(sequence({start_offset}, {end_offset})) AS ahead"
            ),
            curve_df,
            ["ahead"],
        )
        return expanded_df.join(daily_df, ["series", "calendar_date"], "left").fillna(
            0, ["lines"]
        )

    shares_df = _estimate_series_shares(
        densify_series(
            training_df.select("series").distinct(), offset_bounds["back"], 0
        ),
        settings,
    )
    return densify_series(shares_df, 1, offset_bounds["ahead"]).selectExpr(
        "series",
        "calendar_date",
        f"IF(calendar_date <= DATE '{last_observed_date}', lines, NULL) AS actual_lines",
        "round(share * curve, 6) AS predicted_lines",
    )


def daily_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast daily order lines per customer category for the eight-week holdout period and beyond."""
    tables = read_sales_tables(spark, location)
    sales_df = join_sales_partial_sums(
        tables, dim_date=["calendar_date"], dim_customer=["customer_category_name"]
    )
    daily_df = aggregate(
        sales_df,
        ["customer_category_name", "calendar_date"],
        "sum(fact_count) AS lines",
    )
    # Wrap the category in a struct to make the join key null-safe.
    series_df = daily_df.selectExpr(
        "struct(customer_category_name) AS series", "calendar_date", "lines"
    )
    return forecast_volume(series_df, tables["dim_date"]).selectExpr(
        "series.*", "* EXCEPT (series)"
    )


def _fit_shared_curve(
    training_df: DataFrame, calendar_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Add the relative volume, `curve`, from a ridge regression whose priors limit overfitting on short histories.

    `credit` is the fraction of a day's lines used to estimate shares, so a single outlier cannot dominate them.
    """
    feature_exprs = [
        f"{_LEVEL}D",
        f"{_GROWTH}D * least(ahead, {settings.growth_days}) / 365",
    ]
    feature_exprs += [
        f"{_WEEKDAY}D * int(weekday(calendar_date) = {day})" for day in range(7)
    ]
    for harmonic in range(1, _YEARLY_HARMONICS + 1):
        feature_exprs += [
            f"{_SEASON / harmonic}D * {trig_fn}(2 * pi() * {harmonic} * ahead / 365.25)"
            for trig_fn in ("sin", "cos")
        ]
    totals_df = aggregate(training_df, ["calendar_date"], "sum(lines) AS total")
    features_df = (
        calendar_df.join(totals_df, "calendar_date", "left")
        .fillna(0)
        .withColumn("features", feature_vector(feature_exprs))
    )

    # Zero-volume days are uninformative on the log scale; downweight them so long inactive periods do not bias the fit.
    weight_expr = f"pow(2, ahead / {settings.curve_half_life}) * (total + 0.02D) / (total + 1) / {_NOISE**2}D AS weight"
    observed_df = features_df.filter("ahead <= 0").selectExpr(
        "features", "log1p(total) AS label", weight_expr
    )
    unit_vectors = feature_vector(
        [f"double(id = {i})" for i in range(len(feature_exprs))]
    ).alias("features")
    priors_df = (
        calendar_df.sparkSession.range(len(feature_exprs), numPartitions=1)
        .select(unit_vectors)
        .selectExpr("features", "0D", "1D")
    )
    model = LinearRegression(
        solver="normal", fitIntercept=False, weightCol="weight"
    ).fit(observed_df.union(priors_df))
    return model.transform(features_df).selectExpr(
        *calendar_df.columns,
        "exp(prediction) AS curve",
        f"least(1, try_divide({settings.freak_day_factor} * exp(prediction), total)) AS credit",
    )


def _estimate_series_shares(
    history_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    weight_expr = f"pow(2, ahead / {settings.share_half_life}) AS weight"
    daily_df = history_df.selectExpr(
        "series", "ahead", "curve", "credit * lines AS lines", weight_expr
    )
    for _ in range(settings.breaks):
        daily_df = _filter_after_changepoint(daily_df, settings)
    return aggregate(
        daily_df,
        ["series"],
        "coalesce(try_divide(sum(weight * lines), sum(weight * curve)), 0) AS share",
    )


def _filter_after_changepoint(
    daily_df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Keep each series' rows from the strongest changepoint in its daily share onward, or all if none is significant."""
    series_window = "OVER (PARTITION BY series)"
    reverse_window = "OVER (PARTITION BY series ORDER BY ahead DESC)"
    # Cap at twice the mean share so a single large order is not mistaken for a changepoint.
    mean_share_expr = f"try_divide(sum(weight * lines) {series_window}, sum(weight * curve) {series_window})"
    levels_df = daily_df.selectExpr(
        "*",
        f"least(lines / curve, 2 * {mean_share_expr}) AS level",
        f"sum(weight) {series_window} AS mass",
    )
    centred_df = levels_df.selectExpr(
        "*", f"level - try_divide(sum(weight * level) {series_window}, mass) AS excess"
    )
    split_stats_df = centred_df.selectExpr(
        "*",
        f"count(*) {reverse_window} AS later_days",
        f"sum(weight) {reverse_window} AS later_mass",
        f"sum(weight * excess) {reverse_window} AS later_excess",
        f"sum(weight * excess * excess) {series_window} AS variation",
    )
    gain_expr = "try_divide(later_excess * later_excess * mass, later_mass * (mass - later_mass))"
    is_valid_split = (
        f"later_days >= {settings.min_days_after_break} AND mass - later_mass > 1e-6"
    )
    scored_df = split_stats_df.selectExpr(
        "*", f"IF({is_valid_split}, {gain_expr}, 0) AS gain"
    )
    best_split_df = scored_df.selectExpr(
        "*", f"max(struct(gain, ahead)) {series_window} AS best"
    )
    is_changepoint = (
        f"best.gain * mass > {settings.break_evidence} * (variation - best.gain)"
    )
    return best_split_df.filter(f"ahead >= best.ahead OR NOT {is_changepoint}").select(
        daily_df.columns
    )
