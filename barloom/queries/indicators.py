"""Technical indicators on every coin's complete bars, using standard parameters."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import string_literal
from barloom.functions.times import timestamp_literal
from barloom.indicators import (
    averages,
    cycles,
    extremes,
    momentum,
    oscillators,
    statistics,
    transforms,
    trend,
    volatility,
    volume,
)
from barloom.indicators.requests import validate_requests, compute_requested_indicators
from barloom.operators.bars import TEXT_FIELDS, merge_raw_bars, build_trade_series
from barloom.operators.columns import stack
from barloom.operators.ranges import bars_for_range, calculate_range
from barloom.operators.series import add_row_wise
from barloom.operators.steps import combine_calculations
from barloom.plans.refresh import refresh_indicator_table, write_indicator_table
from barloom.queries.inputs import read_bars
from barloom.session import new_run_dir
from barloom.sources.storage import publish
from barloom.sources.tables import read_table

logger = logging.getLogger(__name__)

REFRESH_DAY = date(2022, 6, 1)


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, weighted and triangular averages of the close, plus midpoint and midprice."""
    bars = read_bars(spark, data_dir, "high", "low", "close").add(
        averages.sma(),
        averages.wma(),
        averages.trima(),
        extremes.midpoint(),
        extremes.midprice(),
    )
    return bars.table("sma", "wma", "trima", "midpoint", "midprice")


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMA with both seeding methods, plus DEMA, TEMA, T3 and TRIX."""
    bars = read_bars(spark, data_dir, "close").add(
        averages.ema(),
        averages.dema(),
        averages.tema(),
        momentum.trix(),
        averages.ema(name="ema_alt", seed="first"),
        averages.t3(),
    )
    return bars.table("ema", "dema", "tema", "trix", "ema_alt", "t3")


def adaptive_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KAMA and a variable-period moving average based on each bar's trade count."""
    bars = read_bars(spark, data_dir, "close", "trades")
    mavp = averages.variable_period_average(periods="trades")
    return bars.add(averages.kama(), mavp).table("kama", "mavp")


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling variance, Bollinger Bands and average true range."""
    bars = read_bars(spark, data_dir, "high", "low", "close").add(
        statistics.variance(),
        volatility.bollinger_bands(),
        volatility.average_true_range(),
    )
    band_columns = ("middle_band", "variance", "stddev", "upper_band", "lower_band")
    return bars.table(*band_columns, "trange", "atr", "natr")


def parabolic_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Parabolic SAR, both unsigned and signed by position (long or short)."""
    bars = read_bars(spark, data_dir, "high", "low")
    return bars.add(trend.parabolic_sar()).table("sar", "signed_sar")


def extended_parabolic_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended Parabolic SAR for three start values.

    Uses separate long and short acceleration factors and an offset on reversal.
    """
    accelerations = trend.Acceleration(0.02, 0.03, 0.25), trend.Acceleration(
        0.01, 0.015, 0.15
    )
    start_values = {"found_": 0, "long_": 500, "short_": -500}
    calculations = (
        trend.parabolic_sar(*accelerations, start_values[prefix], 0.002, prefix)
        for prefix in start_values
    )
    bars = read_bars(spark, data_dir, "high", "low").add(*calculations)
    variants = (
        {"start_value": start_values[p], "signed_sar": f"{p}signed_sar"}
        for p in start_values
    )
    return stack(bars.frame, ["symbol", "ts"], variants)


def directional_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional movement (DM), directional indicators (DI), DX, ADX and ADXR."""
    bars = read_bars(spark, data_dir, "high", "low", "close").add(
        trend.directional_rating()
    )
    return bars.table("plus_dm", "minus_dm", "plus_di", "minus_di", "dx", "adx", "adxr")


def rolling_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to the last 14 closes and forecast the next one."""
    bars = read_bars(spark, data_dir, "close").add(statistics.linear_regression())
    return bars.table("slope", "intercept", "fitted", "forecast", "angle")


def dominant_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle period and its in-phase and quadrature components."""
    bars = read_bars(spark, data_dir, "close").add(cycles.dominant_cycle())
    return bars.table("cycle_period", "in_phase", "quadrature")


def cycle_adaptive_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MESA adaptive moving average (MAMA) and its following average (FAMA)."""
    return read_bars(spark, data_dir, "close").add(cycles.mama()).table("mama", "fama")


def cycle_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trendline by smoothing the dominant cycle out of the close."""
    return (
        read_bars(spark, data_dir, "close")
        .add(cycles.cycle_trendline())
        .table("trendline")
    )


def cycle_phase_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant cycle phase, sine, lead sine and trend-versus-cycle mode."""
    bars = read_bars(spark, data_dir, "close").add(cycles.cycle_phase())
    return bars.table("phase", "sine", "lead_sine", "trend_mode")


def macd_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard, fixed and extended MACD, plus absolute and percentage price oscillators."""
    bars = read_bars(spark, data_dir, "close").add(
        momentum.macd(),
        momentum.macd_fixed(),
        momentum.macd_extended(),
        momentum.price_oscillators(),
    )
    macd_columns = (
        name + suffix
        for name in ("macd", "fix", "ext")
        for suffix in ("", "_signal", "_hist")
    )
    return bars.table(*macd_columns, "apo", "ppo")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bar momentum as a difference, a percentage and a ratio."""
    bars = read_bars(spark, data_dir, "close").add(momentum.rate_of_change())
    return bars.table("mom", "roc", "rocp", "rocr", "rocr100")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, the Chande momentum oscillator and stochastic RSI."""
    bars = read_bars(spark, data_dir, "close").add(oscillators.stochastic_rsi())
    return bars.table("rsi", "cmo", "stoch_rsi_k", "stoch_rsi_d")


def stochastic_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow stochastic oscillators and Williams %R."""
    bars = read_bars(spark, data_dir, "high", "low", "close").add(
        oscillators.slow_stochastic(), oscillators.williams_r()
    )
    return bars.table("fast_k", "fast_d", "slow_k", "slow_d", "willr")


def pressure_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commodity channel index, ultimate oscillator and balance of power."""
    bars = read_bars(spark, data_dir, "open", "high", "low", "close").add(
        oscillators.channel_index(),
        oscillators.ultimate_oscillator(),
        oscillators.balance_of_power(),
    )
    return bars.table("cci", "ultosc", "bop")


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, max and min of the last 30 closes, and the row indexes of the extremes."""
    bars = read_bars(spark, data_dir, "close").add(
        extremes.total(), extremes.lowest_and_highest(), extremes.extreme_indexes()
    )
    return bars.table("sum", "max", "min", "max_index", "min_index")


def aroon_trend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Aroon indicators, which measure the recency of the rolling high and low."""
    bars = read_bars(spark, data_dir, "high", "low").add(extremes.aroon())
    return bars.table("aroon_up", "aroon_down", "aroon_osc")


def volume_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the A/D line and oscillator, on-balance volume and money flow index."""
    bars = read_bars(spark, data_dir, "high", "low", "close", "volume").add(
        volume.accumulation_oscillator(),
        volume.on_balance_volume(),
        volume.money_flow_index(),
    )
    return bars.table("ad", "adosc", "obv", "mfi")


def price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and element-wise math transforms; ``x`` is the signed body-to-range ratio."""
    elementwise = transforms.elementwise
    x_functions = (
        "acos",
        "asin",
        "atan",
        "cos",
        "sin",
        "tan",
        "cosh",
        "sinh",
        "tanh",
        "exp",
    )
    close_functions = ("ceil", "floor", "ln", "log10", "sqrt")
    steps = [
        *transforms.summary_prices(),
        *combine_calculations(
            elementwise("add", "high", "low", "high_plus_low"),
            elementwise("sub", "high", "low", "high_minus_low"),
            elementwise("mult", "close", "volume", "close_times_volume"),
            elementwise("div", "(close - open)", "(high - low)", "x"),
        ),
        *combine_calculations(
            *(elementwise(f, "x") for f in x_functions),
            *(elementwise(f, "close") for f in close_functions),
        ),
    ]
    bars = merge_raw_bars(read_table(spark, data_dir, "raw_bars")).where("complete")
    return add_row_wise(bars.select("symbol", "ts", *TEXT_FIELDS), steps).drop(
        *TEXT_FIELDS
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA, EMA, RSI and OBV per trade, for series of any length."""
    trades = build_trade_series(read_table(spark, data_dir, "trade_ticks")).select(
        "price", "quantity"
    )
    enriched_trades = trades.add(
        averages.sma("price"),
        averages.ema("price"),
        momentum.relative_strength("price"),
        volume.on_balance_volume("price", "quantity"),
    )
    return enriched_trades.frame.select(
        "trade_id", "symbol", "sma", "ema", "rsi", "obv"
    )


def indicators_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested indicators on every bar; save invalid requests with the reason."""
    requests = read_table(spark, data_dir, "indicator_requests")
    invalid_requests = validate_requests(requests).where("reason IS NOT NULL")
    report_dir = new_run_dir(spark, "invalid-requests")
    if num_invalid := publish(
        invalid_requests.select(*requests.columns, "reason"), report_dir
    ).count():
        logger.warning(
            "%d indicator requests are invalid; see %s", num_invalid, report_dir
        )
    return compute_requested_indicators(
        read_bars(spark, data_dir, *TEXT_FIELDS), requests
    )


def bands_by_average_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, 2 standard deviations) for all nine moving average types."""
    ma_columns = {
        ma_type.name: f"around_{ma_type.name}" for ma_type in averages.MovingAverageType
    }
    middle_bands = (
        averages.moving_average("close", 20, ma_columns[t.name], t)
        for t in averages.MovingAverageType
    )
    width = statistics.stddev(period=20, name="width", deviations=2)
    bars = read_bars(spark, data_dir, "close").add(*middle_bands, width)
    variants = (
        {"kind": string_literal(ma_name), "middle": column}
        for ma_name, column in ma_columns.items()
    )
    unpivoted_df = stack(bars.frame, ["symbol", "ts", "width"], variants)
    return unpivoted_df.selectExpr(
        "*", "middle + width AS upper", "middle - width AS lower"
    ).drop("width")


def oscillators_by_average_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD, price oscillators, stochastics and MAVP for each moving average type."""
    output_columns = (
        "apo ppo macd macd_signal macd_hist fast_d slow_d stoch_rsi_d mavp".split()
    )
    calculations, variants = [], []
    for ma_type in averages.MovingAverageType:
        prefix = f"{ma_type.name.lower()}_"
        calculations += [
            momentum.price_oscillators(kind=ma_type, prefix=prefix),
            momentum.macd_extended(name=f"{prefix}macd", kinds=(ma_type,) * 3),
            oscillators.slow_stochastic(k_kind=ma_type, d_kind=ma_type, prefix=prefix),
            oscillators.stochastic_rsi(d_kind=ma_type, prefix=prefix),
            averages.variable_period_average(
                periods="trades", name=f"{prefix}mavp", kind=ma_type
            ),
        ]
        variants.append(
            {"ma_type": ma_type.value}
            | {name: prefix + name for name in output_columns}
        )
    bars = read_bars(spark, data_dir, "high", "low", "close", "trades").add(
        *calculations
    )
    return stack(bars.frame, ["symbol", "ts"], variants)


def indicators_for_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window indicators from June 2022 on, shuffling only those bars and their warm-up."""
    calculations = (averages.sma(period=180), averages.wma(), oscillators.williams_r())
    bars = bars_for_range(
        read_table(spark, data_dir, "raw_bars"), REFRESH_DAY, *calculations
    )
    prices = bars.select("symbol", "ts", "high", "low", "close")
    return calculate_range(prices, REFRESH_DAY, None, *calculations).drop(
        "high", "low", "close"
    )


def indicator_range_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write indicators for bars loaded before June 2022, then apply later loads incrementally."""
    raw = read_table(spark, data_dir, "raw_bars")
    path = new_run_dir(spark, "indicators")
    write_indicator_table(
        raw.where(f"loaded_at < {timestamp_literal(REFRESH_DAY)}"), path
    )
    return refresh_indicator_table(raw, path, loaded_since=REFRESH_DAY).drop("close")
