"""The 36 standard features shared by training, scoring and trading rules."""

from collections.abc import Callable, Collection, Sequence

import numpy as np

from barloom.functions.frames import lag
from barloom.functions.numbers import NEAR_ZERO, all_not_null, finite_or_null
from barloom.indicators.averages import sma, t3
from barloom.indicators.momentum import relative_strength
from barloom.indicators.smoothing import lag_matrix
from barloom.indicators.trend import directional_system
from barloom.operators.panel import MEASURES, Panel
from barloom.operators.rolling import PERIODS, differences, forward_fill, returns
from barloom.operators.series import Series
from barloom.operators.steps import Calculation, Recurrence, combine_calculations

RETURN_COLUMNS = tuple(f"ret_{n}" for n in PERIODS)
DIFFERENCE_COLUMNS = tuple(
    f"{x}_diff_{n}" for x in ("volume", "trades") for n in PERIODS
)
MEAN_COLUMNS = tuple(f"mean_{n}" for n in PERIODS)
BAND_COLUMNS = ("mid", "low_1", "up_1", "low_2", "up_2", "bbp_1", "bbp_2")
DIRECTIONAL_COLUMNS = ("dx", "adx", "mdi", "pdi")
FEATURE_COLUMNS = (
    *MEASURES,
    *RETURN_COLUMNS,
    *DIFFERENCE_COLUMNS,
    *MEAN_COLUMNS,
    "beta_avg",
    "rsi",
    *BAND_COLUMNS,
    *DIRECTIONAL_COLUMNS,
)
HAS_ALL_FEATURES = all_not_null(*FEATURE_COLUMNS)

BAND_PERIOD = 20
TREND_PERIOD = 60


def _rolling_recurrence(
    window_size: int, inputs: Sequence[str], outputs: Sequence[str], agg_fn: Callable
) -> Recurrence:
    """Build a recurrence that applies ``agg_fn`` to trailing windows.

    ``agg_fn`` receives one matrix per input, with the newest value first and NaN for gaps.
    """

    def advance(state: np.ndarray, *columns: np.ndarray) -> Sequence[np.ndarray]:
        return agg_fn(*map(lag_matrix, state.reshape(len(columns), -1), columns))

    return Recurrence(
        outputs,
        inputs,
        advance,
        [np.nan] * (window_size - 1) * len(inputs),
        sees_gaps=True,
    )


def mean_price(period: int) -> Calculation:
    """Compute the rolling mean price, ignoring missing values."""

    def advance(state: np.ndarray, prices: np.ndarray) -> list[np.ndarray]:
        sums, counts = map(
            lag_matrix, state.reshape(2, -1), (np.nan_to_num(prices), ~np.isnan(prices))
        )
        return [sums.sum(axis=1) / counts.sum(axis=1)]

    initial_state = [0] * 2 * (period - 1)
    return [
        Recurrence(
            [f"mean_{period}"], ["price"], advance, initial_state, sees_gaps=True
        )
    ]


def basket_beta(period: int = TREND_PERIOD) -> Calculation:
    """Compute the rolling beta of the coin's one-row returns against the basket's."""

    def compute_returns(*windows: np.ndarray) -> list[np.ndarray]:
        pairs = (window.T for window in windows)
        return [
            np.where(abs(previous) < NEAR_ZERO, 0 * current, current / previous - 1)
            for current, previous in pairs
        ]

    def compute_slope(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        x_sum, y_sum = x.sum(axis=1), y.sum(axis=1)
        scaled_cov = period * np.einsum("ij,ij->i", x, y) - x_sum * y_sum
        scaled_var = period * np.einsum("ij,ij->i", x, x) - x_sum * x_sum
        return [
            np.where(
                abs(scaled_var) < NEAR_ZERO,
                abs(0 * scaled_cov),
                scaled_cov / scaled_var,
            )
        ]

    return_columns = ["_basket_return", "_own_return"]
    return [
        _rolling_recurrence(2, ["basket", "filled"], return_columns, compute_returns),
        _rolling_recurrence(period, return_columns, ["beta_avg"], compute_slope),
    ]


def channel_direction(
    window_size: int = TREND_PERIOD, period: int = TREND_PERIOD
) -> Calculation:
    """Compute directional movement indicators from the rolling high and low of the price.

    The high and low are taken over ``window_size`` rows. ``pdi`` and ``mdi`` are the smoothed
    directional movements and are not normalised by the true range.
    """
    channel_columns = ["_channel_high", "_channel_low"]
    return [
        _rolling_recurrence(
            window_size,
            ["price"],
            channel_columns,
            lambda x: [x.max(axis=1), x.min(axis=1)],
        ),
        *directional_system(period, "_", *channel_columns, close="price"),
        {"dx": "_dx", "adx": "_adx", "mdi": "_minus_dm", "pdi": "_plus_dm"},
    ]


def smooth_bands(period: int = BAND_PERIOD) -> Calculation:
    """Compute Bollinger Bands and %B at one and two standard deviations around a T3 average."""
    band_exprs, percent_b_exprs = {}, {}
    for k in (1, 2):
        band_exprs |= {
            f"low_{k}": f"mid - {k} * _deviation",
            f"up_{k}": f"mid + {k} * _deviation",
        }
        percent_b_exprs[f"bbp_{k}"] = f"try_divide(price - low_{k}, up_{k} - low_{k})"
    return [
        *t3("filled", period, "mid"),
        _rolling_recurrence(
            period, ["filled"], ["_variance"], lambda x: [x.var(axis=1)]
        ),
        {"_deviation": f"IF(_variance < {NEAR_ZERO}, 0, sqrt(_variance))"},
        band_exprs,
        percent_b_exprs,
    ]


def recursive_features() -> dict[tuple[str, ...], Calculation]:
    """Return the features built from recurrences and row-wise steps, keyed by output columns."""
    return {
        ("rsi",): relative_strength("filled"),
        ("beta_avg",): basket_beta(),
        BAND_COLUMNS: smooth_bands(),
        DIRECTIONAL_COLUMNS: channel_direction(),
        **{(name,): mean_price(period) for period, name in zip(PERIODS, MEAN_COLUMNS)},
    }


def window_features() -> dict[tuple[str, ...], Calculation]:
    """Return the features that each use a single lagged row, keyed by output columns."""
    return {
        RETURN_COLUMNS: returns("filled"),
        DIFFERENCE_COLUMNS[: len(PERIODS)]: differences("volume"),
        DIFFERENCE_COLUMNS[len(PERIODS) :]: differences("trades"),
    }


def build_features(panel: Panel, columns: Collection[str] = FEATURE_COLUMNS) -> Series:
    """Return the requested features, ``basket`` and the ``filled`` price for every panel row.

    Recursive features take one Arrow pass. Long rolling windows are computed in the same pass,
    because Spark would re-aggregate each window for every row. Returns and differences are then
    added as window functions. Only the bars are shuffled, and the partitioning is preserved for
    downstream steps.
    """
    requested = set(columns)
    measures = [
        x for x in MEASURES if x == "price" or any(c.startswith(x) for c in requested)
    ]
    series = (
        panel.series().select("basket", *measures).add(forward_fill("price", "filled"))
    )
    steps = []
    for group in (recursive_features(), window_features()):
        steps += combine_calculations(
            *(
                calculation
                for names, calculation in group.items()
                if requested & set(names)
            )
        )
    return series.add(steps).select(
        "basket", "filled", *(f"{finite_or_null(c)} AS {c}" for c in columns)
    )


def latest_crossovers(
    panel: Panel, fast: int = 60, slow: int = 180, lookback: int = 1440
) -> Series:
    """Flag crossovers of the fast and slow SMA in each coin's latest ``lookback`` rows.

    Averages are computed only for those rows and the preceding warm-up rows.
    """
    first_row = panel.length - lookback
    recent = panel.series().trim(f"row_no > {first_row - slow}")
    averaged = recent.add(*(sma("price", n, f"sma_{n}") for n in (fast, slow)))
    signal_steps = [
        {"cross_num": f"int(sma_{fast} > sma_{slow})"},
        {"prior": lag("cross_num")},
        {
            "signal_buy": "cross_num - prior <=> 1",
            "signal_sell": "cross_num - prior <=> -1",
        },
    ]
    return averaged.trim(f"row_no >= {first_row}").add(signal_steps)
