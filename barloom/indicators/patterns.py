"""The 61 candlestick patterns.

A pattern's column is NULL during its warm-up, 0 where it does not match, and otherwise 100 for a
bullish or neutral match and -100 for a bearish one. ``c0`` is the current bar, ``c1`` the previous
bar, and so on.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from barloom.functions.frames import lag, rolling_aggregate
from barloom.indicators.candles import (
    Candle,
    CandleThreshold,
    all_of,
    any_of,
    at_most,
    candle_measures,
    lagged_measures,
    falling,
    rising,
    within,
)
from barloom.indicators.parameters import check_range
from barloom.operators.steps import Calculation, combine_calculations

c0, c1, c2, c3, c4 = map(Candle, range(5))

BULLISH, BEARISH = "1", "-1"

# Default fraction of the first body that a reversal must retrace, for star and other patterns.
STAR_PENETRATION, BODY_PENETRATION = 0.3, 0.5

# A false breakout counts as confirmed only within this many rows.
CONFIRMATION_ROWS = 3


class Pattern(NamedTuple):
    """A pattern's warm-up row count and the SQL expressions for its sign and match condition."""

    warm_up: int
    sign: str
    condition: str


def pattern(warm_up: int, sign: str, *conditions: str) -> Pattern:
    return Pattern(warm_up, sign, all_of(*conditions))


def single_bar_patterns() -> dict[str, Pattern]:
    """Return the single-bar patterns, such as doji, marubozu and spinning top."""
    upper, lower = c0.upper, c0.lower
    body_near_midpoint = all_of(
        at_most(c0.bot, f"{c0.middle} + {c0.near}"),
        at_most(f"{c0.middle} - {c0.near}", c0.top),
    )
    shadows_exceed_body = all_of(
        rising(c0.body, upper.length), rising(c0.body, lower.length)
    )
    return {
        "doji": pattern(10, BULLISH, c0.doji),
        "dragonfly_doji": pattern(10, BULLISH, c0.doji, upper.absent, lower.present),
        "gravestone_doji": pattern(10, BULLISH, c0.doji, lower.absent, upper.present),
        "long_legged_doji": pattern(
            10, BULLISH, c0.doji, any_of(lower.long, upper.long)
        ),
        "rickshaw_man": pattern(
            10, BULLISH, c0.doji, lower.long, upper.long, body_near_midpoint
        ),
        "takuri": pattern(10, BULLISH, c0.doji, upper.absent, lower.very_long),
        "belt_hold": pattern(
            10, c0.colour, c0.long, c0.by_colour(lower.absent, upper.absent)
        ),
        "closing_marubozu": pattern(
            10, c0.colour, c0.long, c0.by_colour(upper.absent, lower.absent)
        ),
        "marubozu": pattern(10, c0.colour, c0.long, c0.shaven),
        "long_line": pattern(10, c0.colour, c0.long, upper.short, lower.short),
        "short_line": pattern(10, c0.colour, c0.short, upper.short, lower.short),
        "high_wave": pattern(10, c0.colour, c0.short, upper.very_long, lower.very_long),
        "spinning_top": pattern(10, c0.colour, c0.short, shadows_exceed_body),
    }


def two_bar_reversal_patterns(
    penetration: float = BODY_PENETRATION,
) -> dict[str, Pattern]:
    """Return the two-bar reversal patterns, such as hammer, engulfing and harami."""
    hammer = all_of(c0.short, c0.lower.long, c0.upper.absent)
    inverted_hammer = all_of(c0.short, c0.upper.long, c0.lower.absent)
    harami = all_of(c1.long, c0.modest, c0.body_inside(c1))
    reversal_sign = f"-{c1.colour}"
    return {
        "hammer": pattern(
            11, BULLISH, hammer, at_most(c0.bot, f"{c1.low} + {c1.near}")
        ),
        "hanging_man": pattern(
            11, BEARISH, hammer, at_most(f"{c1.high} - {c1.near}", c0.bot)
        ),
        "inverted_hammer": pattern(11, BULLISH, inverted_hammer, c0.body_below(c1)),
        "shooting_star": pattern(11, BEARISH, inverted_hammer, c0.body_above(c1)),
        "engulfing": pattern(2, c0.colour, c0.opposes(c1), c1.body_inside(c0)),
        "harami": pattern(11, reversal_sign, harami),
        "harami_cross": pattern(
            11, reversal_sign, c1.long, c0.doji, c0.body_inside(c1)
        ),
        "doji_star": pattern(11, reversal_sign, c1.long, c0.doji, c0.body_beyond(c1)),
        "piercing": pattern(
            11,
            BULLISH,
            all_of(c1.black, c1.long, c0.white, c0.long),
            all_of(
                rising(c0.open, c1.low), c0.retraces(c1, 0.5), rising(c0.close, c1.open)
            ),
        ),
        "dark_cloud_cover": pattern(
            11,
            BEARISH,
            all_of(c1.white, c1.long, c0.black, rising(c1.high, c0.open)),
            all_of(c0.retraces(c1, penetration), rising(c1.open, c0.close)),
        ),
        "homing_pigeon": pattern(11, BULLISH, c1.black, c0.black, harami),
        "matching_low": pattern(
            6, BULLISH, c1.black, c0.black, within(c0.close, c1.close, c1.level)
        ),
    }


def opposing_line_patterns() -> dict[str, Pattern]:
    """Return the two-bar opposite-colour patterns, such as on-neck, counterattack and kicking."""
    long_opposites = all_of(c0.opposes(c1), c1.long, c0.long)
    rebound = all_of(c1.black, c1.long, c0.white, rising(c0.open, c1.low))
    neckline = f"{c1.close} + {c1.level}"
    body_midpoint = f"{c1.close} + {c1.body} * 0.5"
    kicking = all_of(
        long_opposites, c1.shaven, c0.shaven, c0.wholly_beyond(c1, direction=c0)
    )
    longer_body_colour = f"IF({c0.body} > {c1.body}, {c0.colour}, {c1.colour})"
    return {
        "counterattack": pattern(
            11, c0.colour, long_opposites, within(c0.close, c1.close, c1.level)
        ),
        "in_neck": pattern(
            11,
            BEARISH,
            rebound,
            at_most(c1.close, c0.close),
            at_most(c0.close, neckline),
        ),
        "on_neck": pattern(11, BEARISH, rebound, within(c0.close, c1.low, c1.level)),
        "thrusting": pattern(
            11,
            BEARISH,
            rebound,
            rising(neckline, c0.close),
            at_most(c0.close, body_midpoint),
        ),
        "separating_lines": pattern(
            11,
            c0.colour,
            all_of(c0.opposes(c1), within(c0.open, c1.open, c1.level)),
            single_bar_patterns()["belt_hold"].condition,
        ),
        "kicking": pattern(11, c0.colour, kicking),
        "kicking_by_length": pattern(11, longer_body_colour, kicking),
    }


def star_patterns(penetration: float = STAR_PENETRATION) -> dict[str, Pattern]:
    """Return the three-bar patterns in which a small middle bar marks a top or a bottom."""
    reversal = all_of(c2.long, c0.opposes(c2), c0.solid, c0.retraces(c2, penetration))
    star = all_of(reversal, c1.body_beyond(c2))
    island_gaps = all_of(
        c1.wholly_beyond(c2, direction=c2), c0.wholly_beyond(c1, direction=c0)
    )
    return {
        "morning_star": pattern(12, BULLISH, c2.black, c1.modest, star),
        "evening_star": pattern(12, BEARISH, c2.white, c1.modest, star),
        "morning_doji_star": pattern(12, BULLISH, c2.black, c1.doji, star),
        "evening_doji_star": pattern(12, BEARISH, c2.white, c1.doji, star),
        "abandoned_baby": pattern(12, c0.colour, c1.doji, reversal, island_gaps),
        "tristar": pattern(
            12,
            f"IF({c1.body_below(c2)}, {BULLISH}, {BEARISH})",
            *(at_most(candle.body, c2.doji_size) for candle in (c2, c1, c0)),
            any_of(
                all_of(c1.body_above(c2), falling(c1.top, c0.top)),
                all_of(c1.body_below(c2), rising(c1.bot, c0.bot)),
            ),
        ),
        "three_stars_in_south": pattern(
            12,
            BULLISH,
            all_of(c2.black, c2.long, c2.lower.long),
            all_of(c1.black, falling(c2.body, c1.body), c1.lower.present),
            all_of(rising(c1.low, c2.close, c1.open), at_most(c1.open, c2.high)),
            at_most(c2.low, c1.low),
            all_of(c0.black, c0.short, c0.shaven, c0.inside(c1)),
        ),
    }


def crow_and_bottom_patterns() -> dict[str, Pattern]:
    """Return the bearish crow and bullish bottom patterns formed by runs of black bars."""
    two_crows_setup = all_of(c2.white, c2.long, c1.black, c1.body_above(c2), c0.black)
    three_crows = all_of(
        *(all_of(candle.black, candle.lower.absent) for candle in (c2, c1, c0)),
        falling(c2.close, c1.close, c0.close),
    )
    return {
        "two_crows": pattern(
            12,
            BEARISH,
            two_crows_setup,
            all_of(
                rising(c1.close, c0.open, c1.open), rising(c2.open, c0.close, c2.close)
            ),
        ),
        "upside_gap_two_crows": pattern(
            12,
            BEARISH,
            two_crows_setup,
            c1.modest,
            c1.body_inside(c0),
            rising(c2.close, c0.close),
        ),
        "three_black_crows": pattern(
            13,
            BEARISH,
            all_of(c3.white, falling(c3.high, c2.close), three_crows),
            all_of(
                rising(c2.close, c1.open, c2.open), rising(c1.close, c0.open, c1.open)
            ),
        ),
        "identical_three_crows": pattern(
            12,
            BEARISH,
            three_crows,
            all_of(
                within(c1.open, c2.close, c2.level), within(c0.open, c1.close, c1.level)
            ),
        ),
        "concealing_baby_swallow": pattern(
            13,
            BULLISH,
            all_of(c0.black, c0.matches(c1, c2, c3), c3.shaven, c2.shaven),
            all_of(
                c1.body_below(c2),
                c1.upper.present,
                rising(c2.close, c1.high),
                c1.inside(c0),
            ),
        ),
        "ladder_bottom": pattern(
            14,
            BULLISH,
            all_of(c0.white, c0.opposes(c1, c2, c3, c4)),
            all_of(
                falling(c4.open, c3.open, c2.open),
                falling(c4.close, c3.close, c2.close),
            ),
            all_of(
                c1.upper.present, rising(c1.open, c0.open), rising(c1.high, c0.close)
            ),
        ),
        "stick_sandwich": pattern(
            7,
            BULLISH,
            all_of(c1.white, c1.opposes(c2, c0)),
            all_of(rising(c2.close, c1.low), within(c0.close, c2.close, c2.level)),
        ),
        "unique_three_river": pattern(
            12,
            BULLISH,
            all_of(c2.black, c2.long, c1.black, rising(c2.close, c1.close)),
            all_of(at_most(c1.open, c2.open), falling(c2.low, c1.low)),
            all_of(c0.white, c0.short, rising(c1.low, c0.open)),
        ),
    }


def advance_patterns() -> dict[str, Pattern]:
    """Return the patterns in which three bars advance, stall or confirm a reversal."""

    def opens_near_body(candle: Candle, previous: Candle) -> str:
        low = f"{previous.bot} - {previous.near}"
        high = f"{previous.top} + {previous.near}"
        return all_of(at_most(low, candle.open), at_most(candle.open, high))

    advance = all_of(
        c0.white,
        c0.matches(c1, c2),
        rising(c2.close, c1.close, c0.close),
        c1.opens_up_from(c2),
    )
    min_second_body = f"{c2.body} - {c2.far}"
    min_third_body = f"{c1.body} - {c1.far}"
    weakening = any_of(
        all_of(
            rising(c1.body, min_second_body), rising(c0.body, f"{c1.body} + {c1.near}")
        ),
        rising(c0.body, min_third_body),
        all_of(
            falling(c2.body, c1.body, c0.body), any_of(c0.upper.marked, c1.upper.marked)
        ),
        all_of(falling(c1.body, c0.body), c0.upper.long),
    )
    return {
        "three_white_soldiers": pattern(
            12,
            BULLISH,
            all_of(
                advance,
                c0.opens_up_from(c1),
                c2.upper.absent,
                c1.upper.absent,
                c0.upper.absent,
            ),
            all_of(
                rising(min_second_body, c1.body),
                rising(min_third_body, c0.body),
                c0.solid,
            ),
        ),
        "advance_block": pattern(
            12,
            BEARISH,
            advance,
            c0.opens_up_from(c1),
            c2.long,
            c2.upper.short,
            weakening,
        ),
        "stalled_pattern": pattern(
            12,
            BEARISH,
            all_of(advance, c2.long, c1.long, c1.upper.absent, c0.short),
            at_most(f"{c1.close} - {c0.body} - {c1.near}", c0.open),
        ),
        "three_inside": pattern(
            12,
            c0.colour,
            all_of(c2.long, c1.modest, c1.body_inside(c2)),
            all_of(c0.opposes(c2), c0.onward(c2.open, c0.close)),
        ),
        "three_outside": pattern(
            3,
            c1.colour,
            c1.opposes(c2),
            c2.body_inside(c1),
            c1.onward(c1.close, c0.close),
        ),
        "three_line_strike": pattern(
            8,
            c1.colour,
            all_of(
                c0.opposes(c1, c2, c3), opens_near_body(c2, c3), opens_near_body(c1, c2)
            ),
            all_of(
                c1.onward(c3.close, c2.close, c1.close, c0.open),
                c0.onward(c3.open, c0.close),
            ),
        ),
    }


def gap_and_five_bar_patterns(
    penetration: float = BODY_PENETRATION,
) -> dict[str, Pattern]:
    """Return the gap and five-bar patterns that signal a trend continuation or reversal."""
    consolidation = all_of(c4.long, c3.short, c2.short, c1.short)
    support = f"{c4.close} - {c4.body} * {penetration}D"
    return {
        "side_by_side_white": pattern(
            7,
            f"IF({c1.body_above(c2)}, {BULLISH}, {BEARISH})",
            all_of(c1.white, c0.white),
            all_of(
                within(c0.body, c1.body, c1.near), within(c0.open, c1.open, c1.level)
            ),
            any_of(
                all_of(c1.body_above(c2), c0.body_above(c2)),
                all_of(c1.body_below(c2), c0.body_below(c2)),
            ),
        ),
        "tasuki_gap": pattern(
            7,
            c1.colour,
            all_of(c0.opposes(c1), rising(f"abs({c1.body} - {c0.body})", c1.near)),
            c1.onward(
                c1.by_colour(c2.top, c2.bot), c0.close, c1.open, c0.open, c1.close
            ),
        ),
        "gap_three_methods": pattern(
            2,
            c2.colour,
            all_of(c0.opposes(c1, c2), c1.body_beyond(c2)),
            all_of(rising(c1.bot, c0.open, c1.top), rising(c2.bot, c0.close, c2.top)),
        ),
        "mat_hold": pattern(
            14,
            BULLISH,
            all_of(consolidation, c4.white, c3.black, c3.body_above(c4)),
            *(rising(support, candle.bot, c4.close) for candle in (c2, c1)),
            all_of(
                falling(c3.open, c2.top, c1.top), c0.white, rising(c1.close, c0.open)
            ),
            *(rising(candle.high, c0.close) for candle in (c3, c2, c1)),
        ),
        "rise_fall_three_methods": pattern(
            14,
            c4.colour,
            all_of(
                consolidation,
                c4.opposes(c3, c2, c1),
                c4.onward(c1.close, c2.close, c3.close),
            ),
            *(
                all_of(rising(bar.bot, c4.high), rising(c4.low, bar.top))
                for bar in (c3, c2, c1)
            ),
            all_of(c0.long, c0.matches(c4)),
            all_of(c4.onward(c1.close, c0.open), c4.onward(c4.close, c0.close)),
        ),
        "breakaway": pattern(
            14,
            c0.colour,
            all_of(c4.long, c0.opposes(c4, c3, c1), c3.body_beyond(c4)),
            all_of(
                c4.onward(c3.high, c2.high, c1.high), c4.onward(c3.low, c2.low, c1.low)
            ),
            c4.onward(c4.close, c0.close, c3.open),
        ),
    }


def false_breakout_patterns() -> dict[str, Pattern]:
    """Return the hikkake patterns, which are false breakouts from an inside bar.

    A later close beyond the opposite end of the inside bar confirms one and scores 200 or -200.
    """
    breaks_down = all_of(falling(c1.high, c0.high), falling(c1.low, c0.low))
    breaks_up = all_of(rising(c1.high, c0.high), rising(c1.low, c0.low))
    sign = f"IF({breaks_down}, {BULLISH}, {BEARISH})"
    breaks_from_extreme = any_of(
        all_of(breaks_down, at_most(c2.close, f"{c2.low} + {c2.near}")),
        all_of(breaks_up, at_most(f"{c2.high} - {c2.near}", c2.close)),
    )
    return {
        "hikkake": pattern(5, sign, c1.inside(c2), any_of(breaks_down, breaks_up)),
        "hikkake_modified": pattern(
            10, sign, c2.inside(c3), c1.inside(c2), breaks_from_extreme
        ),
    }


def all_patterns(penetration: float | None = None) -> dict[str, Pattern]:
    """Return all patterns by name. ``penetration`` overrides the default wherever it applies."""
    penetration_args = () if penetration is None else (penetration,)
    check_range("penetration", penetration or 0)
    return {
        **single_bar_patterns(),
        **two_bar_reversal_patterns(*penetration_args),
        **opposing_line_patterns(),
        **star_patterns(*penetration_args),
        **crow_and_bottom_patterns(),
        **advance_patterns(),
        **gap_and_five_bar_patterns(*penetration_args),
        **false_breakout_patterns(),
    }


def _with_confirmation(name: str) -> Calculation:
    """Score the first close that confirms the latest setup, unless this row is a setup itself."""
    trigger_col = f"_{name}_trigger"
    cases = [f"WHEN {name} != 0 THEN {name}"]
    for offset in range(1, CONFIRMATION_ROWS + 1):
        setup, trigger = lag(name, offset), lag(trigger_col, offset)
        confirmations = [
            f"{setup} * ({lag('close', i)} - {trigger}) > 0" for i in range(offset)
        ]
        is_first = all_of(
            confirmations[0], *(f"NOT ({earlier})" for earlier in confirmations[1:])
        )
        cases.append(f"WHEN {setup} != 0 THEN IF({is_first}, 2 * {setup}, 0)")
    return [
        {trigger_col: f"IF({name} > 0, {c1.high}, {c1.low})"},
        {name: f"CASE {' '.join(cases)} ELSE {name} END"},
    ]


def candle_patterns(
    names: Iterable[str] | None = None,
    penetration: float | None = None,
    yardsticks: Mapping[str, CandleThreshold] | None = None,
    prefix: str = "",
) -> Calculation:
    """Compute one column per pattern in ``names``, defaulting to all patterns."""
    patterns = all_patterns(penetration)
    selected = {prefix + name: patterns[name] for name in names or patterns}
    scores = {
        name: f"100 * {sign} * int({match})"
        for name, (_, sign, match) in selected.items()
    }
    to_confirm = [
        prefix + name for name in false_breakout_patterns() if prefix + name in selected
    ]
    bar_count = rolling_aggregate(
        "count(close)", 1 + max(p.warm_up for p in patterns.values())
    )
    return [
        *combine_calculations(
            candle_measures(yardsticks, prefix="_"), [{"_bars": bar_count}]
        ),
        lagged_measures(scores.values()),
        scores,
        *combine_calculations(*map(_with_confirmation, to_confirm)),
        {
            name: f"IF(_bars > {p.warm_up}, {name}, NULL)"
            for name, p in selected.items()
        },
    ]
