import duckdb
import numpy as np
import pandas as pd

from barloom.operators.features import FEATURE_COLUMNS
from tests.plain.features import pct_change

ENTRY_EXIT_SQL = "SELECT ({}) IS TRUE, ({}) IS TRUE FROM features"


def signal_series(tables):
    """Yield the signals for each valid strategy and coin, evaluating the rules in DuckDB."""
    with duckdb.connect() as conn:
        conn.register("features", tables.features[list(FEATURE_COLUMNS)])
        conn.execute("CREATE MACRO quotient(a, b) AS a / nullif(b, 0)")
        for name, entry_rule, exit_rule in tables.sql("FROM strategies").itertuples(
            index=False
        ):
            exit_rule = (exit_rule or "").strip() or f"({entry_rule}) IS NOT TRUE"
            rules = pd.Series([entry_rule or "", exit_rule]).str.replace(
                r"(\w+) / (\w+)", r"quotient(\1, \2)", regex=True
            )
            try:
                flags_df = conn.sql(ENTRY_EXIT_SQL.format(*rules)).df()
            except duckdb.Error:
                continue
            df = tables.features.assign(
                enters=flags_df.iloc[:, 0], leaves=flags_df.iloc[:, 1]
            )
            for _, coin_df in df.groupby("symbol"):
                signal = pd.Series(_latch(coin_df.enters, coin_df.leaves))
                coin_df = coin_df[["symbol", "ts", "filled"]].reset_index(drop=True)
                yield coin_df.assign(
                    strategy_id=name, signal=signal, positions=signal.diff()
                )


def _latch(entries, exits):
    in_position = 0
    for is_entry, is_exit in zip(entries, exits):
        in_position = 0 if is_exit else 1 if is_entry else in_position
        yield in_position


def account(signal, price, capital, units=None):
    """Backtest a signal row by row, trading all capital or a fixed number of units."""
    base_return = pct_change(price)
    cash = capital
    stock = 0.0
    in_position = False
    history = []
    for bar_signal, bar_price, bar_return in zip(signal, price, base_return.fillna(0)):
        if in_position:
            stock = units * bar_price if units else stock * (1 + bar_return)
        if in_position and not bar_signal:
            cash = cash + stock
            stock = 0.0
            in_position = False
        elif bar_signal and not in_position and not (units and np.isnan(bar_price)):
            stock = units * bar_price if units else cash
            in_position = True
            cash -= stock
        history.append((cash, stock))
    cash, stock = (pd.Series(balances, dtype=float) for balances in zip(*history))
    return {
        "signal": signal,
        "positions": signal.diff(),
        "price": price,
        "base_return": base_return,
        "cash": cash,
        "stock": stock,
        "total": cash + stock,
        "returns": pct_change(cash + stock),
    }


def equity_curve(signals_df):
    portfolio = account(signals_df.signal, signals_df.filled, 100)
    total = portfolio["total"]
    drawdown = total / total.rolling(60, min_periods=1).max().replace(0, np.nan) - 1
    return signals_df[["strategy_id", "symbol", "ts"]].assign(
        total=total,
        returns=portfolio["returns"],
        compound_return=total / 100 - 1,
        hold_return=(1 + portfolio["base_return"].fillna(0)).cumprod() - 1,
        drawdown=drawdown,
        max_drawdown=drawdown.rolling(60, min_periods=1).min(),
    )


def sharpe_ratio(returns):
    return (
        np.sqrt(len(returns)) * returns.mean() / returns.std()
        if returns.std() > 0
        else np.nan
    )
