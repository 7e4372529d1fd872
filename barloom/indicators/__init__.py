"""Technical indicators and candlestick patterns, as calculations for ``Series.add``."""
