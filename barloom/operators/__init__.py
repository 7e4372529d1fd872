"""DataFrame operators: series blocks, bars, panels, rolling features and pair analysis."""
