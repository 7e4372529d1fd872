"""Jobs that read sources, compose operators and store their results."""
