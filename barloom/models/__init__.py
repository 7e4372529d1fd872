"""Labels, outlier flags, classifiers and model evaluation across all coins."""
