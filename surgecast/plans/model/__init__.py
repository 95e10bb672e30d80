"""Dataset splitting, model training, scoring and backtesting."""
