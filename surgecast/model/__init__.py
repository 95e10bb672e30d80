"""The price-spike classifier: splits, training, scoring and evaluation."""
