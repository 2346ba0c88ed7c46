"""Tip regression: features, split, training, evaluation, prediction and export."""
