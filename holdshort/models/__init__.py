"""Delay models: feature encoding, training, tuning, scoring and training run tracking."""
