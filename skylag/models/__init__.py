"""Delay models: boosted trees for prediction and additive models for explanation."""
