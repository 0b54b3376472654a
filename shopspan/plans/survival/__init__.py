"""Survival analysis: observed lifetimes, the location model, backtests and predictions."""
