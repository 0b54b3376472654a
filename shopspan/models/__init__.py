"""Statistical models: boosted trees, lifetime distributions and model explanations."""
