"""Training and evaluation of boosted-tree models that predict whether and when stores close."""
