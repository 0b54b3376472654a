"""The store-level master table and the model inputs derived from it."""
