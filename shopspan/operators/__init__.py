"""General DataFrame operators that Spark lacks: spatial joins, skew-resistant joins, statistics."""
