"""Economic data: trade-area sales and traffic, living population and yearly macro indicators."""
