"""DataFrame operators of the warehouse: keys, star schema, indicators,
quality checks, rankings, history, change feed, graph and models."""
