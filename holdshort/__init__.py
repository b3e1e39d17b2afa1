"""A flight-delay lakehouse on Spark: bronze, silver and gold tables, and delay models."""
