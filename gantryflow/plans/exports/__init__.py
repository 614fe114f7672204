"""Results reshaped for consumers outside Spark."""
