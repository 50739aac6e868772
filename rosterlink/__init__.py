"""Record cleaning, linkage and reconciliation on Spark."""
