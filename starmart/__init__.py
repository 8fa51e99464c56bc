"""starmart: a Spark-native retail warehouse.

Raw customer, product, order and payment records are cleaned into typed
history tables, versioned into type-2 dimensions, bound into point-in-time
facts and summarised into reports, quality checks and pricing rules.  Every
operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
