"""A payments warehouse on Spark: staging, a hash-keyed detail layer, a daily mart and reports."""
