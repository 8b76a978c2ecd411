"""Graph algorithms for account connectivity and fund flows in the payment network.

Each algorithm iterates joins and aggregations until it reaches an exact result. Every iteration
is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""
