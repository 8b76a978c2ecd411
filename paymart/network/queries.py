"""Entry points that run each network analysis on a snapshot or a live warehouse."""

from pyspark.sql import DataFrame, SparkSession

from paymart.network import clusters, influence, rings, tracing
from paymart.network.links import build_payment_links
from paymart.sources.snapshot import read_events


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts connected directly or indirectly by completed payments."""
    return clusters.account_clusters(build_payment_links(read_events(spark, folder)))


def payment_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected groups of accounts and flag those with no outgoing payments."""
    return rings.payment_rings(build_payment_links(read_events(spark, folder)))


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's share of the payment flow using weighted PageRank."""
    return influence.compute_account_influence(
        build_payment_links(read_events(spark, folder))
    )


def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts that funds from reversed payments could have reached, and when."""
    return tracing.trace_funds(read_events(spark, folder))
