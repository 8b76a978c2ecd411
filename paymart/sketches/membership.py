"""A persisted Bloom filter of known operation ids, so most new operations can skip the lookup."""

from pyspark.sql import DataFrame

from paymart import schema
from paymart.operators.bloom import BloomFilter
from paymart.storage.spec import Field, TableSpec
from paymart.storage.table import Table

OPERATIONS_PER_WORD = 4

KNOWN_OPERATIONS = TableSpec(
    "known_operations",
    (Field("word", schema.INTEGER), Field("bits", schema.INTEGER)),
    sorted_by=("word",),
)


def write_operations_bloom_filter(filter_table: Table, transactions: DataFrame) -> None:
    """Overwrite `filter_table` with a Bloom filter of the operation ids, sized by row count."""
    num_words = transactions.count() // OPERATIONS_PER_WORD + 1
    bloom_filter = BloomFilter.of(transactions, ["operation_id"], num_words)
    filter_table.replace(bloom_filter.words, notes={"size": num_words}, gather=False)


def probe_operations_bloom_filter(filter_table: Table, events: DataFrame) -> DataFrame:
    """Flag each distinct operation id with `maybe_stored`; false means it is definitely new."""
    manifest = filter_table.manifest()
    bloom_filter = BloomFilter(
        filter_table.scan(manifest.partitions), manifest.notes["size"]
    )
    incoming_ids = events.select("operation_id").dropna().distinct()
    return bloom_filter.flag(incoming_ids, ["operation_id"], "maybe_stored")
