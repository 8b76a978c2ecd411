"""Registry of the library's queries, streams and tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.plans import exports
from paymart.sources.text_files import watch_lines
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import Warehouse
from paymart.streaming import bursts, loads, monitors
from paymart.streaming.feed import watch_events
from paymart.streaming.run import StreamRun

Query = Callable[[SparkSession, str], DataFrame]


class StreamSpec(NamedTuple):
    """A stream's file source reader and the function that starts its streaming query."""

    watch: Callable[[SparkSession, str, int], DataFrame]
    start: Callable[[Warehouse, DataFrame, StreamRun], StreamingQuery]


STREAMS = {
    "stage_extracts": StreamSpec(watch_lines, loads.stream_stage_extracts),
    "dedup_events": StreamSpec(watch_events, loads.stream_dedup_events),
    "detail_load": StreamSpec(watch_events, loads.stream_detail_load),
    "global_metrics": StreamSpec(watch_events, loads.stream_global_metrics),
    "completion_match": StreamSpec(watch_events, monitors.stream_completion_match),
    "overdue_operations": StreamSpec(watch_events, monitors.stream_overdue_operations),
    "block_rate": StreamSpec(watch_events, monitors.stream_block_rate),
    "sender_bursts": StreamSpec(watch_events, bursts.stream_sender_bursts),
}
DATED_TABLES = {
    spec.name: spec
    for module in (schema, exports, loads, monitors, bursts)
    for spec in vars(module).values()
    if isinstance(spec, TableSpec) and spec.dated_by
}
QUERY_PACKAGES = (
    "plans",
    "storage",
    "sources",
    "quality",
    "analytics",
    "streaming",
    "network",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"paymart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
