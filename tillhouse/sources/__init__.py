"""Input readers and warehouse storage."""

from tillhouse.sources.inputs import (
    Source,
    read,
    read_back,
    read_current,
    read_sales,
    read_stream,
    seeded,
)
from tillhouse.sources.tables import PartitionedTable, Table
from tillhouse.sources.warehouse import Warehouse

__all__ = [
    "PartitionedTable",
    "Source",
    "Table",
    "Warehouse",
    "read",
    "read_back",
    "read_current",
    "read_sales",
    "read_stream",
    "seeded",
]
