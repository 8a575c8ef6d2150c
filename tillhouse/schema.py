"""Schema specifications for tables and the text feeds that populate them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_label


@dataclass(frozen=True)
class Field:
    """A column's name, Spark SQL type, nullability and optional maximum string length."""

    name: str
    data_type: str = "string"
    required: bool = True
    max_length: int | None = None

    @property
    def definition(self) -> str:
        """The column's DDL definition for `CREATE TABLE`."""
        data_type = f"varchar({self.max_length})" if self.max_length else self.data_type
        return f"`{self.name}` {data_type}{' NOT NULL' if self.required else ''}"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition `column`, whose value is computed by the expression `name` returns.

    Rows are shuffled to produce well-sized files per partition. Set `in_order` to skip the shuffle
    for sorted or nearly sorted input, where each task already writes to few partitions. Tables
    partitioned by the month of a `timestamp` support partition pruning by period.
    """

    column: str
    name: Callable[[], Column]
    in_order: bool = False
    timestamp: str | None = None

    @classmethod
    def by_month(
        cls, column: str, timestamp: str, in_order: bool = False
    ) -> PartitionSpec:
        """Partition by calendar month, with a separate partition for null timestamps."""
        return cls(column, lambda: month_label(timestamp), in_order, timestamp)

    @classmethod
    def by_bucket(cls, column: str, key: str, num_buckets: int) -> PartitionSpec:
        """Hash-partition by `key` into a fixed number of buckets."""
        return cls(column, lambda: pmod(xxhash64(key), lit(num_buckets)).cast("string"))

    @classmethod
    def by_range(cls, column: str, sequence_column: str) -> PartitionSpec:
        """Range-partition by an increasing number, each range spanning about 1% of its lower bound.

        New rows go to the last few partitions, and even sparse values produce only a few thousand.
        """
        range_expr = f"floor(100 * ln(greatest({sequence_column}, 1000000)))"
        return cls(column, lambda: expr(range_expr).cast("string"), in_order=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and keys.

    With `identity`, the primary key is generated on insert. Each table in `parents` is referenced
    by a foreign key with the same name as its primary key. Keys are audited, not enforced.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    identity: bool = False
    parents: tuple[TableSpec, ...] = ()
    split: PartitionSpec | None = None

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType, partition_spec: PartitionSpec | None = None
    ) -> TableSpec:
        """Create a table spec without constraints from a Spark schema."""
        fields = tuple(
            Field(f.name, f.dataType.simpleString(), required=False) for f in schema
        )
        return cls(name, fields, split=partition_spec)

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [f.name for f in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema string for reading the table's files."""
        return ", ".join(f"`{f.name}` {f.data_type}" for f in self.fields)

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The fields supplied on insert, which exclude any identity column."""
        return tuple(
            f for f in self.fields if not (self.identity and f.name == self.primary_key)
        )

    def with_type(self, column: str, data_type: str) -> TableSpec:
        """Return a copy of this spec with the type of `column` set to `data_type`."""
        fields = (
            replace(f, data_type=data_type) if f.name == column else f
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """A feed of raw records to load into `target`.

    Each record has its position in the feed (`line_id`), its insert batch (`batch_id`) and the
    target's columns as strings. Columns in `typed` already have their target type, and those in
    `derived` are absent from the feed and computed from the other columns.
    """

    name: str
    target: TableSpec
    typed: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def sent_fields(self) -> tuple[Field, ...]:
        """The target fields present in the feed."""
        return tuple(
            f for f in self.target.supplied_fields if f.name not in self.derived
        )

    @property
    def lines(self) -> TableSpec:
        """The table spec for the raw feed records."""
        data_fields = (
            Field(
                f.name,
                f.data_type if f.name in self.typed else "string",
                required=False,
            )
            for f in self.sent_fields
        )
        metadata_fields = (Field("line_id", "bigint"), Field("batch_id", "bigint"))
        return TableSpec(self.name, (*metadata_fields, *data_fields))

    @property
    def schema(self) -> str:
        """The DDL schema string for reading the feed's files."""
        return self.lines.schema
