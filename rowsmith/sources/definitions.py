"""Table definitions: column types, defaults, identity keys and constraints."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Column default that resolves to the load timestamp on insert.
LOAD_TIME = "localtimestamp()"


def quote_identifier(*parts: str) -> str:
    """Quote and escape an optionally qualified identifier for safe use in Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Identity:
    """An identity column whose generated values start at `seed` and increment by `step`."""

    column: str
    seed: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError("an identity's step cannot be 0")


@dataclass(frozen=True)
class Field:
    """A column definition. `type` is a Spark SQL type; `default` is a SQL literal or `LOAD_TIME`."""

    name: str
    type: str
    required: bool = False
    default: str | None = None

    @property
    def max_length(self) -> int | None:
        """The maximum length of a `varchar(n)` column in code points, or None for other types."""
        match = re.fullmatch(r"varchar\((\d+)\)", self.type, re.IGNORECASE)
        return int(match[1]) if match else None

    @property
    def value_type(self) -> str:
        """The column's DataFrame type, with `varchar(n)` mapped to `string`."""
        return self.type if self.max_length is None else "string"

    @property
    def ddl(self) -> str:
        default_clause = f" DEFAULT {self.default}" if self.default else ""
        return f"{quote_identifier(self.name)} {self.type}{default_clause}"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, constraints and layout.

    `foreign_keys` maps each column to the table whose primary key it references. Each insert is
    sorted by `clustered_by`. An `IndexedTable` also maintains a copy for each key in `covering`,
    including the listed columns. Clustering and covering keys must be integers or dates.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    identity: Identity | None = None
    foreign_keys: dict[str, TableDefinition] = field(default_factory=dict)
    clustered_by: str | None = None
    covering: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        key_cols = {
            *self.primary_key,
            *self.foreign_keys,
            *self.covering,
            self.clustered_by,
        }
        referenced_cols = key_cols.union(
            [self.identity and self.identity.column], *self.covering.values()
        )
        unknown_cols = referenced_cols - {None, *self.columns}
        if unknown_cols:
            raise ValueError(f"{self.name} has no column {sorted(unknown_cols)}")
        for parent in self.foreign_keys.values():
            if len(parent.primary_key) != 1:
                raise ValueError(
                    f"parent table {parent.name} needs a one-column primary key"
                )

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    def unchecked(self) -> TableDefinition:
        """Return a definition with only column names and types, for storing rows as is."""
        fields = tuple(Field(column.name, column.value_type) for column in self.fields)
        return TableDefinition(self.name, fields)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        """The table's DataFrame schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(column.name)} {column.value_type}"
            for column in self.fields
        )
