"""Parsing and validation of a command's JSON argument. The README lists each command's fields."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lakemirror.functions.times import epoch_ms
from lakemirror.lake.store import Lake
from lakemirror.sources.topic import EARLIEST, LATEST, Position


class BadArguments(ValueError):
    """Raised when a job's argument is not a JSON object or has missing or invalid fields."""


@dataclass(frozen=True)
class Arguments:
    """Parsed JSON arguments. Scalars are read as their original text, and null means unset."""

    members: Mapping[str, Any]

    @classmethod
    def parse(cls, text: str | None) -> Arguments:
        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        try:
            fields = json.loads(
                text or "",
                parse_int=str,
                parse_float=str,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError) as error:
            raise BadArguments(f"the argument is not JSON: {error}") from error
        if not isinstance(fields, dict):
            raise BadArguments("the argument is not a JSON object")
        return cls(fields)

    def text(self, name: str, default: str | None = None) -> str | None:
        value = self.members.get(name)
        if value is None:
            return default
        return value if isinstance(value, str) else json.dumps(value)

    def required(self, *names: str) -> str:
        """Return the value of the first field in ``names`` that is set, or raise if none is."""
        for name in names:
            if (value := self.text(name)) is not None:
                return value
        raise BadArguments(f"{names[0]} is required")

    def flag(self, name: str, default: bool = False) -> bool:
        value = self.text(name, str(default)).lower()
        if value not in ("true", "false"):
            raise BadArguments(f"{name} must be true or false")
        return value == "true"

    def count(self, name: str, default: int | None = None) -> int | None:
        value = self.text(name)
        if value is None:
            return default
        if not (value.isascii() and value.isdigit() and int(value) > 0):
            raise BadArguments(f"{name} must be a positive integer")
        return int(value)

    def instant(self, name: str) -> int:
        """Parse a required ISO date or timestamp into epoch milliseconds."""
        text = self.required(name)
        try:
            return epoch_ms(text)
        except ValueError as error:
            raise BadArguments(f"{name} must be an ISO date or time") from error

    def text_map(self, name: str) -> dict[str, str]:
        fields = self.members.get(name) or {}
        if not isinstance(fields, dict):
            raise BadArguments(f"{name} must be an object")
        nested_args = Arguments(fields)
        return {
            key: nested_args.text(key)
            for key, value in fields.items()
            if value is not None
        }

    def position(self, name: str, default: str) -> Position:
        """Parse a topic position: ``earliest``, ``latest``, an ISO timestamp or partition offsets.

        The offsets may be nested under a topic name.
        """
        value = self.members.get(name) or default
        try:
            if isinstance(value, str) and not value.lstrip().startswith("{"):
                return (
                    value.lower()
                    if value.lower() in (EARLIEST, LATEST)
                    else epoch_ms(value)
                )
            offsets = json.loads(value) if isinstance(value, str) else value
            if len(offsets) == 1 and isinstance(
                topic_offsets := next(iter(offsets.values())), dict
            ):
                offsets = topic_offsets
            return {
                int(partition): int(offset) for partition, offset in offsets.items()
            }
        except (ValueError, TypeError, AttributeError) as error:
            raise BadArguments(
                f"{name} is not a position in the topic: {error}"
            ) from error

    def table(self, name: str = "table") -> tuple[str, str]:
        """Parse a required logical table name into ``(database, table)``."""
        return _parse_table_name(self.required(name), name)

    def tables(self, name: str) -> frozenset[tuple[str, str]] | None:
        """Parse a list of logical table names, or return None if the field is unset."""
        values = self.members.get(name)
        if values is None:
            return None
        if not isinstance(values, list):
            raise BadArguments(f"{name} must be a list")
        return frozenset(_parse_table_name(value, name) for value in values)

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(spark, self.required("lakePath", "deltaPath"))


def _parse_table_name(value: Any, field_name: str) -> tuple[str, str]:
    if not (isinstance(value, str) and "." in value):
        raise BadArguments(f'{field_name} must name tables as "<db>.<table>"')
    db, _, tb = value.partition(".")
    return db, tb
