"""A team's own conventions, read from a TOML file; ``settings.example.toml`` shows every key."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from airtally.errors import AirtallyError
from airtally.operators.filters import AllowList
from airtally.sources.feeds import FeedRules
from airtally.sources.lookups import LookupFolder


@dataclass(frozen=True)
class Settings:
    """Product codes, feed rules, and file and header name overrides for lookups and the report."""

    products: Sequence[str] | None = None
    feeds: FeedRules = FeedRules()
    list_files: Mapping[str, str] = field(default_factory=dict)
    list_headers: Mapping[str, str] = field(default_factory=dict)
    report_headers: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None) -> Settings:
        """Load settings from ``path``, or use the defaults if it is None. Unknown keys raise."""
        if path is None:
            return cls()
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            return cls(**config | {"feeds": FeedRules(**config.get("feeds", {}))})
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise AirtallyError(
                f"cannot use the settings in {path}: {error}"
            ) from error

    def lookup_folder(self, spark: SparkSession, path: str) -> LookupFolder:
        """Return a :class:`LookupFolder` that uses the configured file and header names."""
        return LookupFolder(spark, path, self.list_files, self.list_headers)

    def allow_list(self, lookup_folder: LookupFolder) -> AllowList:
        """Return the configured ``products``, falling back to the tracked products lookup."""
        return (
            lookup_folder.read("tracked_products")
            if self.products is None
            else self.products
        )
