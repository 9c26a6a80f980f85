"""Versioned outputs that each run replaces in full, such as exports and fitted models."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barloom.sources.files import Folder

_COMPLETE = "_COMPLETE"


class VersionedOutput:
    """An output stored in `edition-<n>` folders under one location; the latest complete version is current.

    Overwriting in place would delete the old output first, and leave none if the run then failed.
    Older versions remain available to readers until the storage retention policy expires them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.root = Folder(spark, location)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield an unused location, which becomes the current version if the block exits without an error."""
        name = f"edition-{self._newest('edition-*') + 1}"
        yield f"{self.root.location}/{name}"
        self.root.write_text(f"{name}/{_COMPLETE}", "")

    def current(self) -> str:
        version = self._newest(f"edition-*/{_COMPLETE}")
        if not version:
            raise FileNotFoundError(
                f"nothing complete was written to {self.root.location}"
            )
        return f"{self.root.location}/edition-{version}"

    def _newest(self, pattern: str) -> int:
        names = (path.split("/")[0] for path in self.root.matches(pattern))
        return max((int(name.removeprefix("edition-")) for name in names), default=0)
