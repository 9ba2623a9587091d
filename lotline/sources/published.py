"""Versioned outputs with atomic commits on plain files.

Spark writes each *part* to a new directory under `parts/`. A part becomes visible only when a numbered
manifest under `versions/` lists it. Files are never overwritten or deleted, so a failed job leaves
the last version intact and a job can read the table that it is about to replace.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.sources.files import Folder

logger = logging.getLogger(__name__)

MAX_APPENDED_PARTS = 16


class VersionedManifest:
    """A versioned list of part directories, with metadata (`notes`) published alongside them.

    An instance sees a snapshot of the latest version at construction time, plus its own commits.
    Publishing over another writer's newer version raises `FileExistsError`, within the limits of `Folder.rename`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = Folder(spark, f"{path}/versions")
        self.version = self._newest_version()
        self.parts: list[str] = []
        self.notes: dict[str, Any] = {}
        if self.exists:
            manifest = json.loads(
                self._versions.read_text(_manifest_name(self.version))
            )
            self.parts = manifest["parts"]
            self.notes = manifest["notes"]

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version > 0

    @staticmethod
    def new_part() -> str:
        """Generate a unique name for a new part."""
        return uuid4().hex

    def folder_of(self, part: str) -> str:
        """Return the directory for a part's files."""
        return f"{self.path}/parts/{part}"

    def folders(self) -> list[str]:
        """Return the part directories that make up this version."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return [self.folder_of(part) for part in self.parts]

    def publish(self, parts: Sequence[str], **notes: Any) -> None:
        """Commit the given fully written parts as the next version."""
        manifest = {"parts": list(parts), "notes": notes}
        self._versions.create_text(
            _manifest_name(self.version + 1), json.dumps(manifest)
        )
        self.version, self.parts, self.notes = (
            self.version + 1,
            manifest["parts"],
            manifest["notes"],
        )
        logger.info("published version %d of %s", self.version, self.path)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._versions.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class PublishedTable(VersionedManifest):
    """A Parquet table with atomic overwrite and append.

    When more than `max_additions` parts follow the base part, the newest are compacted into one,
    starting from the oldest part that is no larger than all later parts combined. A row is thus rewritten
    only a few times, and the whole table only when the appended parts are as large as the base part.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_additions: int = MAX_APPENDED_PARTS
    ):
        super().__init__(spark, path)
        self._max_additions = max_additions

    def read(self) -> DataFrame:
        """Read this version of the table."""
        return self._combined(self.folders())

    def stage(self, rows: DataFrame) -> str:
        """Write the rows as an unpublished part and return its name."""
        part = self.new_part()
        rows.write.parquet(self.folder_of(part))
        return part

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table's rows and metadata, then read back the new version."""
        self.publish([self.stage(rows)], **notes | {"schema": rows.schema.jsonValue()})
        return self.read()

    def create_if_missing(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first publishing the result of `build_fn` if no version exists."""
        return self.read() if self.exists else self.replace(build_fn())

    def append(self, rows: DataFrame) -> None:
        """Append the rows and publish a new version."""
        self.add_part(self.stage(rows), schema=rows.schema.jsonValue())

    def add_part(self, part: str, **notes: Any) -> None:
        """Publish a staged part after the existing ones, merging `notes` into the current metadata."""
        self.publish([*self.parts, part], **self.notes | notes)
        if len(self.parts) > 1 + self._max_additions:
            self._fold()

    def add_notes(self, **notes: Any) -> None:
        """Publish a new version with the same rows, merging `notes` into the current metadata."""
        self.publish(self.parts, **self.notes | notes)

    def compact(self) -> None:
        """Rewrite the table as a single part."""
        self.replace(self.read(), **self.notes)

    def _fold(self) -> None:
        sizes = [Folder(self.spark, folder).size() for folder in self.folders()]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        if start == 0:
            self.compact()
        else:
            self.publish(
                [
                    *self.parts[:start],
                    self.stage(self._combined(self.folders()[start:])),
                ],
                **self.notes,
            )

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(*folders)

    def _schema(self) -> StructType:
        return StructType.fromJson(self.notes["schema"])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
