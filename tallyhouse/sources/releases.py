"""Write-audit-publish support: a set of tables becomes visible to readers only once it is complete."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingInputError
from tallyhouse.sources import files


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned release directories under `root`. Readers see the latest published version.

    Publishing is atomic because it creates a single empty marker file, so a writer that fails before publishing
    does not affect readers. Older releases are retained for in-flight queries.
    Concurrent writers are not supported.

    If `keep` is set, repeated `publish_table` calls retain only that many of this instance's releases. Releases from
    other runs are never deleted; `superseded` lists them for external cleanup.
    """

    spark: SparkSession
    root: str
    keep: int | None = None
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.keep is not None and self.keep < 1:
            raise ValueError("At least the current release must be kept")

    def draft(self) -> str:
        """Return the draft directory path for the next release."""
        return self._folder(self._highest_number(self.root) + 1)

    def publish(self, draft_dir: str) -> None:
        """Publish a draft directory, making it visible to readers."""
        marker_path = f"{self.root}/_published/{draft_dir.rpartition('/')[2]}"
        if not files.exists(self.spark, marker_path):
            files.create_file(self.spark, marker_path)

    def current(self) -> str | None:
        """Return the latest published release directory, or None if there is none."""
        version = self._highest_number(f"{self.root}/_published")
        return self._folder(version) if version else None

    def require_current(self) -> str:
        """Return the latest published release directory, raising `MissingInputError` if there is none."""
        release_dir = self.current()
        if release_dir is None:
            raise MissingInputError(f"Nothing has been published in {self.root}")
        return release_dir

    def read(self, table: str) -> DataFrame:
        """Read a table from the current release."""
        return self.spark.read.parquet(f"{self.require_current()}/{table}")

    def publish_table(self, table: str, df: DataFrame) -> None:
        """Write and publish a single-table release."""
        draft_dir = self.draft()
        df.write.parquet(f"{draft_dir}/{table}")
        self.publish(draft_dir)
        if self.keep:
            self._written.append(draft_dir)
            while len(self._written) > self.keep:
                files.remove_dir(self.spark, self._written.pop(0))

    def superseded(self) -> list[str]:
        """List the directories of older releases and abandoned drafts, which new readers will never open."""
        current_version = self._highest_number(f"{self.root}/_published")
        return [
            self._folder(version)
            for version in self._numbers(self.root)
            if version < current_version
        ]

    def _folder(self, version: int) -> str:
        return f"{self.root}/{version:06d}"

    def _highest_number(self, directory: str) -> int:
        return max(self._numbers(directory), default=0)

    def _numbers(self, directory: str) -> list[int]:
        return [
            int(name)
            for name in files.list_dir(self.spark, directory)
            if name.isdigit()
        ]
