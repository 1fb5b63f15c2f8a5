"""Version folders that are committed atomically.

Each write goes to a hidden staging folder, which is then renamed to `version=N`. A job that fails before the rename
leaves a staging folder that readers ignore. Like a streaming checkpoint, this requires a single writer and a file
system with atomic rename.
"""

import json
import re
import uuid

from pyspark.sql import SparkSession

from tillhouse.sources import files

VERSION = "version"
_VERSION_NAME_PATTERN = re.compile(rf"{VERSION}=(\d+)")
_METADATA_FILE = "_note.json"


class VersionStore:
    """The committed versions under a path, each with a small JSON metadata file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._last_seen: tuple[int, dict] | None = None

    def numbers(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def folder(self, version: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/{VERSION}={version}"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its metadata, or `(0, {})` if nothing has been committed."""
        # Versions are contiguous, so one existence check avoids a listing that grows with every write.
        if self._last_seen and not files.exists(
            self.spark, self.folder(self._last_seen[0] + 1)
        ):
            return self._last_seen
        version = max(self.numbers(), default=0)
        if not version:
            return 0, {}
        self._last_seen = version, json.loads(
            files.read_text(self.spark, f"{self.folder(version)}/{_METADATA_FILE}")
        )
        return self._last_seen

    def draft(self) -> str:
        """Return a unique, hidden staging path for the next version."""
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def drafts(self) -> list[str]:
        """List the staging paths of in-progress or failed writes."""
        return files.glob_paths(self.spark, f"{files.literal(self.path)}/_drafts/*")

    def publish(self, staging_path: str, version: int, metadata: dict) -> None:
        """Commit a staged write. Raises `FileExistsError` if another writer has already committed this version."""
        files.write_text(
            self.spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        files.rename(self.spark, staging_path, self.folder(version))
        self._last_seen = version, metadata
