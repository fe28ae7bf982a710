"""Immutable, versioned outputs with atomic commits.

Every write goes to a new subfolder and becomes visible only once its commit file exists. A job that
fails mid-write therefore leaves the previous output intact, even on object stores, where folders
cannot be renamed atomically. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from riskloom.sources.files import Folder

_COMMIT_FILE = "_commit.json"
# Points to the version about to be committed and its predecessor, so readers can avoid a directory listing.
_LATEST_HINT_FILE = "_newest.json"
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<label>\w+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A committed version: its folder, the previous version's name, and the ``details`` passed to ``publish``."""

    path: str
    previous: str | None
    details: Any

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(_VERSION_NAME_PATTERN.fullmatch(self.name)["number"])

    @property
    def label(self) -> str:
        return _VERSION_NAME_PATTERN.fullmatch(self.name)["label"]


class VersionStore:
    """Manages the committed versions of one output location."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from the latest back to the oldest one still retained."""
        version = next(filter(None, map(self._version, self._candidates())), None)
        while version:
            yield version
            version = self._version(version.previous)

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def latest(self) -> Version:
        """Return the ``newest`` version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.newest():
            return version
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def publish(
        self, label: str, details: Any, write_fn: Callable[[str], None] | None = None
    ) -> None:
        """Write a new version folder with ``write_fn``, if given, then commit it with ``details`` as JSON metadata."""
        latest_version = self.newest()
        name = f"{latest_version.number + 1 if latest_version else 1:06d}-{label}-{uuid.uuid4().hex[:12]}"
        previous = latest_version and latest_version.name
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a version's label takes letters, digits and underscores, not {label!r}"
            )
        path = f"{self.path}/{name}"
        if write_fn is not None:
            write_fn(path)
        if previous:
            self._folder.put_json(_LATEST_HINT_FILE, [name, previous])
        Folder(self._spark, path).write_json(
            _COMMIT_FILE, {"previous": previous, "details": details}
        )

    def _candidates(self) -> Iterator[str]:
        """Yield version names; the first committed one is the latest. List the folder only if the hint file fails."""
        try:
            yield from (
                self._folder.read_json(_LATEST_HINT_FILE)
                if self._folder.has(_LATEST_HINT_FILE)
                else ()
            )
        except (Py4JJavaError, ValueError):
            pass
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(commit_path.split("/")[-2])
            for commit_path in self._folder.glob(f"*/{_COMMIT_FILE}")
        )
        yield from (
            match[0]
            for match in sorted(
                filter(None, matches), key=lambda match: -int(match["number"])
            )
        )

    def _version(self, name: str | None) -> Version | None:
        if name and self._folder.has(f"{name}/{_COMMIT_FILE}"):
            return Version(
                f"{self.path}/{name}",
                **self._folder.read_json(f"{name}/{_COMMIT_FILE}"),
            )
        return None


def save_document(spark: SparkSession, path: str, content: Any) -> None:
    """Publish a small JSON document, such as a model or a run report."""
    VersionStore(spark, path).publish("document", content)


def load_document(spark: SparkSession, path: str) -> Any:
    """Load the most recently published document."""
    return VersionStore(spark, path).latest().details
