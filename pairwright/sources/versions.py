"""Versioned multi-table outputs that are published atomically.

Each version has its own folder and is committed by writing its manifest. Nothing is overwritten
or deleted, so readers of earlier versions are unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pairwright.sources.storage import (
    find_paths,
    join_path,
    read_json,
    timestamped_name,
    write_new_file,
)

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Version:
    """A single version of an output, stored in its own folder."""

    spark: SparkSession
    location: str

    @classmethod
    def begin(cls, spark: SparkSession, folder: str) -> Version:
        """Start a new version in ``folder``. It is hidden from readers until ``publish`` is called."""
        return cls(spark, join_path(folder, timestamped_name()))

    @classmethod
    def published(cls, spark: SparkSession, folder: str) -> list[Version]:
        """List the published versions in ``folder``, oldest first."""
        manifests = find_paths(spark, join_path(folder, "*", _MANIFEST))
        return [cls(spark, manifest.rpartition("/")[0]) for manifest in manifests]

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Version:
        """Return the latest published version in ``folder``, or raise ``FileNotFoundError``."""
        versions = cls.published(spark, folder)
        if not versions:
            raise FileNotFoundError(f"nothing is saved in {folder}")
        return versions[-1]

    @property
    def folder(self) -> str:
        """The parent folder that contains all versions."""
        return self.location.rpartition("/")[0]

    @property
    def name(self) -> str:
        """The unique version name, which stays the same if the parent folder is moved."""
        return self.location.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return join_path(self.location, name)

    def publish(self, metadata: Mapping) -> None:
        """Commit this version by writing ``metadata`` to its manifest."""
        write_new_file(self.spark, self.path(_MANIFEST), json.dumps(metadata).encode())

    def facts(self) -> dict:
        """Read the manifest metadata written by ``publish``."""
        return read_json(self.spark, self.path(_MANIFEST))
