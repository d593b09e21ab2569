"""Immutable versions of a dataset under one root folder.

Each write goes to a new, numbered folder; a version counts once the dataset's manifest names
it. A run that stops half-way leaves the earlier versions current, and a restarted run simply
writes another new folder, also under a label used before. Reading the versions takes one
small file, however many were ever written.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from locusflow.sources.manifest import current_manifest, switch, write_folder


class Version(NamedTuple):
    """One stored version: its number in order of writing, its label and its folder."""

    number: int
    label: str
    path: str


def complete_versions(spark: SparkSession, root: str) -> list[Version]:
    """Every version under ``root`` that counts, in order of writing."""
    parts = current_manifest(spark, root).parts
    return sorted(Version(int(name.split(".", 1)[0]), name.split(".", 1)[1], path) for name, path in parts.items())


def write_version(df: DataFrame, root: str, label: str, replaces: Iterable[Version] = ()) -> str:
    """Write ``df`` as the newest version under ``root``, in place of ``replaces``; returns its folder."""
    spark, gone = df.sparkSession, {v.path for v in replaces}
    path = write_folder(df, root, label)
    before = current_manifest(spark, root)
    kept = {name: folder for name, folder in before.parts.items() if folder not in gone}
    switch(spark, root, before, {**kept, f"{before.number + 1:08d}.{label}": path})
    return path
