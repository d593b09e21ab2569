"""Type-2 history in parts: one for the open versions, one for each month in which versions ended.

A run over new rows only needs the open versions. It stores them anew and adds the versions it
closed to the months they ended in; other months are neither read nor written. A month that has
gathered several folders is merged into one. All parts switch together, by one manifest.

A run over input that may still grow is stored as provisional, next to the settled parts: it
counts only while it is the newest one, and the next run starts from the settled parts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locusflow.sources.manifest import Manifest, current_manifest, sub_folders, switch, write_folder

OPEN = "open"
_PROVISIONAL = "provisional/"

# Folders of one month that are merged into one.
MONTH_FOLDERS = 8


def _part_of(name: str) -> str:
    """``open`` or the month, like ``2024-03``, of a folder by its name in the manifest."""
    return name.removeprefix(_PROVISIONAL).split("/")[0]


def _settled(manifest: Manifest) -> dict[str, str]:
    return {name: path for name, path in manifest.parts.items() if not name.startswith(_PROVISIONAL)}


def _counting(manifest: Manifest) -> dict[str, str]:
    """The folders that make up the history: a provisional run's open versions replace the settled ones."""
    if not manifest.notes.get("provisional"):
        return manifest.parts
    return {n: p for n, p in manifest.parts.items() if n.startswith(_PROVISIONAL) or _part_of(n) != OPEN}


def _read(spark: SparkSession, manifest: Manifest, paths: Iterable[str]) -> DataFrame:
    schema, paths = StructType.fromJson(manifest.notes["schema"]), list(paths)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_run_label(spark: SparkSession, root: str) -> str | None:
    """Label of the newest settled run, or None before the first."""
    return current_manifest(spark, root).notes.get("label")


def history_notes(spark: SparkSession, root: str) -> dict:
    """What the writers of the history noted about it."""
    return current_manifest(spark, root).notes.get("about", {})


def read_open(spark: SparkSession, root: str, settled: bool = False) -> DataFrame | None:
    """Open versions after the newest run, or None before the first run."""
    manifest = current_manifest(spark, root)
    if manifest.number < 0 or (settled and manifest.notes.get("label") is None):
        return None
    folders = _settled(manifest) if settled else _counting(manifest)
    return _read(spark, manifest, [p for n, p in folders.items() if _part_of(n) == OPEN])


def read_parts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows of each part that holds versions: ``open`` and the months in which versions ended."""
    manifest, folders = current_manifest(spark, root), {}
    for name, path in _counting(manifest).items():
        folders.setdefault(_part_of(name), []).append(path)
    return {part: _read(spark, manifest, paths) for part, paths in sorted(folders.items())}


def read_full_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All versions, open and closed, or None before the first run."""
    manifest = current_manifest(spark, root)
    return _read(spark, manifest, _counting(manifest).values()) if manifest.number >= 0 else None


def _split(versions: DataFrame, root: str, label: str) -> dict[str, str]:
    """Write versions to a new folder, split by part; return the path of each part."""
    # Month of the wall-clock text, so that no time zone takes part.
    part = F.coalesce(F.substring(F.col("valid_to").cast("string"), 1, 7), F.lit(OPEN))
    path = write_folder(versions.withColumn("part", part), root, label, "part")
    return {p.rsplit("part=", 1)[1]: p for p in sub_folders(versions.sparkSession, path)}


def write_run(changes: DataFrame, root: str, label: str, provisional: bool = False, about: dict | None = None) -> None:
    """Store one run: ``changes`` holds every open version after it and those it closed."""
    spark, before = changes.sparkSession, current_manifest(changes.sparkSession, root)
    new, kept = _split(changes, root, label), _settled(before)
    notes = {
        "schema": changes.schema.jsonValue(), "provisional": provisional, "about": about if about is not None else before.notes.get("about", {}),
        "label": before.notes.get("label") if provisional else label,
    }
    if provisional:
        switch(spark, root, before, {**kept, **{f"{_PROVISIONAL}{part}": path for part, path in new.items()}}, notes)
        return
    kept = {n: p for n, p in kept.items() if _part_of(n) != OPEN}
    parts = {**kept, **{f"{part}/{before.number + 1}": path for part, path in new.items()}}
    for month in new:
        several = [n for n in parts if _part_of(n) == month]
        if len(several) >= MONTH_FOLDERS:
            rows = spark.read.schema(changes.schema).parquet(*[parts.pop(n) for n in several])
            parts[f"{month}/{before.number + 1}"] = write_folder(rows, root, f"{label}.{month}")
    switch(spark, root, before, parts, notes)


def correct_versions(spark: SparkSession, root: str, key: str, corrected: DataFrame, about: dict) -> None:
    """Put ``corrected`` in the place of all versions of the keys it holds.

    Only parts that hold versions of these keys are written anew.
    """
    before = current_manifest(spark, root)
    if before.notes["provisional"]:
        raise ValueError(f"the newest run of {root} is provisional")
    keys = corrected.select(key).distinct()
    touched = [part for part, rows in read_parts(spark, root).items() if not rows.join(keys, key, "left_semi").isEmpty()]
    old = {n: p for n, p in _counting(before).items() if _part_of(n) in touched}
    others = _read(spark, before, old.values()).join(keys, key, "left_anti")
    new = _split(others.unionByName(corrected), root, "corrected")
    parts = {n: p for n, p in before.parts.items() if n not in old}
    switch(spark, root, before, {**parts, **{f"{part}/{before.number + 1}": path for part, path in new.items()}}, {**before.notes, "about": about})
