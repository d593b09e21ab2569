"""Datasets of many folders that switch from one state to the next in one step.

A manifest names the folders that make up a dataset. Writers first write new folders and then
add a manifest with the next number, so a reader, who takes the newest manifest, sees all of a
change or nothing of it, however many folders or relations it touches. A writer that stops half-way
leaves the dataset as it was. Two writers can't add the same number: the second one fails.

Folders that a newer manifest left out stay for a while, for readers that still use them, and
are then removed. A run only removes what it wrote itself; ``unused_folders`` lists what earlier
runs left behind.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_FOLDER = "_manifest"

# Changes to a dataset after which a folder it no longer names is removed.
KEPT_CHANGES = 3

# What this run wrote and no dataset names any more: the number of the change that left it out.
_written: set[str] = set()
_dropped: dict[str, dict[str, int]] = {}


class Manifest(NamedTuple):
    """One state of a dataset: its number, its folders by name, and notes that go with it."""

    number: int
    parts: dict[str, str]
    notes: dict


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _file(root: str, number: int) -> str:
    return f"{root}/{_FOLDER}/{number:010d}.json"


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under ``path``; none where it doesn't exist."""
    _, fs, folder = _fs(spark, path)
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(f"{path}/{st.getPath().getName()}" for st in found if st.isDirectory())


def current_manifest(spark: SparkSession, root: str) -> Manifest:
    """The newest complete manifest of the dataset at ``root``; an empty one, number -1, before the first."""
    jvm, fs, folder = _fs(spark, f"{root}/{_FOLDER}")
    found = fs.listStatus(folder) if fs.exists(folder) else []
    names = sorted((st.getPath().getName() for st in found if not st.getPath().getName().startswith(".")), reverse=True)
    for name in names:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            content = json.loads(text)
        except ValueError:
            # Its writer hasn't finished, or stopped while writing.
            continue
        return Manifest(int(name.split(".")[0]), {k: f"{root}/{v}" for k, v in content["parts"].items()}, content["notes"])
    return Manifest(-1, {}, {})


def write_folder(df: DataFrame, root: str, label: str, partition_by: str | None = None) -> str:
    """Write ``df`` to a new folder of the dataset, which no manifest names yet; return its path."""
    path = f"{root}/{label}--{uuid.uuid4().hex[:12]}"
    # Zstandard also shrinks ids written as hexadecimal digits, which Snappy leaves as they are.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    _written.add(path)
    return path


def switch(spark: SparkSession, root: str, before: Manifest, parts: Mapping[str, str], notes: Mapping | None = None) -> Manifest:
    """Make ``parts`` the dataset's folders, if it is still as in ``before``."""
    number = before.number + 1
    content = {"parts": {k: v.removeprefix(f"{root}/") for k, v in parts.items()}, "notes": dict(notes or {})}
    # A writer that stopped while writing a manifest leaves its number unused.
    jvm, fs, _ = _fs(spark, root)
    while fs.exists(jvm.org.apache.hadoop.fs.Path(_file(root, number))):
        if current_manifest(spark, root).number != before.number:
            raise RuntimeError(f"{root} was changed by another writer")
        number += 1
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(_file(root, number)), False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    _written.add(_file(root, number))
    _remove_unused(spark, root, number, [*before.parts.values(), _file(root, before.number)], parts.values())
    return Manifest(number, dict(parts), content["notes"])


def _remove_unused(spark: SparkSession, root: str, number: int, earlier: list[str], live) -> None:
    """Remove what this run wrote and no manifest has named for ``KEPT_CHANGES`` changes."""
    dropped, live = _dropped.setdefault(root, {}), set(live)
    for path in earlier:
        if path not in live:
            dropped.setdefault(path, number)
    for path in [p for p, since in dropped.items() if number - since >= KEPT_CHANGES]:
        del dropped[path]
        # A part may be one partition of a folder that this run wrote, which goes with its last one.
        whole = path.rsplit("/", 1)[0]
        for target in [path] if path in _written else [path, whole] if whole in _written else []:
            if target == path or not sub_folders(spark, whole):
                _, fs, folder = _fs(spark, target)
                fs.delete(folder, True)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the dataset that its newest manifest doesn't name, for a clean-up while nobody reads or writes."""
    live = current_manifest(spark, root).parts.values()
    found = [p for p in sub_folders(spark, root) if not p.endswith(f"/{_FOLDER}")]
    name = lambda path: path.rsplit("/", 1)[1]
    used = {v.removeprefix(f"{root}/").split("/")[0] for v in live}
    return [p for p in found if name(p) not in used]
