"""Atomic publishing of multiple outputs, so that readers see either all of them or none.

Each run writes to its own folder, ``builds/NUMBER-TAG``, which later runs never modify. Its last write is a small
manifest, and renaming that file into place commits the build and supersedes earlier ones. Until then, or if the run
fails, readers see the previous build. A reader stays pinned to the build it resolved, even as newer ones are published.

Build numbers are assigned at start, so of two concurrent builds the one that started later takes precedence.
Nothing is deleted automatically: a folder that ``get_output_history`` no longer lists as current can be removed once
its readers have finished.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillwise.sources import storage
from tillwise.sources.inputs import InputError

HISTORY_SCHEMA = """
    build_no int, output string, status string, files bigint, bytes bigint, published_at_utc string, path string
"""

_BUILDS_DIR = "builds"
_BUILD_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")
_MANIFEST_FILE = "manifest.json"
_WITHDRAWN_MARKER = "withdrawn"


@dataclass(frozen=True)
class Build:
    """Metadata for a build folder. ``sizes`` maps each output to its file and byte counts; empty if never published."""

    folder: str
    number: int
    sizes: dict[str, list[int]]
    published_at: str | None
    is_withdrawn: bool


@contextmanager
def new_build(
    spark: SparkSession, output_dir: str | None, by_partition: Collection[str] = ()
) -> Iterator[str]:
    """Yield a new build folder, and atomically publish the outputs written to it if the block exits without error.

    For tables in ``by_partition``, each partition is a separate output, so only the partitions written are replaced.
    """
    published_dir = storage.resolve_output_folder(spark, output_dir)
    number = 1 + max(
        (number for number, _ in _list_build_dirs(spark, published_dir)), default=0
    )
    folder = storage.join_path(
        published_dir, _BUILDS_DIR, f"{number:06}-{uuid.uuid4().hex[:12]}"
    )
    storage.make_folder(spark, folder)
    yield folder
    sizes = {
        output: storage.get_data_size(spark, storage.join_path(folder, output))
        for name in storage.list_names(spark, folder)
        for output in (
            _list_partitions(spark, folder, name) if name in by_partition else [name]
        )
    }
    manifest = {
        "published_at_utc": datetime.now(UTC).isoformat(),
        "files_and_bytes": sizes,
    }
    storage.write_text(
        spark, storage.join_path(folder, _MANIFEST_FILE), json.dumps(manifest)
    )


def get_current_build_dir(
    spark: SparkSession,
    published_dir: str,
    outputs: Collection[str],
    verify: bool = True,
) -> str:
    """Return the folder of the latest build with all ``outputs``, checking them for data loss if ``verify`` is set.

    ``published_dir`` itself is treated as the oldest build, so it can also be a single build folder or a copy of
    some outputs.
    """
    seen = set()
    for build in iter_available_builds(spark, published_dir):
        seen.update(build.sizes)
        if build.sizes.keys() >= set(outputs):
            if verify:
                _verify_outputs(spark, build, outputs)
            return build.folder
    if missing := [name for name in outputs if name not in seen]:
        raise InputError(
            f"{published_dir} has no {', '.join(missing)}; run the job that publishes it first"
        )
    raise InputError(
        f"{published_dir} has {', '.join(outputs)} only from different builds; run evidence_packet"
    )


def get_current_partitions(
    spark: SparkSession, published_dir: str, table: str
) -> dict[str, list[str]]:
    """Return a table's partitions, grouped by the folder of the latest build that published each one."""
    partitions_by_folder, seen = {}, set()
    for build in iter_available_builds(spark, published_dir):
        outputs = (
            build.sizes
            if build.published_at
            else _list_partitions(spark, build.folder, table)
        )
        if partitions := [
            output
            for output in outputs
            if output.startswith(f"{table}/") and output not in seen
        ]:
            _verify_outputs(
                spark, build, [output for output in partitions if output in build.sizes]
            )
            partitions_by_folder[build.folder] = partitions
            seen.update(partitions)
    if not partitions_by_folder:
        raise InputError(
            f"{published_dir} has no {table}; run the job that publishes it first"
        )
    return partitions_by_folder


def iter_available_builds(spark: SparkSession, published_dir: str) -> Iterator[Build]:
    """Yield the builds available to readers, latest first. Manifests are read lazily."""
    builds = (
        _read_build(spark, folder, number)
        for number, folder in _list_build_dirs(spark, published_dir)
    )
    yield from (
        build for build in builds if build.published_at and not build.is_withdrawn
    )
    if (root_build := _read_build(spark, published_dir, 0)).published_at:
        yield root_build
    else:
        paths = {
            name: storage.join_path(published_dir, name)
            for name in storage.list_names(spark, published_dir)
        }
        complete_outputs = [
            name for name, path in paths.items() if storage.is_complete(spark, path)
        ]
        yield Build(
            published_dir,
            0,
            {
                name: storage.get_data_size(spark, paths[name])
                for name in complete_outputs
            },
            None,
            False,
        )


def withdraw_build(spark: SparkSession, published_dir: str, number: int) -> None:
    """Mark a build as withdrawn, for example because of bad inputs. Readers fall back to the previous build."""
    folders = [
        folder
        for build_number, folder in _list_build_dirs(spark, published_dir)
        if build_number == number
    ]
    if not folders:
        raise InputError(f"{published_dir} has no build {number}")
    for marker_path in (
        storage.join_path(folder, _WITHDRAWN_MARKER) for folder in folders
    ):
        storage.make_folder(spark, marker_path)


def get_output_history(spark: SparkSession, published_dir: str) -> list[tuple]:
    """Return a ``HISTORY_SCHEMA`` row per build and output. An ``unfinished`` build gets one row with a null output.

    An output is ``current``, ``superseded`` by a later build, ``withdrawn``, or ``damaged`` if it would be current
    but its file or byte count differs from the manifest.
    """
    rows, seen = [], set()
    for number, folder in _list_build_dirs(spark, published_dir):
        build = _read_build(spark, folder, number)
        if not build.published_at:
            rows.append((number, None, "unfinished", None, None, None, folder))
        for name, size in build.sizes.items():
            status = "withdrawn" if build.is_withdrawn else "superseded"
            if not build.is_withdrawn and name not in seen:
                seen.add(name)
                status = "current" if _is_intact(spark, build, name) else "damaged"
            rows.append(
                (
                    number,
                    name,
                    status,
                    *size,
                    build.published_at,
                    storage.join_path(folder, name),
                )
            )
    return rows


def _list_build_dirs(spark: SparkSession, published_dir: str) -> list[tuple[int, str]]:
    builds_dir = storage.join_path(published_dir, _BUILDS_DIR)
    matches = filter(
        None, map(_BUILD_NAME_PATTERN.fullmatch, storage.list_names(spark, builds_dir))
    )
    return sorted(
        ((int(match[1]), storage.join_path(builds_dir, match[0])) for match in matches),
        reverse=True,
    )


def _read_build(spark: SparkSession, folder: str, number: int) -> Build:
    names = storage.list_names(spark, folder)
    manifest = (
        json.loads(storage.read_text(spark, storage.join_path(folder, _MANIFEST_FILE)))
        if _MANIFEST_FILE in names
        else {}
    )
    sizes = manifest.get("files_and_bytes", {})
    published_at = manifest.get("published_at_utc")
    return Build(folder, number, sizes, published_at, _WITHDRAWN_MARKER in names)


def _list_partitions(spark: SparkSession, folder: str, table: str) -> list[str]:
    return [
        f"{table}/{name}"
        for name in storage.list_names(spark, storage.join_path(folder, table))
        if "=" in name
    ]


def _verify_outputs(
    spark: SparkSession, build: Build, outputs: Collection[str]
) -> None:
    if damaged := [name for name in outputs if not _is_intact(spark, build, name)]:
        raise InputError(
            f"{build.folder} no longer holds {', '.join(damaged)} as published; build again"
        )


def _is_intact(spark: SparkSession, build: Build, name: str) -> bool:
    return (
        storage.get_data_size(spark, storage.join_path(build.folder, name))
        == build.sizes[name]
    )
