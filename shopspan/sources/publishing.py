"""Atomic, versioned output publishing that never deletes data.

Each write goes to a new version directory under the output path, such as ``stations/v000002``, and
becomes current once its commit marker exists. Readers never see partial output, a failed run
leaves the last committed version current, and a mistyped path cannot destroy data. Cleaning up old
versions is left to the owner of the output.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from shopspan.sources import files

_VERSION_GLOB = "v" + "[0-9]" * 6
_COMMIT_MARKER = "_DONE"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], object]) -> str:
    """Write a new version of ``path`` with ``write_fn``, commit it and return its directory."""
    versions = (
        int(version_dir[-6:])
        for version_dir in files.glob_paths(spark, f"{path}/{_VERSION_GLOB}")
    )
    version_dir = f"{path}/v{max(versions, default=0) + 1:06}"
    write_fn(version_dir)
    files.write_text(spark, f"{version_dir}/{_COMMIT_MARKER}", "")
    return version_dir


def get_current_version_dirs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map each published path matching a glob to its latest committed version directory."""
    markers = sorted(
        files.glob_paths(spark, f"{pattern}/{_VERSION_GLOB}/{_COMMIT_MARKER}")
    )
    return {marker.rsplit("/", 2)[0]: marker.rsplit("/", 1)[0] for marker in markers}


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(get_current_version_dirs(spark, path))


def current(spark: SparkSession, path: str) -> str:
    """Return the latest committed version directory for ``path``."""
    for version_dir in get_current_version_dirs(spark, path).values():
        return version_dir
    raise FileNotFoundError(f"nothing has been published at {path}")
