"""File operations used by commits, for any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 16


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def mark(spark: SparkSession, path: str, note: str = "") -> None:
    """Atomically create a marker file for a completed step, with ``note`` as its content."""
    fs, hadoop_path = resolve(spark, path)
    write_path = (
        resolve(spark, f"{path.rpartition('/')[0]}/_draft")[1] if note else hadoop_path
    )
    stream = fs.create(write_path, True)
    stream.write(note.encode())
    stream.close()
    if note and not fs.rename(write_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the content of a marker file written by :func:`mark`."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory that the caller created during this run."""
    fs, hadoop_path = resolve(spark, path)
    fs.delete(hadoop_path, True)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching a glob, or None if nothing matches."""
    fs, glob_path = resolve(spark, pattern)
    matches = fs.globStatus(glob_path) or []
    return matches[len(matches) - 1].getPath().getName() if len(matches) else None


def publish(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move data files from ``source`` to ``target``, keeping subdirectories and prefixing names."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    fs.mkdirs(target_path)

    def move_file(name: str) -> None:
        if not fs.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{prefix}{name}")
        ):
            raise OSError(f"could not move {source}/{name} to {target}")

    data_files = []
    for status in fs.listStatus(source_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            publish(spark, f"{source}/{name}", f"{target}/{name}", prefix)
        else:
            data_files.append(name)
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(
            (pool.map if len(data_files) > _CONCURRENT_MOVES else map)(
                move_file, data_files
            )
        )
