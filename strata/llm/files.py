"""Binary files that tasks write to and read from the shared folder.

Spark has no writer for these formats, so each task writes files of its own
through Arrow's file systems. A file's name holds the attempt's number: when a
task is repeated, the new attempt writes a new file, and only the rows that
the successful attempt returned name it. Files that no row names are leftovers
of lost tasks and are never read.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> str:
    """A name in ``folder`` that no other attempt of any task uses; the folder is made if need be."""
    task = TaskContext.get()
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}{ending}"
