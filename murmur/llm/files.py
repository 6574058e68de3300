"""Binary files that tasks write and read in the shared work folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local or mounted path, HDFS or object store) and its path there."""
    return fs.FileSystem.from_uri(uri)


def new_file(uri: str, suffix: str):
    """A new file in the folder ``uri``: its name and a stream to write it.

    Each attempt of a task writes files of its own; only those that the successful
    attempt names in its result are ever read.
    """
    store, folder = open_folder(uri)
    store.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    # Names such as .zst must not make Arrow compress what is written.
    return name, store.open_output_stream(f"{folder}/{name}", compression=None)
