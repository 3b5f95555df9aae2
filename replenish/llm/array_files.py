"""NumPy arrays as files in a folder that all executors share.

Tasks write arrays there and map them into memory to read them, so the
processes of a machine share one copy and load only the pages they touch."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def write_array(uri: str, values: np.ndarray) -> None:
    """Writes under another name first, so that a task run twice leaves one whole file."""
    store, path = _place(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    own = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(own, path)


@lru_cache(maxsize=4096)
def mapped_array(uri: str, dtype: str) -> np.ndarray:
    """The array at ``uri``, mapped read-only. Files of a remote store are copied to this machine once per process."""
    store, path = _place(uri)
    if not isinstance(store, fs.LocalFileSystem):
        with tempfile.NamedTemporaryFile(delete=False) as copy:
            fs.copy_files(path, copy.name, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        values = np.memmap(copy.name, dtype, "r")
        os.unlink(copy.name)
        return values
    return np.memmap(path, dtype, "r")
