"""Access to single files from within tasks, on any storage that Arrow knows:
local or mounted folders, HDFS, and the large cloud stores."""

from __future__ import annotations

import io
import re
from urllib.parse import quote

from pyarrow import fs

CHUNK = 8 << 20


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may begin with a scheme, and the path's name there."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", path)
    if scheme is None or scheme[1] == "file":
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def open_on_storage(path: str) -> io.BufferedReader:
    """A file to read piece by piece."""
    storage, name = storage_of(path)
    return io.BufferedReader(storage.open_input_file(name), CHUNK)


def join_files(parts: list[str], target: str, attempt: int) -> None:
    """Write files one after another into ``target``, which appears only when it's complete."""
    storage, name = storage_of(target)
    draft = f"{name}.{attempt}.draft"
    with storage.open_output_stream(draft) as out:
        for part in parts:
            with open_on_storage(part) as held:
                while data := held.read(CHUNK):
                    out.write(data)
    storage.move(draft, name)
