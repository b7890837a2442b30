"""Listing, reading and writing single files from inside tasks."""

import posixpath
import re
import uuid
from collections.abc import Callable
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem

# Hadoop's names for schemes that Arrow knows under another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class TaskFileSystem:
    """A shared folder, given as a fully qualified path, as seen from a task."""

    def __init__(self, folder: str) -> None:
        scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", folder).groups(
            ""
        )
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        self.filesystem, self.path = FileSystem.from_uri(uri)

    def names(self, recursive: bool) -> list[str]:
        """The relative paths of the folder's files, whatever they are called."""
        found = self.filesystem.get_file_info(
            FileSelector(self.path, recursive=recursive)
        )
        return [
            posixpath.relpath(entry.path, self.path) for entry in found if entry.is_file
        ]

    def open(self, name: str) -> BinaryIO:
        """A file, to be read piece by piece."""
        return self.filesystem.open_input_file(f"{self.path}/{name}")

    def get(self, name: str) -> bytes | None:
        """A file's bytes, or None if it is not there."""
        try:
            with self.open(name) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def put(self, name: str, write: Callable[[BinaryIO], object]) -> None:
        """Create a file that appears complete or not at all, however often a task is tried."""
        target = f"{self.path}/{name}"
        parent = posixpath.dirname(target)
        draft = f"{parent}/.{uuid.uuid4().hex}.draft"
        self.filesystem.create_dir(parent)
        stream = self.filesystem.open_output_stream(draft)
        try:
            with stream:
                write(stream)
        except Exception:
            self.filesystem.delete_file(draft)
            raise
        self.filesystem.move(draft, target)
