"""Arrow UDFs to read or flag only the first line of a file, which Spark's built-in readers do not support."""

import io
import re
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def first_lines(paths: pa.Array) -> pa.Array:
    """Return the first non-blank line of each file: "" if there is none, or null if Arrow cannot open the file."""

    @cache
    def resolve_folder(folder: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", folder), safe="/:@")
        )

    def read_first_line(path: str) -> str | None:
        folder, _, file_name = path.rpartition("/")
        try:
            fs, folder_path = resolve_folder(folder)
            with fs.open_input_stream(f"{folder_path}/{file_name}") as stream:
                lines = io.TextIOWrapper(
                    stream, encoding="utf-8-sig", errors="replace", newline="\n"
                )
                return next(
                    (
                        line.rstrip("\n")
                        for line in lines
                        if not re.fullmatch(r"[ \t]*\r?\n?", line)
                    ),
                    "",
                )
        except (OSError, pa.ArrowException):
            return None

    return pa.array([read_first_line(path) for path in paths.to_pylist()], pa.string())


def opens_file(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each file, given a task's per-row file IDs in read order. Null IDs are never flagged."""
    previous_id = None
    for batch in files:
        valid_indices = np.flatnonzero(batch.is_valid())
        file_ids = batch.drop_null().to_numpy()
        is_first = np.zeros(len(batch), bool)
        if len(file_ids):
            is_first[valid_indices] = np.append(
                file_ids[0] != previous_id, file_ids[1:] != file_ids[:-1]
            )
            previous_id = file_ids[-1]
        yield pa.array(is_first)
