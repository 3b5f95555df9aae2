"""A Spark data source that writes raw files: one for each row, from the executors.

    files.write.format("raw_files").mode("append").save("s3://exports/landing")

``files`` has the columns ``file_name`` and ``content`` (binary). The folder can be on any
file system that PyArrow knows. A file of the same name is replaced."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; a path without a scheme is local."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), path.replace("///", "/", 1) if colon else uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


class RawFileWriter(DataSourceWriter):
    def __init__(self, folder: str, names: list[str]):
        self.folder = folder.rstrip("/")
        self.names = names

    def write(self, rows: Iterator[Row]) -> WriterCommitMessage:
        store, folder = file_system(self.folder)
        store.create_dir(folder, recursive=True)
        for row in rows:
            file = dict(zip(self.names, row))
            # Readers that list the folder never see half a file, nor two after a task ran twice.
            part = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(bytes(file["content"] or b""))
            store.move(part, f"{folder}/{file['file_name']}")
        return WriterCommitMessage()


class RawFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "raw_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("raw files are only added to a folder: use mode('append')")
        return RawFileWriter(self.options["path"], schema.names)


def write_raw_files(files: DataFrame, folder: str) -> None:
    """Writes each row's ``content`` as a file named ``file_name`` into ``folder``."""
    files.sparkSession.dataSource.register(RawFiles)
    files.select("file_name", "content").write.format("raw_files").mode("append").save(folder)
