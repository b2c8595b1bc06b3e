"""Write uploads, stored as rows of ``file_name`` and ``content``, to a landing folder as individual files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.sources.csv_files import escape_file_name
from casemart.sources.folders import Folder


def write_uploads(uploads_df: DataFrame, landing_path: str) -> None:
    """Write each upload to ``landing_path`` from the executors.

    Each file is written under a hidden temporary name and then renamed, so readers never see a partial file. Files
    that already exist, from a duplicate upload or a task retry, are skipped.
    """
    folder = Folder(uploads_df.sparkSession, landing_path)
    files_df = uploads_df.select(
        escape_file_name(F.col("file_name")).alias("name"), "content"
    )
    try:
        fs, path = FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", folder.path), safe=":/@")
        )
        fs.create_dir(path)
    except (pa.ArrowException, OSError):
        _write_through_hadoop(files_df, folder)
    else:
        _write_through_arrow(files_df, fs, path)


def _write_through_arrow(files_df: DataFrame, fs: FileSystem, path: str) -> None:
    """Write each partition's files with PyArrow, without a shuffle."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                if not fs.get_file_info(f"{path}/{name}").is_file:
                    temp_path = f"{path}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as out:
                        out.write(content.as_buffer())
                    fs.move(temp_path, f"{path}/{name}")
        yield from ()

    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_through_hadoop(files_df: DataFrame, folder: Folder) -> None:
    """Write files with Spark's text writer, which appends a line feed to each.

    This is the slower fallback for storage that only Spark can access.
    """
    staging_dir = f"_{uuid.uuid4().hex}"
    files_df.dropDuplicates(["name"]).write.partitionBy("name").text(
        f"{folder.path}/{staging_dir}", compression="none"
    )
    existing_names = set(folder.find("*"))
    for staged_path in folder.find(f"{staging_dir}/name=*/part-*"):
        name = unquote(staged_path.split("/")[1].removeprefix("name="))
        if name not in existing_names:
            folder.rename(staged_path, name)
