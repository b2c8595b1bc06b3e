"""Multi-member gzip files that tasks write to shared storage and read by byte range."""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.sources.folders import Folder

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


class GzipMemberStore:
    """A folder that PyArrow can access from every executor: on a shared mount, HDFS, S3, GCS or Azure."""

    def __init__(self, spark: SparkSession, folder: str):
        uri = re.sub(r"\As3[an]:", "s3:", Folder(spark, folder).path)
        self.files, self.path = FileSystem.from_uri(quote(uri, safe=":/@"))


class GzipMemberWriter:
    """Writes a multi-member gzip file, which any gzip reader can read as a single stream.

    Data goes to a hidden temporary file that is renamed to its content hash once complete. A retried task therefore
    never publishes a partial file and, given the same rows, does not create a duplicate.
    """

    def __init__(self, store: GzipMemberStore):
        store.files.create_dir(store.path)
        self._store = store
        self._hidden = f"{store.path}/.{uuid.uuid4().hex}"
        self._stream = store.files.open_output_stream(
            self._hidden, compression=None, buffer_size=1 << 20
        )
        self._content = hashlib.sha1()
        self.size = 0

    def append(self, member: bytes) -> tuple[int, int]:
        """Compress and append ``member``, returning its byte offset and compressed length."""
        compressed = zlib.compress(member, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(compressed)
        self._content.update(compressed)
        self.size += len(compressed)
        return self.size - len(compressed), len(compressed)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus ``suffix``, and return the new name."""
        self._stream.close()
        file_name = self._content.hexdigest() + suffix
        self._store.files.move(self._hidden, f"{self._store.path}/{file_name}")
        return file_name


class GzipMemberReader:
    """Reads gzip members by byte range, keeping the most recently used file open."""

    def __init__(self, store: GzipMemberStore):
        self._store = store
        self._name = None
        self._file = None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        if file_name != self._name:
            self._name, self._file = file_name, self._store.files.open_input_file(
                f"{self._store.path}/{file_name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples, for per-record file I/O. Input and output use Arrow batches.

    Only the last column of ``schema`` may contain large values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(results: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*results, strict=True)], schema=arrow_schema
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, buffer_bytes = [], 0
        for result in func(input_rows):
            buffer.append(result)
            buffer_bytes += sys.getsizeof(result[-1])
            if len(buffer) == _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                yield to_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_batch(buffer)

    return df.mapInArrow(map_partition, schema)
