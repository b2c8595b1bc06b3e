"""Readers for review CSV data, from a landing folder or from file contents stored in a column.

Both use the same format. The header and empty lines are skipped, and fields are mapped by position without trimming.
Lines end in LF or CRLF. A quote starts a quoted field only at the start of the field and is literal elsewhere;
backslashes are always literal. A quoted field may contain commas, line breaks and doubled quotes. The same rule
determines record boundaries regardless of file size, and a single parser then splits each record into fields.

Both readers return ``file_name``, the named fields and ``malformed_record``, which is null for a valid record. For a
record with too few or too many fields, it contains the raw text and the fields are null. An unclosed quote turns the
rest of the file into one record; if that exceeds ``MAX_RECORD_BYTES``, it is returned as malformed fragments.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.membership import is_in
from casemart.model import REVIEW_FIELDS, string_columns_ddl
from casemart.operators.lookup import lookup_join
from casemart.runtime import materialize, get_conf_bytes, repartition_if_small
from casemart.sources.folders import literal_path

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "")

CORRUPT_RECORD_COLUMN = "malformed_record"

# File contents above this size are parsed across multiple tasks.
LARGE_CONTENT_BYTES = 4 << 20

# Maximum size of a record, or of an unsplit file, that a single task may hold.
MAX_RECORD_BYTES = 32 << 20

# Maximum number of files to filter with an explicit list of names, since the list is sent to every task.
MAX_LISTED_FILES = 10_000

_RECORD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Match a field, a record within a whole file, and a line that starts outside quotes but ends inside them.
_FIELD_PATTERN = r'(?:"(?:[^"\n]++|""|\n(?!\z))*+"?+)?+[^,\n]*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_PLAIN_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]*\.csv\z"
_ESCAPED_NAME_PATTERN = r"\Abase64~(.*)\.csv\z"


class CsvFolder:
    """A snapshot of the CSV files in a folder, taken on first access."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[str] = REVIEW_FIELDS
    ):
        self.spark = spark
        self.fields = fields
        self._path = literal_path(path)

    @cached_property
    def files(self) -> DataFrame:
        """The ``file_name``, ``length`` and ``modified`` time of each non-empty file, listed without opening it."""
        return self._listing()

    def read(self, names: DataFrame | None = None) -> DataFrame:
        """Read each ``file_name`` in ``names``, or all files, into records with a ``row_id``, distributed across tasks.

        A file too large for one task is read as lines in parallel, and the lines are then reassembled into records.
        """
        max_task_bytes = min(
            get_conf_bytes(self.spark, "spark.sql.files.maxPartitionBytes"),
            MAX_RECORD_BYTES,
        )
        selected_files = (
            self.files
            if names is None
            else self.files.join(names, "file_name", "left_semi")
        )
        file_count, total_bytes, max_file_bytes, min_modified = selected_files.agg(
            F.count("*"),
            *(
                F.zeroifnull(stat)
                for stat in (F.sum("length"), F.max("length"), F.min("modified"))
            ),
        ).first()

        file_contents = self.spark.read.text(self._path, wholetext=True)
        file_filter = F.unix_micros("_metadata.file_modification_time") >= min_modified
        if file_count <= MAX_LISTED_FILES:
            file_filter = is_in(
                "file_name",
                [name for (name,) in selected_files.select("file_name").collect()],
            )
        is_small = F.col("_metadata.file_size") <= max_task_bytes

        records = _split_records(
            file_contents.withColumn("file_name", _file_name()).filter(
                file_filter & is_small
            ),
            "value",
        )
        # Assign IDs before any shuffle so they stay the same when a lost task is retried.
        records = records.drop("position").withColumn(
            "row_id", 2 * F.monotonically_increasing_id()
        )
        records = _parse_records(records, self.fields)
        if max_file_bytes > max_task_bytes:
            lines = self.spark.read.text(self._path, lineSep="\n").withColumn(
                "file_name", _file_name()
            )
            records = records.unionByName(
                _assemble_records_from_lines(
                    lines.filter(file_filter & ~is_small), self.fields
                )
            )

        # Above the list limit, files are filtered by modification time. Join only if unselected files also pass.
        if (
            file_count > MAX_LISTED_FILES
            and self._listing().filter(F.col("modified") >= min_modified).count()
            > file_count
        ):
            records = lookup_join(
                records, materialize(selected_files.select("file_name")), ["file_name"]
            )
        records = records.select(
            "file_name", *self.fields, CORRUPT_RECORD_COLUMN, "row_id"
        )
        cores = self.spark.sparkContext.defaultParallelism
        return (
            records.repartition(cores, "row_id")
            if min(max_file_bytes, max_task_bytes) * cores > total_bytes
            else records
        )

    def _listing(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").load(self._path)
        # Coalesce because Spark plans a task for every few files, even though their contents are not read.
        listing = listing.coalesce(2 * self.spark.sparkContext.defaultParallelism)
        return listing.select(
            _file_name(), "length", F.unix_micros("modificationTime").alias("modified")
        )


def parse_csv(files: DataFrame, fields: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """Parse whole files, given as rows of ``file_name`` and ``content``, into records.

    A large file is split into records within its current partition; these are then repartitioned for parallel parsing.
    """
    is_large = F.octet_length("content") > LARGE_CONTENT_BYTES
    small_file_records = _split_records(
        repartition_if_small(files.filter(~is_large)), "content"
    )
    large_file_records = _split_records(files.filter(is_large), "content").repartition(
        "file_name", "position"
    )
    return _parse_records(
        small_file_records.union(large_file_records).drop("position"), fields
    )


def escape_file_name(file_name: Column) -> Column:
    """Escape a file name so Spark finds the file and reads it as plain text; :class:`CsvFolder` unescapes it.

    Spark ignores names that start with ``_`` or ``.``, decompresses ``.gz`` and cannot open a name containing ``:``.
    """
    encoded = F.translate(F.base64(file_name.cast("binary")), "+/\r\n", "-_")
    return F.when(file_name.rlike(_PLAIN_NAME_PATTERN), file_name).otherwise(
        F.format_string("base64~%s.csv", encoded)
    )


def _split_records(files: DataFrame, content: str) -> DataFrame:
    exploded = F.posexplode_outer(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)
    ).alias("position", "record")
    return files.select("file_name", exploded).filter("position > 0")


def _assemble_records_from_lines(
    raw_lines: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Assemble lines into parsed records per file block, after determining whether each block starts inside quotes."""
    has_quote = F.col("value").contains('"')
    lines = raw_lines.select(
        "file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        F.col("value").isin("", "\r").alias("blank"),
        (has_quote & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (
            ~has_quote | F.concat(F.lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays_open"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_window = Window.partitionBy("file_name", "block").orderBy("place")
    blocks = (
        _accumulate_quote_state(lines, block_window)
        .groupBy("file_name", "block")
        .agg(
            *(F.max_by(name, "place").alias(name) for name in ("opens", "stays_open")),
            F.min("blank").alias("blank"),
        )
    )
    blocks = _accumulate_quote_state(blocks, file_window).select(
        "file_name",
        "block",
        F.lag("opens", default=False).over(file_window).alias("begins_open"),
        (F.count_if(~F.col("blank")).over(file_window) == 1).alias("has_header"),
    )

    ends_in_quotes = F.when(F.col("begins_open"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    fragments = materialize(
        _accumulate_quote_state(
            lines.join(materialize(blocks), ["file_name", "block"]), block_window
        )
        .withColumn(
            "continues",
            F.coalesce(F.lag(ends_in_quotes).over(block_window), "begins_open"),
        )
        .filter("continues OR NOT blank")
        .withColumn("piece", F.count_if(~F.col("continues")).over(block_window))
        .groupBy("file_name", "block", "piece")
        .agg(
            _concat_lines("place"),
            (2 * F.min("place") + 1).alias("row_id"),
            ((F.col("piece") > 0) & ~F.max_by(ends_in_quotes, "place")).alias("whole"),
            ((F.col("piece") == 1) & F.max("has_header")).alias("is_header"),
        )
        .withColumns(
            {"place": F.struct("block", "piece"), "bytes": F.octet_length("text")}
        )
    )
    # Only the first and last fragments of a block can belong to a record that crosses a block boundary.
    partial_records = fragments.filter("NOT whole")
    numbered = partial_records.withColumn(
        "record_no", F.count_if(F.col("piece") > 0).over(file_window.orderBy("place"))
    )
    record_bytes = F.sum("bytes").over(Window.partitionBy("file_name", "record_no"))
    size_flags = numbered.select(
        "row_id", "record_no", (record_bytes > MAX_RECORD_BYTES).alias("endless")
    )
    partial_records = partial_records.join(materialize(size_flags), "row_id")
    reassembled = (
        partial_records.filter("NOT endless")
        .groupBy("file_name", "record_no")
        .agg(
            _concat_lines("place"),
            F.max("is_header").alias("is_header"),
            F.min("row_id").alias("row_id"),
        )
    )

    records = (
        fragments.filter("whole")
        .unionByName(reassembled, allowMissingColumns=True)
        .filter("NOT is_header")
    )
    oversized = partial_records.filter("endless").select(
        "file_name", "row_id", F.col("text").alias(CORRUPT_RECORD_COLUMN)
    )
    parsed = _parse_records(
        records.select("file_name", "row_id", F.col("text").alias("record")), fields
    )
    return parsed.unionByName(oversized, allowMissingColumns=True)


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-segment flags to cumulative flags over ``window``.

    The flags indicate whether a text segment ends inside quotes when it starts outside or inside them, respectively.
    Each segment therefore toggles, preserves or sets the quote state, so the current state follows from the last
    segment that set it and the number of toggles since.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggled = F.col("swapped")
    base_state = F.last(
        F.when(opens == stays_open, opens != toggled), ignorenulls=True
    ).over(window)
    initial_states = {"opens": False, "stays_open": True}
    return (
        segments.withColumn(
            "swapped", F.count_if(opens & ~stays_open).over(window) % 2 == 1
        )
        .withColumn("fixed", base_state)
        .withColumns(
            {
                name: F.coalesce("fixed", F.lit(state)) != toggled
                for name, state in initial_states.items()
            }
        )
    )


def _parse_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = F.from_csv(
        _strip_carriage_return("record"),
        string_columns_ddl([*fields, CORRUPT_RECORD_COLUMN]),
        _RECORD_OPTIONS,
    )
    # Expand the struct with a generator so each record is parsed once and in full, whichever fields are used later.
    return _normalize_nulls(
        records.select("*", F.inline(F.array(parsed))).drop("record"), fields
    )


def _normalize_nulls(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    is_valid = F.isnull(CORRUPT_RECORD_COLUMN)
    return records.withColumns(
        {
            field: F.when(is_valid & ~is_in(field, NULL_TOKENS), F.col(field))
            for field in fields
        }
    )


def _file_name() -> Column:
    stored_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    decoded = F.try_to_binary(
        F.translate(
            F.regexp_extract(stored_name, _ESCAPED_NAME_PATTERN, 1), "-_", "+/"
        ),
        F.lit("base64"),
    )
    return F.coalesce(
        F.when(stored_name.rlike(_ESCAPED_NAME_PATTERN), decoded.cast("string")),
        stored_name,
    ).alias("file_name")


def _strip_carriage_return(text: str) -> Column:
    return F.when(
        F.col(text).endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(F.col(text))


def _concat_lines(order_column: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_column, "text")))["text"], "\n"
    ).alias("text")
