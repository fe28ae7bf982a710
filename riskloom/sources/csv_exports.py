"""Read CSV exports in which each file has its own header.

Files are read as splittable text, so a large file is spread over many tasks. Multiline records are
not supported. Lines are joined to their file's header map-side, without being copied or shuffled.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions import csv_fields
from riskloom.functions.columns import with_pushdown_barrier
from riskloom.functions.times import parse_with_formats
from riskloom.operators.joins import Lookup
from riskloom.schema import (
    CUSTOMER_ID_COL,
    TIME_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_TYPES,
    VALUE_COL,
    InputError,
)
from riskloom.sources.files import Folder
from riskloom.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Ordered from narrowest to widest; a column's type is the widest type among its values.
INFERRED_TYPES = ("empty", "integer", "float", "text")
# A carriage return is part of the line ending only when it directly precedes this separator (CRLF).
LINE_BREAK = "\n"
REJECTED_VALUES_COL = "_rejected_values"
MAX_EXTRA_COLUMNS = 5_000
# At 24 bytes per file this covers ten million files, more than Spark lists for one read in practice.
_MAX_BROADCAST_BYTES = 256 << 20


@dataclass(frozen=True)
class ExportFormat:
    """Parsing options for exports that differ from the default format.

    IDs are ``bigint`` or ``string``. ``time_layouts`` are fallback formats, such as ``DD/MM/YYYY hh:mm``,
    for non-standard timestamps. ``text_columns`` are added to the declared schema, so they are null
    where absent. A ``lossless`` load also keeps all unknown columns as strings, and stores values
    that failed to cast in ``REJECTED_VALUES_COL``.
    """

    id_type: str = "bigint"
    time_layouts: Sequence[str] = ()
    text_columns: Sequence[str] = ()
    lossless: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The columns to load and their types. ``Value`` is excluded because it duplicates the amount."""
        default_types = {
            name: data_type
            for name, data_type in TRANSACTION_TYPES.items()
            if name != VALUE_COL
        }
        return (
            default_types
            | dict.fromkeys([TRANSACTION_ID_COL, CUSTOMER_ID_COL], self.id_type)
            | dict.fromkeys(self.text_columns, "string")
        )

    def typed(self, name: str, text: Column) -> Column:
        """Cast a raw field to the named column's type, returning null if the cast fails."""
        if name == TIME_COL:
            return parse_with_formats(text, self.time_layouts)
        return csv_fields.cast_field(text, self.types[name])


class CsvExports:
    """Parses a set of CSV files, using the first line of each file as its header.

    Each line after the header is blank, malformed (broken quoting or more fields than the header) or
    a valid record. Short records are padded with nulls. The ``file`` column holds the source file's URI.
    """

    def __init__(
        self,
        text: DataFrame,
        export_format: ExportFormat = ExportFormat(),
        skipped: Sequence[str] = (),
    ):
        """``text`` must come directly from Spark's text source, split on ``LINE_BREAK``, with its ``_metadata``."""
        self.skipped = list(skipped)
        self._format = export_format
        lines = text.selectExpr(
            "_metadata.file_path AS file",
            "xxhash64(_metadata.file_path) AS file_key",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_id",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        )
        first_blocks = lines.filter("block = 0").groupBy("file_key", "file")
        headers = first_blocks.agg(F.expr("min_by(line_text, line_id) AS header"))
        layout_columns = {
            "layout": F.xxhash64("header"),
            "names": F.coalesce(csv_fields.fields(F.col("header")), F.array()),
        }
        self._files = checkpoint(headers.withColumns(layout_columns))
        position_exprs = (
            f"int(array_position(names, '{name}')) - 1 AS `at_{name}`"
            for name in export_format.types
        )
        layouts = (
            self._files.select("layout", "header", "names")
            .distinct()
            .selectExpr("*", *position_exprs)
        )
        file_layout_lookup, layouts = run_concurrently(
            text.sparkSession,
            lambda: Lookup(
                self._files.select("file_key", "layout"),
                ["file_key"],
                _MAX_BROADCAST_BYTES,
            ),
            lambda: Lookup(layouts, ["layout"], _MAX_BROADCAST_BYTES),
        )
        lines = layouts.join(file_layout_lookup.join(lines))

        # Line IDs are not stable across scans, so headers are matched by text. Later duplicates of a header are records.
        with_field_counts = lines.withColumn(
            "field_count",
            with_pushdown_barrier(csv_fields.field_count(F.col("line_text"))),
        )
        header_or_invalid = with_field_counts.filter(
            "line_text = header OR NOT coalesce(field_count BETWEEN 1 AND size(names), false)"
        )
        self._unusual = checkpoint(
            header_or_invalid.select(
                "file", "file_key", "layout", "line_text", "field_count", "header"
            )
        )
        duplicate_headers = (
            self._unusual.filter("line_text = header")
            .groupBy("file", "file_key", "layout")
            .count()
        )
        duplicate_headers = duplicate_headers.filter("count > 1").selectExpr(
            "*", "0L AS block", "explode(sequence(2L, count)) AS line_id"
        )
        duplicate_headers = layouts.join(duplicate_headers.drop("count")).withColumn(
            "line_text", F.col("header")
        )
        self._body = lines.filter("line_text != header").unionByName(duplicate_headers)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        export_format: ExportFormat = ExportFormat(),
    ) -> CsvExports:
        """Read one file, or a folder recursively. Files found by ``find_skipped_exports`` are listed in ``skipped``."""
        skipped = find_skipped_exports(spark, path)
        return cls(
            spark.read.text(path, lineSep=LINE_BREAK, recursiveFileLookup=True),
            export_format,
            skipped,
        )

    def files(self) -> DataFrame:
        """Return each ``file`` with the column ``names`` from its header."""
        return self._files.select("file", "names")

    def transactions(
        self, first: int | None = None, with_file: bool = False
    ) -> DataFrame:
        """Parse records into typed transactions, matching columns by header name. Failed casts become null.

        For previews, ``first`` limits the result to that many records, ordered by file and line.
        """
        column_types = self._format.types
        raw_df = self._split(first).selectExpr(
            "*",
            *(f"get(fields, `at_{name}`) AS `text_{name}`" for name in column_types),
        )
        raw_columns = {name: F.col(f"`text_{name}`") for name in column_types}
        columns = {"file": F.col("file")} if with_file else {}
        columns |= {
            name: self._format.typed(name, text) for name, text in raw_columns.items()
        }
        if self._format.lossless:
            rejected_values = [
                F.when(columns[name].isNull(), csv_fields.present_text(text))
                for name, text in raw_columns.items()
            ]
            rejected_by_column = F.map_from_arrays(
                F.lit(list(raw_columns)), F.array(*rejected_values)
            )
            columns[REJECTED_VALUES_COL] = F.map_filter(
                rejected_by_column, lambda _, text: text.isNotNull()
            )
            for name in self._extra_names():
                position = F.array_position("names", name).cast("int") - 1
                columns[_unique_column_name(name, columns)] = F.get("fields", position)
        return raw_df.select(*(column.alias(name) for name, column in columns.items()))

    def malformed(self) -> DataFrame:
        """Return ``file``, ``line_text`` and ``reason`` for each line that cannot be parsed as a record."""
        return self._unusual.filter(
            "line_text != header AND NOT field_count <=> 0"
        ).selectExpr(
            "file",
            "line_text",
            "if(field_count IS NULL, 'broken_quoting', 'extra_fields') AS reason",
        )

    def blank(self) -> DataFrame:
        """Return the ``file`` of each line that is empty or contains only spaces."""
        return self._unusual.filter("line_text != header AND field_count = 0").select(
            "file"
        )

    def infer_types(self, export: Column | None = None) -> DataFrame:
        """Infer each header column's type and count its non-null values, using all records.

        Results are grouped by file, or by ``export``, an expression over ``file`` that groups the
        part files of one export.
        """
        export = (F.col("file") if export is None else export).alias("export")
        records = self._split().select(export, "fields")
        # posexplode_outer avoids Spark's inferred filter on empty arrays, which would split each line twice more.
        cells = records.select(
            "export", F.posexplode_outer("fields").alias("position", "text")
        )
        text = F.col("text")
        type_rank = (
            F.when(csv_fields.present_text(text).isNull(), 0)
            .when(csv_fields.integer_value(text).isNotNull(), 1)
            .when(csv_fields.decimal_value(text).isNotNull(), 2)
            .otherwise(3)
        )
        column_stats = (
            cells.withColumn("width", type_rank)
            .groupBy("export", "position")
            .agg(
                F.expr("count(*) AS cells"),
                F.expr("count_if(width > 0) AS present"),
                F.expr("max(width) AS width"),
            )
        )
        header_columns = (
            self.files()
            .select(export, F.posexplode("names").alias("position", "column_name"))
            .distinct()
        )
        return (
            header_columns.join(column_stats, ["export", "position"], "left")
            .fillna(0, ["cells", "present", "width"])
            .select(
                "export",
                F.expr("position + 1 AS column_position"),
                "column_name",
                F.get(F.lit(list(INFERRED_TYPES)), "width").alias("inferred_type"),
                # Every record has at least one field, so the largest cell count is the record count.
                F.expr("max(cells) OVER (PARTITION BY export) AS record_count"),
                F.expr("present AS non_null_count"),
            )
        )

    def _split(self, first: int | None = None) -> DataFrame:
        fields = with_pushdown_barrier(csv_fields.fields(F.col("line_text")))
        parsed_lines = self._body.filter("trim(line_text) != ''").withColumn(
            "fields", fields
        )
        records = parsed_lines.filter(
            "fields IS NOT NULL AND size(fields) <= size(names)"
        )
        return (
            records
            if first is None
            else records.orderBy("file", "block", "line_id").limit(first)
        )

    def _extra_names(self) -> list[str]:
        is_unknown = ~F.col("name").isin(*self._format.types, VALUE_COL)
        names_df = self._files.select(F.explode("names").alias("name")).filter(
            is_unknown
        )
        extra_names = sorted(
            name
            for (name,) in names_df.distinct().limit(MAX_EXTRA_COLUMNS + 1).collect()
        )
        if len(extra_names) > MAX_EXTRA_COLUMNS:
            raise InputError(
                f"the exports name over {MAX_EXTRA_COLUMNS} unknown columns; do some lack their header?"
            )
        return extra_names


def find_skipped_exports(spark: SparkSession, path: str) -> list[str]:
    """List and warn about CSV files under a folder that Spark skips because their names start with an underscore."""
    skipped = Folder(spark, path).find("_*.[cC][sS][vV]*")
    if skipped:
        log.warning(
            "%d export(s) cannot be read until they are renamed, such as %s",
            len(skipped),
            skipped[0],
        )
    return skipped


def _unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Add a numeric suffix to the name on collision. A table cannot have two columns that differ only in case."""
    name, existing_lower = name or "unnamed", {
        existing.lower() for existing in existing_names
    }
    candidates = itertools.chain(
        [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in existing_lower
    )
