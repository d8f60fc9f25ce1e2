"""Parse deliveries with format drift and normalize their lines to the current layout.

The format is detected per file by aggregating over its lines: the encoding from its bytes, and the separator and
columns from its header or, if it has none, its first data line. Nothing is inferred that could cause data loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.bronze.lines import with_rejection_reason
from erario.functions.delimited import TAB, null_if_missing, split_fields
from erario.functions.text import normalize_name, without
from erario.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT, CURRENT_TO_LEGACY_COLUMN
from erario.session import materialize_with_size
from erario.sources.deliveries import ENCODING, join_file_metadata, strip_bom

BEFORE_HEADER = "before_header"
MISSING_COLUMNS = "missing_columns"

# Candidate separators, most likely first.
SEPARATORS = (TAB, ";", "|", ",")
# A line with at least this many known column names is treated as a header.
MIN_HEADER_NAMES = 2

_FIELDS = CURRENT_LAYOUT.fields
_KNOWN_NAMES = [*_FIELDS, *CURRENT_TO_LEGACY_COLUMN.values()]
_FIELD_START = rf'(?:^|[{"".join(SEPARATORS)}])[" ]*+'
_HEADER_LINE_PATTERN = rf"(?iu)(?:{_FIELD_START}(?:m[eê]s|[oó]rg[aã]o|valor|restos)[ _].*){{{MIN_HEADER_NAMES}}}"
_DATA_LINE_PATTERN = (
    rf'{_FIELD_START}\w{{1,3}}/\d{{2,4}}[" ]*+(?:[{"".join(SEPARATORS)}]|\z)'
)
# An incomplete UTF-8 sequence, decoded as Latin-1, at the end of a truncated line.
_TRUNCATED_UTF8_PATTERN = r"[\xC2-\xF4][\x80-\xBF]{0,2}\z"
_WORKING_COLUMNS = (
    "separator",
    "header_no",
    "width",
    "places",
    "is_complete",
    "fields",
    "is_utf8",
    "cr_only",
)


def read_repaired_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like ``read_lines``, but detect each file's format and list the fixes applied in ``repairs``.

    The repairs are 'encoding' (UTF-8), 'line_ends' (CR only), 'separator', 'no_header', 'late_header' (after title
    or blank lines) and 'columns' (reordered, added, renamed in place, or in the legacy layout). Lines before the
    header are rejected, as is every line of a file with a missing column, which would otherwise load as null.
    """
    lines = materialize_with_size(_decode_lines(lines))
    data_lines = join_file_metadata(lines, _detect_formats(lines)).filter(
        F.col("line_no") != F.col("header_no")
    )
    fields = F.col("fields")
    values = {
        name: null_if_missing(F.get(fields, F.col("places")[n]))
        for n, name in enumerate(_FIELDS)
    }
    parsed = data_lines.withColumn(
        "fields", split_fields(F.col("line"), F.col("separator"))
    ).withColumns(values)
    layout_error = F.when(F.col("line_no") < F.col("header_no"), BEFORE_HEADER).when(
        ~F.col("is_complete"), MISSING_COLUMNS
    )
    validated = with_rejection_reason(
        parsed,
        CURRENT_LAYOUT,
        F.size(fields) == F.col("width"),
        fields.isNotNull(),
        layout_error,
    )
    return validated.drop(*_WORKING_COLUMNS)


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode lines using each file's detected encoding, splitting on CR in files with CR-only line endings."""
    line = F.col("line")
    is_first = F.col("line_no") == 1

    def as_utf8(text: Column) -> Column:
        return F.encode(text, ENCODING).cast("string")

    def has_multibyte_utf8(text: Column) -> Column:
        return (F.octet_length(text) > F.length(text)) & F.is_valid_utf8(as_utf8(text))

    stripped = F.regexp_replace(line, _TRUNCATED_UTF8_PATTERN, "")
    is_utf8 = F.bool_or(
        has_multibyte_utf8(line) | has_multibyte_utf8(stripped)
    ) & F.bool_and(F.is_valid_utf8(as_utf8(stripped)))
    files = lines.groupBy("file_id").agg(
        (is_utf8 | F.bool_or(is_first & (strip_bom(line) != line))).alias("is_utf8"),
        F.bool_and(is_first & line.contains("\r")).alias("cr_only"),
    )
    without_bom = F.when(is_first, strip_bom(line)).otherwise(line)
    parts = F.when(F.col("cr_only"), F.split(line, "\r")).otherwise(F.array(line))
    return (
        join_file_metadata(lines, files)
        .withColumn(
            "line",
            F.when(F.col("is_utf8"), F.make_valid_utf8(as_utf8(without_bom))).otherwise(
                line
            ),
        )
        .select("*", F.posexplode(parts).alias("place", "part"))
        .withColumns(
            {"line_no": F.col("line_no") + F.col("place"), "line": F.col("part")}
        )
        .filter(line != "")
        .drop("place", "part")
    )


def _detect_formats(lines: DataFrame) -> DataFrame:
    """Detect each file's separator, header line number (0 if none), field count and expected field positions."""
    line = F.col("line")
    names = F.col("names")
    columns = F.col("columns")
    is_header_or_data = _detect_separator(line).isNotNull() & (
        line.rlike(_DATA_LINE_PATTERN) | line.rlike(_HEADER_LINE_PATTERN)
    )
    files = (
        lines.groupBy("file_id", "is_utf8", "cr_only")
        .agg(
            F.min(F.when(is_header_or_data, F.struct("line_no", "line"))).alias(
                "telling"
            )
        )
        .withColumn(
            "separator",
            F.coalesce(_detect_separator(F.col("telling.line")), F.lit(TAB)),
        )
        .withColumn(
            "names",
            F.transform(
                split_fields(F.col("telling.line"), F.col("separator")),
                _normalize_column_name,
            ),
        )
    )
    has_header = (
        F.size(F.array_intersect(names, F.lit(_KNOWN_NAMES))) >= MIN_HEADER_NAMES
    )
    current_names = F.lit(list(_FIELDS))
    legacy_names = F.lit(list(LEGACY_LAYOUT.fields))
    matches_or_unknown = F.zip_with(
        names,
        current_names,
        lambda name, expected: (name == expected) | ~name.isin(_KNOWN_NAMES),
    )
    only_renamed = (F.size(names) == len(_FIELDS)) & F.array_min(matches_or_unknown)
    resolved_names = (
        F.when(has_header & ~only_renamed, names)
        .when(F.size(names) == F.size(legacy_names), legacy_names)
        .otherwise(current_names)
    )
    repairs = {
        "encoding": F.col("is_utf8"),
        "line_ends": F.col("cr_only"),
        "separator": F.col("separator") != TAB,
        "no_header": F.col("header_no") == 0,
        "late_header": F.col("header_no") > 1,
        "columns": F.when(has_header, names).otherwise(columns) != current_names,
    }
    field_indices = F.array(*map(_field_index, _FIELDS))
    header_no = F.when(has_header, F.col("telling.line_no")).otherwise(0)
    return files.withColumns(
        {"header_no": header_no, "columns": resolved_names}
    ).select(
        "file_id",
        "separator",
        "header_no",
        F.size(columns).alias("width"),
        field_indices.alias("places"),
        # The legacy layout is safe to accept: its rows have no code, so they never match a stored row.
        (
            F.forall(field_indices, F.isnotnull)
            | (F.sort_array(columns) == F.sort_array(legacy_names))
        ).alias("is_complete"),
        F.concat_ws(
            ",", *(F.when(needed, name) for name, needed in repairs.items())
        ).alias("repairs"),
    )


def _detect_separator(line: Column) -> Column:
    """Return the first separator frequent enough to roughly fit a known layout, or null if there is none."""
    min_separators = len(LEGACY_LAYOUT.fields) - 2
    return F.coalesce(
        *(
            F.when(F.length(line) - F.length(without(line, sep)) >= min_separators, sep)
            for sep in SEPARATORS
        )
    )


def _normalize_column_name(name: Column) -> Column:
    return F.translate(normalize_name(name), " ", "_")


def _field_index(field: str) -> Column:
    """Return a field's zero-based index in the file's columns, by current or legacy name, or null if absent."""
    positions = [
        F.nullifzero(F.array_position("columns", name))
        for name in (field, CURRENT_TO_LEGACY_COLUMN.get(field, field))
    ]
    return (F.coalesce(*positions) - 1).cast("int")
