"""Read delivered files as numbered lines, from either a landing folder or a table with a binary column.

Lines are terminated by LF or end of file, and one trailing CR is stripped. Line numbers start at 1 and are assigned
before empty lines are dropped. Decoding uses ISO-8859-1, which is lossless, so readers can still apply another encoding.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.columns import let
from erario.functions.text import without
from erario.operators.lookup import join_lookup
from erario.session import broadcast_if_small, materialize, materialize_with_size

ENCODING = "ISO-8859-1"
UTF8_BOM = b"\xef\xbb\xbf"
ARRIVAL_COLUMNS = ("file_id", "arquivo", "recebido_em")
CHUNK_BYTES = 1 << 17


class DeliveryContents(NamedTuple):
    """File metadata (``ARRIVAL_COLUMNS``, size_bytes, checksum) and lines (file_id, arquivo, line_no, line)."""

    files: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class DeliveryTable:
    """Delivery source backed by a table with ``ARRIVAL_COLUMNS`` and the binary column ``conteudo``."""

    rows: DataFrame

    def arrivals(self) -> DataFrame:
        return self.rows.select(*ARRIVAL_COLUMNS)

    def open(self, predicate: Column) -> DeliveryContents:
        df = self.rows.filter(predicate)
        return DeliveryContents(
            materialize(compute_fingerprints(df)),
            split_numbered_lines(df.select("file_id", "arquivo", "conteudo")),
        )


@dataclass(frozen=True)
class LandingFolder:
    """Delivery source backed by a folder's non-empty files. Modification time is used as the arrival time."""

    spark: SparkSession
    path: str
    pattern: str = "*"

    def arrivals(self) -> DataFrame:
        return self._scan("binaryFile").select(*ARRIVAL_COLUMNS)

    def open(self, predicate: Column) -> DeliveryContents:
        """Read the files matching ``predicate`` once, in input splits, so no file is too large for a task.

        A line number is the line's position in its split plus the line count of the preceding splits. The checksum
        combines the hashes of the numbered lines, so it is independent of split boundaries.
        """
        # List first, so a file that arrives or changes before the scan is deferred to the next load, not treated as empty.
        listing_df = self.arrivals()
        text_df = self._scan("text").filter(predicate)
        line = F.decode(F.col("value").cast("binary"), ENCODING)
        position = F.monotonically_increasing_id()
        decoded_df = materialize_with_size(
            text_df.select(
                *ARRIVAL_COLUMNS, "split", position.alias("place"), line.alias("line")
            )
        )
        splits_df = decoded_df.groupBy("file_id", "split").agg(
            F.count("*").alias("lines"), F.max("place").alias("last")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("split")
        )
        offsets_df = materialize_with_size(
            splits_df.select(
                "file_id", "split", (last_line_no - F.col("last")).alias("shift")
            )
        )
        joined_df = decoded_df.join(
            broadcast_if_small(offsets_df, offsets_df.count()), ["file_id", "split"]
        )
        lines_df = joined_df.withColumn("line_no", F.col("place") + F.col("shift"))

        checksum_parts = (
            F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in range(2)
        )
        file_stats_df = lines_df.groupBy("file_id").agg(
            F.sum(F.length("line") + 1).alias("size_bytes"),
            F.format_string("%016x%016x", *checksum_parts).alias("checksum"),
        )
        files_df = (
            listing_df.filter(predicate)
            .join(file_stats_df, "file_id", "left")
            .fillna({"size_bytes": 0, "checksum": ""})
        )
        return DeliveryContents(
            materialize(files_df),
            _clean_lines(lines_df.select("file_id", "arquivo", "line_no", "line")),
        )

    def _scan(self, file_format: str) -> DataFrame:
        files_df = self.spark.read.load(
            self.path, file_format, pathGlobFilter=self.pattern, lineSep="\n"
        )
        # File names are percent-encoded with literal plus signs, which url_decode would turn into spaces.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        return files_df.select(
            "*",
            F.xxhash64(
                *(
                    f"_metadata.file_{part}"
                    for part in ("path", "modification_time", "size")
                )
            ).alias("file_id"),
            file_name.alias("arquivo"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("recebido_em"),
            F.col("_metadata.file_block_start").alias("split"),
        )


DeliverySource = DeliveryTable | LandingFolder


def compute_fingerprints(deliveries_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each delivery with its size and checksum instead of its binary content."""
    size = F.length("conteudo").cast("long").alias("size_bytes")
    checksum = F.sha2("conteudo", 256).alias("checksum")
    return deliveries_df.select(*ARRIVAL_COLUMNS, size, checksum, *extra_columns)


def deduplicate_deliveries(
    files_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Return the earliest delivery per file name and checksum, excluding those already in ``previous_df``."""
    flagged_df = files_df.withColumn("known", F.lit(False))
    if previous_df is not None:
        flagged_df = flagged_df.unionByName(
            previous_df.select(*files_df.columns, F.lit(True).alias("known"))
        )
    earliest = F.min(F.struct("recebido_em", "file_id", "size_bytes")).alias("earliest")
    deduplicated_df = flagged_df.groupBy("arquivo", "checksum").agg(
        earliest, F.max("known").alias("known")
    )
    return deduplicated_df.filter(~F.col("known")).select("earliest.*")


def has_bom() -> Column:
    return F.substring("conteudo", 1, len(UTF8_BOM)) == F.lit(UTF8_BOM)


def strip_bom(line: Column | str) -> Column:
    return F.regexp_replace(line, f"^{UTF8_BOM.decode(ENCODING)}", "")


def extract_first_line() -> Column:
    """Return the first line of ``conteudo`` without its BOM. Only the first chunk is decoded if it contains an LF."""
    first_chunk = F.decode(F.substring("conteudo", 1, CHUNK_BYTES), ENCODING)
    text = F.when(first_chunk.contains("\n"), first_chunk).otherwise(
        F.decode("conteudo", ENCODING)
    )
    return strip_bom(_strip_trailing_cr(F.substring_index(text, "\n", 1)))


def split_numbered_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode ``conteudo`` into one (line_no, line) row per line, passing other columns through.

    The content is split into chunks at line boundaries and repartitioned before decoding, so a single
    large delivery does not cause skew.
    """
    passthrough_columns = [
        column for column in deliveries_df.columns if column != "conteudo"
    ]
    return _clean_lines(
        deliveries_df.select(
            *passthrough_columns, F.inline(let(F.col("conteudo"), _split_into_chunks))
        )
        .repartition("file_id", "lines_before")
        .select(
            "*",
            F.posexplode(F.split(F.decode("piece", ENCODING), "\n")).alias(
                "place", "line"
            ),
        )
        .select(
            *passthrough_columns,
            (F.col("lines_before").cast("long") + F.col("place") + 1).alias("line_no"),
            "line",
        )
    )


def join_file_metadata(lines_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join lines to ``metadata_df`` on file_id, dropping lines from unmatched files."""
    return join_lookup(lines_df, materialize_with_size(metadata_df), ["file_id"])


def _split_into_chunks(content: Column) -> Column:
    """Return an array of (lines_before, piece), splitting after the last LF, if any, in each CHUNK_BYTES block."""

    def make_boundary(offset: Column, line_count: Column) -> Column:
        return F.struct(offset.alias("at"), line_count.alias("lines"))

    def find_last_boundary(block: Column, start: Column) -> Column:
        partial_line_length = F.length(F.substring_index(block, "\n", -1))
        return make_boundary(
            start + CHUNK_BYTES - partial_line_length,
            CHUNK_BYTES - F.length(without(block, "\n")),
        )

    def scan_block(start: Column) -> Column:
        block = F.decode(F.substring(content, start + 1, CHUNK_BYTES), ENCODING)
        return let(block, lambda decoded: find_last_boundary(decoded, start))

    def accumulate_line_counts(acc: Column, boundary: Column) -> Column:
        return F.array_append(
            acc,
            make_boundary(
                boundary["at"], F.element_at(acc, -1)["lines"] + boundary["lines"]
            ),
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        def extract_chunk(start: Column, index: Column) -> Column:
            size = (
                F.coalesce(F.get(boundaries, index + 1)["at"], F.length(content))
                - start["at"]
            )
            data = F.substring(content, start["at"] + 1, size)
            return F.struct(start["lines"].alias("lines_before"), data.alias("piece"))

        return F.transform(boundaries, extract_chunk)

    block_starts = F.sequence(F.lit(0), F.length(content), F.lit(CHUNK_BYTES))
    candidates = F.transform(
        F.filter(block_starts, lambda start: start < F.length(content) - CHUNK_BYTES),
        scan_block,
    )
    valid_boundaries = F.filter(candidates, lambda candidate: candidate["lines"] > 0)
    return let(
        F.aggregate(
            valid_boundaries,
            F.array(make_boundary(F.lit(0), F.lit(0))),
            accumulate_line_counts,
        ),
        split_at_boundaries,
    )


def _clean_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~F.col("line").isin("", "\r")).withColumn(
        "line", _strip_trailing_cr(F.col("line"))
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
