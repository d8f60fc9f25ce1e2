"""Inspect staged deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import let
from erario.functions.delimited import TAB
from erario.functions.text import ascii_lower, without
from erario.schemas import CURRENT_LAYOUT, FileLayout
from erario.session import materialize
from erario.sources.deliveries import compute_fingerprints, extract_first_line, has_bom


def build_manifest(deliveries: DataFrame) -> DataFrame:
    """Return each delivery with its size, MD5 digest and status.

    The status is 'new' for the first delivery of a file name, 'repeat' if an earlier delivery had the same
    name and content, and 'replaced' otherwise. The load skips only the repeats.
    """
    files = materialize(
        compute_fingerprints(deliveries, F.md5("conteudo").alias("md5"))
    )
    arrival_order = F.struct("recebido_em", "file_id")
    first_by_content = files.groupBy("arquivo", "checksum").agg(
        F.min(arrival_order).alias("first")
    )
    first_by_name = files.groupBy("arquivo").agg(F.min(arrival_order).alias("first"))
    return (
        files.join(
            first_by_content.select(
                "first.file_id", F.lit("replaced").alias("if_new_content")
            ),
            "file_id",
            "left",
        )
        .join(
            first_by_name.select("first.file_id", F.lit("new").alias("if_new_name")),
            "file_id",
            "left",
        )
        .select(
            "file_id",
            "arquivo",
            "recebido_em",
            "size_bytes",
            "md5",
            F.coalesce("if_new_name", "if_new_content", F.lit("repeat")).alias(
                "status"
            ),
        )
    )


def detect_header_drift(
    deliveries: DataFrame, layout: FileLayout = CURRENT_LAYOUT
) -> DataFrame:
    """Classify each delivery's header against the layout as 'ok', 'reordered', 'changed' or 'empty'.

    The load reads fields by position, so a 'reordered' file silently loads into the wrong columns.
    """
    expected = F.lit(list(layout.fields))
    names = F.col("names")
    missing = F.array_except(expected, names)
    drift_status = (
        F.when(F.size(names) == 0, "empty")
        .when(names == expected, "ok")
        .when(
            (F.size(names) == len(layout.fields)) & (F.size(missing) == 0), "reordered"
        )
        .otherwise("changed")
    )
    return deliveries.withColumn(
        "names", let(extract_first_line(), header_names)
    ).select(
        "file_id",
        has_bom().alias("has_bom"),
        F.size(names).alias("n_columns"),
        F.size(F.filter(names, lambda name: ~name.isin(*layout.fields))).alias(
            "n_unexpected"
        ),
        F.array_join(missing, ",").alias("missing"),
        drift_status.alias("verdict"),
    )


def header_names(header: Column) -> Column:
    """Split a tab-separated header into trimmed, lowercase column names with quotes removed."""
    names = F.transform(
        F.split(ascii_lower(without(header, '"')), TAB), lambda name: F.trim(name)
    )
    return F.when(header == "", F.array()).otherwise(names)
