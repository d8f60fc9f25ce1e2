"""Match query ("wanted") strings to the nearest reference ("known") string by edit distance, without a cross join.

If a reference is split into ``k + 1`` segments, any string within ``k`` edits contains one of them
unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings that
share a segment, and so form a *block*, are compared. Common phrases in names make some blocks oversized.
Two similar strings remain similar when their shared segment is removed, so an oversized block is
stripped of its references' common prefix and split again on the remainder, until it is cheap to compare
or the remainder is too short to split. In the latter case its references differ in only a few characters,
and the one with the smallest name represents all that match a query on the same ones. The result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.lookup import join_lookup
from erario.session import materialize, materialize_with_size

COMPARISONS_PER_TEXT = 50

_SIDES = ("wanted", "known")
_CHEAP = "cheap"
_CROWDED = "crowded"
_ALIKE = "alike"


def find_nearest_matches(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return (scope, text, distance, name) for each query that has a reference within ``max_distance`` edits.

    Both inputs need non-null ``scope`` and ``text`` columns. References also need a ``name``; the smallest breaks
    ties. ``comparisons_per_text`` is the threshold for oversized blocks; it affects cost, never the result.
    Cost grows steeply with each extra edit, so only queries with no match within one edit are searched further.
    """
    queries = queries.select("scope", "text", F.lit(None).cast("string").alias("name"))
    close_matches = materialize_with_size(
        _select_best_candidates(
            queries, references, min(1, max_distance), comparisons_per_text
        )
    )
    if max_distance <= 1:
        return close_matches
    unmatched = queries.join(close_matches, ["scope", "text"], "left_anti")
    return close_matches.union(
        _select_best_candidates(
            unmatched, references, max_distance, comparisons_per_text
        )
    )


def _select_best_candidates(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    comparisons_per_text: int,
) -> DataFrame:
    """Select the best candidate per query, aggregating map-side to avoid shuffling candidate pairs."""
    distance = F.levenshtein("text", "known", max_distance)
    scored = generate_candidates(
        queries, references, max_distance, comparisons_per_text
    ).withColumn("distance", distance)
    best = F.min(F.struct("distance", "name")).alias("best")
    return (
        scored.filter(F.col("distance") >= 0)
        .groupBy("scope", "text")
        .agg(best)
        .select("scope", "text", "best.*")
    )


def generate_candidates(
    queries: DataFrame,
    references: DataFrame,
    max_distance: int,
    comparisons_per_text: int,
) -> DataFrame:
    """Return a bounded number of candidates (scope, text, known, name) per query, including its nearest match."""
    lengths = F.sequence(
        F.greatest(F.length("text") - max_distance, F.lit(0)),
        F.length("text") + max_distance,
    )
    entries = _build_block_entries(queries, "wanted", F.explode(lengths)).unionByName(
        _build_block_entries(references, "known", F.length("text"))
    )
    entries = entries.withColumn("edits", F.lit(max_distance))

    candidates = []
    while True:
        entries = materialize(_split_into_segment_blocks(entries))
        blocks = materialize(_find_shared_blocks(entries, comparisons_per_text))
        blocks_by_kind = {
            kind: blocks.filter(F.col("kind") == kind).select("block")
            for kind in _collect_block_kinds(blocks)
        }
        candidates.append(
            _all_pairs(
                join_lookup(entries, blocks.filter(F.col("kind") == _CHEAP), ["block"])
            )
        )
        if _ALIKE in blocks_by_kind:
            candidates.append(
                _first_match_per_pattern(
                    join_lookup(entries, blocks_by_kind[_ALIKE], ["block"])
                )
            )
        if _CROWDED not in blocks_by_kind:
            return reduce(DataFrame.unionByName, candidates)
        entries = _strip_common_prefix(entries, blocks_by_kind[_CROWDED])


def _collect_block_kinds(blocks: DataFrame) -> list[str]:
    return [kind for (kind,) in blocks.select("kind").distinct().collect()]


def _build_block_entries(
    texts: DataFrame, side: str, reference_length: Column
) -> DataFrame:
    """Assign strings to their initial blocks, keyed by scope and reference length.

    ``rest`` is the string's unprocessed remainder and ``length`` is the remaining length of the block's references.
    The caller adds ``edits``, the edit distance still allowed between the remainders of a pair.
    """
    return (
        texts.select("scope", "text", "name")
        .distinct()
        # Each string explodes into dozens of entries, so partitions must not be coalesced based on their current size.
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .select("*", reference_length.alias("length"))
        .withColumns(
            {
                "side": F.lit(side),
                "rest": F.col("text"),
                "block": F.xxhash64("scope", "length"),
            }
        )
    )


def _split_into_segment_blocks(entries: DataFrame) -> DataFrame:
    """Assign each string to one block per segment, using exact offsets for references and nearby ones for queries."""
    part, edits = F.col("part"), F.col("edits")
    start, end = (
        F.floor(F.col("length") * boundary / (edits + 1)).cast("int")
        for boundary in (part, part + 1)
    )
    segments = entries.withColumn(
        "part", F.explode(F.sequence(F.lit(0), edits))
    ).withColumns(
        {
            "start": start,
            "size": end - start,
            "surplus": F.length("rest") - F.col("length"),
        }
    )

    # Bound the shift: some unchanged segment has at most one edit per segment before it, and likewise after it.
    shift = F.col("shift")
    max_shift = F.when(F.col("side") == "wanted", part).otherwise(0)
    shifted_segments = (
        segments.withColumn("shift", F.explode(F.sequence(-max_shift, max_shift)))
        .filter(F.abs(F.col("surplus") - shift) <= edits - part)
        .withColumn("start", F.col("start") + shift)
        .filter(
            (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("rest"))
        )
    )
    segment = F.substring("rest", F.col("start") + 1, "size")
    return shifted_segments.select(
        "scope",
        "text",
        "name",
        "side",
        "edits",
        F.xxhash64("block", "edits", "part", segment).alias("block"),
        F.overlay("rest", F.lit(""), F.col("start") + 1, "size").alias("rest"),
        (F.col("length") - F.col("size")).alias("length"),
    )


def _find_shared_blocks(entries: DataFrame, comparisons_per_text: int) -> DataFrame:
    """Find and classify blocks with entries on both sides. Blocks too short to split hold only similar strings."""
    sizes = entries.groupBy("block").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES),
        F.max(F.col("length") > F.col("edits")).alias("can_be_cut"),
    )
    min_side_size = F.least(*_SIDES)
    kind = (
        F.when(min_side_size <= comparisons_per_text, _CHEAP)
        .when(F.col("can_be_cut"), _CROWDED)
        .otherwise(_ALIKE)
    )
    return sizes.filter(min_side_size > 0).select("block", kind.alias("kind"))


def _strip_common_prefix(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the entries in ``blocks`` with the common prefix of each block's references removed.

    A query's edit distance from that prefix is subtracted from its ``edits`` budget. The remainder is
    reversed, which preserves edit distance, so that the next pass strips the common suffix.
    """
    references, queries = (
        entries.filter(F.col("side") == side) for side in ("known", "wanted")
    )
    by_block = join_lookup(references, blocks, ["block"]).groupBy("block")
    bounds = by_block.agg(F.min("rest").alias("low"), F.max("rest").alias("high"))
    common_lengths = F.filter(
        F.sequence(F.lit(0), F.length("low")),
        lambda n: F.left("low", n) == F.left("high", n),
    )
    prefixes = materialize_with_size(
        bounds.select(
            "block", F.left("low", F.array_max(common_lengths)).alias("prefix")
        )
    )
    prefix_length = F.length("prefix")
    skip = F.col("skip")
    edits = F.col("edits")
    queries = (
        join_lookup(queries, prefixes, ["block"])
        .withColumn(
            "skip", F.explode(F.sequence(prefix_length - edits, prefix_length + edits))
        )
        .withColumn("edits", edits - F.levenshtein(F.left("rest", skip), "prefix"))
        .filter(skip.between(0, F.length("rest")) & (edits >= 0))
    )
    references = (
        join_lookup(references, prefixes, ["block"])
        .withColumn("skip", prefix_length)
        .withColumn("edits", F.explode(F.sequence(F.lit(0), edits)))
    )
    remainder = {
        "rest": F.reverse(F.substr("rest", skip + 1)),
        "length": F.col("length") - prefix_length,
    }
    return queries.unionByName(references).withColumns(remainder)


def _all_pairs(entries: DataFrame) -> DataFrame:
    """Pair all queries and references in each block. One side is small; AQE splits the other if it is skewed."""
    queries = entries.filter(F.col("side") == "wanted").select("block", "scope", "text")
    references = entries.filter(F.col("side") == "known").select(
        "block", "scope", F.col("text").alias("known"), "name"
    )
    return queries.join(references, ["block", "scope"]).drop("block")


def _first_match_per_pattern(entries: DataFrame) -> DataFrame:
    """Pair each query with the first reference, by name, for each matching pattern.

    A pattern is a subset of positions in ``rest`` and the characters at those positions. The edits that produce
    the nearest reference leave one such pattern unchanged. Every reference in the block with that pattern is
    reachable at the same cost, so only the one with the smallest name is needed.
    """

    def explode_bitmasks(size: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), size).cast("int") - 1))

    def select_characters(mask: str) -> Column:
        characters = F.regexp_extract_all("rest", F.lit("(?s)."), 0)
        return F.array_join(
            F.filter(characters, lambda _, position: F.bit_get(mask, position) == 1), ""
        )

    pattern_keys = ["block", "scope", "places", "characters"]
    with_masks = entries.withColumn("places", explode_bitmasks(F.col("length")))
    references = with_masks.filter(F.col("side") == "known").withColumn(
        "characters", select_characters("places")
    )
    first_references = references.groupBy(pattern_keys).agg(
        F.min_by("text", "name").alias("known"), F.min("name").alias("name")
    )
    pattern_length = F.bit_count("places")
    queries = (
        with_masks.filter(
            (F.col("side") == "wanted")
            & (F.length("rest") - pattern_length <= F.col("edits"))
        )
        .withColumn("kept", explode_bitmasks(F.length("rest")))
        .filter(F.bit_count("kept") == pattern_length)
        .select(
            "block",
            "scope",
            "places",
            select_characters("kept").alias("characters"),
            "text",
        )
    )
    return join_lookup(queries, first_references, pattern_keys).select(
        "scope", "text", "known", "name"
    )
