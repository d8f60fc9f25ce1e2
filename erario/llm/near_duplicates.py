"""Near-duplicate detection using a Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012):

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes that match on a band of their MinHash signature share a *bucket*. Similar nodes match on many bands, so
   nodes with too few shared buckets are filtered out. This shrinks the buckets created by boilerplate text.
3. Pairs in a bucket compare their signatures a few values at a time. A pair is pruned as soon as the posterior
   probability that it reaches the threshold falls below the tolerance.
4. The remaining pairs are verified on their full shingle sets, so there are no false positives.

A large bucket is split into blocks, and each pair of blocks forms a bounded-size *tile* that any task can process.
Pairs exist only within a task: a tile outputs one row per node. No bucket, candidate list or text is truncated.

A large cluster of near-duplicates would still have quadratic cost, so each node in a large bucket is first verified
against one center node. Nodes similar enough to it form a *core*, and pairs within a core are skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.batches import apply_in_slices, map_batches
from erario.llm.bayes_lsh import (
    JoinSettings,
    LinkReporter,
    as_pairs,
    as_stars,
    near_their_centre,
    prune_tiles,
    sketch_texts,
    verify_tiles,
)
from erario.llm.columns import unique_column_name, text_or_empty
from erario.operators.components import connected_components
from erario.operators.lookup import join_lookup
from erario.session import (
    broadcast_if_small,
    materialize_with_size,
    create_small_dataframe,
)

_CORES_SCHEMA = "node long, core long, copies long"


def find_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document. Only ``doc_id`` and ``text`` are read.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least the threshold. ``n_links``
    counts the other documents linked to this one, including exact duplicates. A class is a connected component, and
    ``class_id`` is its smallest id. Matching ignores case and the type of whitespace. A text shorter than one
    shingle is linked only to texts with the same words. Null, empty and blank texts are linked to each other.
    Repeated rows count as ordinary duplicates. ``class_id`` is null only if every id in the class is null.
    """
    classified = _assign_duplicate_classes(docs, settings, settings.clique_similarity)
    return classified.select(
        "doc_id", F.col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per class (see ``find_duplicate_classes``), preserving all columns.

    Exact link counts are not needed here, so a core includes every node that is linked to its center.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    duplicates = _assign_duplicate_classes(docs, settings, settings.threshold).filter(
        F.col("n_links") > 0
    )
    keep_flags = materialize_with_size(
        duplicates.select(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("keeper.key")).alias(keep_col),
        ).distinct()
    )
    flagged = docs.withColumn(key_col, _row_key()).join(
        broadcast_if_small(keep_flags, keep_flags.count()), key_col, "left"
    )
    representatives = flagged.filter(F.col(keep_col)).dropDuplicates([key_col])
    return (
        flagged.filter(F.col(keep_col).isNull())
        .union(representatives)
        .drop(key_col, keep_col)
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of representative documents, and map each document to its representative.

    Returns ``(doc_a, doc_b, jaccard)``, with one row per link between distinct shingle sets, and
    ``(doc_id, representative)``, where the representative is the smallest id with the same set. A group of n
    near-duplicates can have O(n^2) links; ``find_duplicate_classes`` counts them without materializing them.
    """
    sketches = _compute_sketches(docs, settings)
    nodes = _build_nodes(sketches)
    tiles = _tiles(
        nodes,
        _bucket_members(nodes, settings),
        create_small_dataframe(docs.sparkSession, [], _CORES_SCHEMA),
        settings,
    )
    pairs = _verify_candidate_pairs(
        docs, nodes, tiles, settings, as_pairs, "a long, b long, jaccard double"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col("first.doc_id").alias(f"id_{side}")
            ),
            side,
        )
    ids = F.sort_array(F.array("id_a", "id_b"))
    members = sketches.join(
        nodes.select("digest", F.col("first.doc_id").alias("representative")), "digest"
    )
    return (
        pairs.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "jaccard"),
        members.select("doc_id", "representative"),
    )


def _row_key() -> Column:
    """Build a join key that identifies a row across scans, even when ids are null or duplicated."""
    return F.struct(
        F.xxhash64("doc_id").alias("of_id"),
        F.xxhash64(text_or_empty()).alias("of_text"),
    )


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    sketch = apply_in_slices(
        partial(sketch_texts, settings),
        text_or_empty(),
        "digest binary, shingles long, signature binary",
    )
    sketches = docs.select("doc_id", _row_key().alias("key"), sketch.alias("sketch"))
    return materialize_with_size(sketches.select("doc_id", "key", "sketch.*"))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its document count (``copies``) and representative (``first``)."""
    distinct_sets = sketches.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
            "first"
        ),
        F.first("shingles").alias("shingles"),
        F.first("signature").alias("signature"),
    )
    return materialize_with_size(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (node, band, bucket, shingles) per shared bucket, for nodes in at least ``min_shared_bands`` of them."""
    band_bytes = 2 * settings.band_size
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    )
    banded = banded.select(
        "node", "band", F.xxhash64("band", band_values).alias("bucket")
    )
    shared_buckets = materialize_with_size(
        banded.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    members = banded.join(shared_buckets, "bucket").withColumn(
        "shared", F.count("*").over(Window.partitionBy("node"))
    )
    candidates = members.filter(F.col("shared") >= settings.min_shared_bands).drop(
        "shared"
    )
    return materialize_with_size(
        candidates.join(nodes.select("node", "shingles"), "node")
    )


def _fetch_node_texts(
    docs: DataFrame, nodes: DataFrame, node_ids: DataFrame
) -> DataFrame:
    """Return one ``text`` and the number of ``copies`` for each distinct ``node`` in ``node_ids``."""
    node_keys = materialize_with_size(
        nodes.join(node_ids.distinct(), "node").select("first.key", "node", "copies")
    )
    texts = docs.select(_row_key().alias("key"), text_or_empty().alias("text"))
    return (
        texts.join(broadcast_if_small(node_keys, node_keys.count()), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )


def _propose_cores(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Propose a ``core`` for each node in multi-block buckets: the most central node sharing enough of them with it.

    Centrality is the total size of a node's multi-block buckets. An original text ranks above its edited copies.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("shingles").alias("shingles")
    )
    large_buckets = bucket_sizes.filter(
        settings.blocks(F.col("size"), F.col("shingles")) > 1
    ).select("bucket", "size")
    scored_members = materialize_with_size(
        join_lookup(members, large_buckets, ["bucket"]).select(
            "node",
            "bucket",
            F.sum("size").over(Window.partitionBy("node")).alias("centrality"),
        )
    )
    centers = scored_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    collision_counts = (
        join_lookup(scored_members, centers, ["bucket"])
        .groupBy("node", "centre")
        .count()
    )
    candidates = collision_counts.filter(F.col("count") >= settings.min_shared_bands)
    return materialize_with_size(
        candidates.groupBy("node").agg(F.max("centre")["node"].alias("core"))
    )


def _verify_cores(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    settings: JoinSettings,
    min_similarity: float,
) -> DataFrame:
    """Return (node, core, copies) for nodes whose exact similarity to their center is at least ``min_similarity``."""
    proposed = _propose_cores(members, settings)
    node_ids = proposed.select(F.explode(F.array("node", "core")).alias("node"))
    texts = materialize_with_size(_fetch_node_texts(docs, nodes, node_ids))
    centers = texts.select(F.col("node").alias("core"), F.col("text").alias("centre"))
    centers = centers.join(proposed.select("core").distinct(), "core")
    text_pairs = join_lookup(proposed.join(texts, "node"), centers, ["core"])
    return materialize_with_size(
        map_batches(
            text_pairs,
            partial(near_their_centre, settings, min_similarity),
            _CORES_SCHEMA,
        )
    )


def _plan_bucket_splits(
    members: DataFrame, cores: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each bucket with pairs to compare, return its largest core (``main``) and the main and other block counts."""
    # The null-core group covers the whole bucket, so taking the max gives the bucket totals.
    combined = members.unionByName(
        members.join(cores, "node"), allowMissingColumns=True
    )
    per_core = combined.groupBy("bucket", "core").agg(
        F.count("*").alias("size"), F.sum("shingles").alias("shingles")
    )
    per_bucket = per_core.groupBy("bucket").agg(
        F.max("size").alias("size"),
        F.max("shingles").alias("shingles"),
        F.max(
            F.when(F.col("core").isNotNull(), F.struct("size", "shingles", "core"))
        ).alias("largest"),
    )
    main_size = F.zeroifnull("largest.size")
    main_shingles = F.zeroifnull("largest.shingles")
    return per_bucket.filter(F.col("size") > F.greatest(main_size, F.lit(1))).select(
        "bucket",
        F.col("largest.core").alias("main"),
        settings.blocks(main_size, main_shingles).alias("main_blocks"),
        settings.blocks(
            F.col("size") - main_size, F.col("shingles") - main_shingles
        ).alias("other_blocks"),
    )


def _tiles(
    nodes: DataFrame, members: DataFrame, cores: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Replicate each node and its signature to every tile it belongs to, skipping block pairs within the main core."""
    in_main = F.col("core") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    salt = F.xxhash64("node", "band")
    partner_block = F.col("partner")
    block = F.when(in_main, other_blocks + F.pmod(salt, main_blocks)).otherwise(
        F.pmod(salt, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), other_blocks + F.when(in_main, 0).otherwise(main_blocks) - 1
    )
    with_splits = join_lookup(
        members, _plan_bucket_splits(members, cores, settings), ["bucket"]
    )
    with_signatures = with_splits.join(
        nodes.join(cores, "node", "left").select("node", "core", "signature"), "node"
    )
    return with_signatures.withColumn("partner", F.explode(partner_blocks)).select(
        F.xxhash64(
            "bucket",
            "band",
            F.least(block, partner_block),
            F.greatest(block, partner_block),
        ).alias("tile"),
        F.signum(block - partner_block).cast("byte").alias("side"),
        "band",
        "node",
        F.coalesce("core", F.bitwise_not("node")).alias("core"),
        "signature",
    )


def _verify_candidate_pairs(
    docs: DataFrame,
    nodes: DataFrame,
    tiles: DataFrame,
    settings: JoinSettings,
    report: LinkReporter,
    schema: str,
) -> DataFrame:
    """Prune each tile's pairs, fetch the texts of the remaining candidates, and emit verified links via ``report``."""
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "side", "node")
    candidates = materialize_with_size(
        map_batches(
            partitioned,
            partial(prune_tiles, settings),
            "tile long, seat int, node long, partners array<int>",
        )
    )
    texts = _fetch_node_texts(docs, nodes, candidates.select("node"))
    with_texts = (
        candidates.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "seat")
    )
    return map_batches(with_texts, partial(verify_tiles, settings, report), schema)


def _build_star_edges(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    """Return edges from cores and tiles: a ``node``, a ``hub`` in the same class, and a ``linked`` document count."""
    members = _bucket_members(nodes, settings)
    cores = _verify_cores(docs, nodes, members, settings, core_similarity)
    with_sizes = join_lookup(
        cores, cores.groupBy("core").agg(F.sum("copies").alias("documents")), ["core"]
    )
    core_edges = with_sizes.select(
        "node",
        F.col("core").alias("hub"),
        (F.col("documents") - F.col("copies")).alias("linked"),
    )
    tiles = _tiles(nodes, members, cores, settings)
    tile_edges = _verify_candidate_pairs(
        docs, nodes, tiles, settings, as_stars, "node long, hub long, linked long"
    )
    return materialize_with_size(tile_edges.union(core_edges))


def _assign_duplicate_classes(
    docs: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    """Return each document's ``doc_id``, ``key``, ``n_links`` and class representative (``keeper``).

    All documents in a core are counted as linked, which is exact if ``core_similarity`` guarantees a clique.
    """
    sketches = _compute_sketches(docs, settings)
    nodes = _build_nodes(sketches)
    edges = _build_star_edges(docs, nodes, settings, core_similarity)
    components = connected_components(
        edges.select(F.col("node").alias("a"), F.col("hub").alias("b"))
    )
    degrees = edges.groupBy("node").agg(F.sum("linked").alias("linked"))
    linked_nodes = materialize_with_size(
        degrees.join(components, "node").join(nodes.select("node", "first"), "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    with_representatives = join_lookup(
        linked_nodes.drop("first"), representatives, ["component"]
    )
    node_classes = nodes.join(with_representatives, "node", "left").select(
        "digest",
        F.coalesce("keeper", "first").alias("keeper"),
        (F.zeroifnull("linked") + F.col("copies") - 1).alias("n_links"),
    )
    return sketches.select("doc_id", "key", "digest").join(node_classes, "digest")
