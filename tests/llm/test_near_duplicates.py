import math
from itertools import combinations

import pytest

from erario.llm import near_duplicates
from erario.llm.bayes_lsh import JoinSettings, least_matches
from erario.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_classes,
    find_similar_pairs,
)
from erario.llm.queries import near_duplicate_clusters
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    cluster_by_brute_force,
    documents,
    jaccard,
    generate_text,
    shingles,
    to_multiset,
    replace_random_words,
)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near duplicates around the threshold, exact duplicates, a transitive chain, and texts sharing a passage."""
    base = generate_text(1, 150)
    passage = generate_text(2, 70)
    chain_words = generate_text(3, 400).split()
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(120)]
    texts += [base.upper(), base.replace(" ", "\t ")]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(seed, 25)}" for seed in range(200, 260)]
    return list(enumerate(texts))


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    actual = to_multiset(near_duplicate_clusters(spark, sample_dir).collect())
    assert actual == cluster_by_brute_force(list(sample_texts.items()))
    assert any(doc_id != cluster_id for doc_id, cluster_id, _ in actual)


def test_bucket_tiling_does_not_drop_or_duplicate_pairs(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = make_near_duplicate_corpus()
    clusters_df = find_duplicate_classes(
        documents(spark, rows), JoinSettings(block_nodes=8)
    )
    assert to_multiset(clusters_df.collect()) == cluster_by_brute_force(rows)


def test_dense_cores_do_not_drop_or_merge_clusters(spark):
    rows = make_near_duplicate_corpus()
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JoinSettings(block_nodes=8)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in cluster_by_brute_force(rows)}
    )


def test_large_cluster_is_counted_without_enumerating_pairs(spark, monkeypatch):
    base = generate_text(1, 150)
    cluster_size = 3000
    tile_dfs = []
    texts = [
        base,
        base,
        *(replace_random_words(base, seed, 1) for seed in range(cluster_size - 2)),
        generate_text(2, 150),
    ]
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    actual = find_duplicate_classes(documents(spark, enumerate(texts))).collect()
    assert sorted(actual) == [
        *((doc_id, 0, cluster_size - 1) for doc_id in range(cluster_size)),
        (cluster_size, cluster_size, 0),
    ]
    assert tile_dfs[0].count() < cluster_size


def test_similar_pairs_are_unique_and_have_exact_similarity(spark):
    words = generate_text(4, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    half_changed = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(5, 30_000)
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        LONG_TEXT,
        LONG_TEXT + " more",
        half_changed,
        at_threshold,
    ]
    pairs, members = find_similar_pairs(documents(spark, enumerate(texts)))
    similarities = {
        (a, b): jaccard(shingles(texts[a]), shingles(texts[b]))
        for a, b in combinations(range(6), 2)
    }
    assert similarities[0, 1] == 0.8
    assert sorted(pairs.collect()) == [(0, 1, 0.8), (3, 4, similarities[3, 4])]
    assert dict(members.collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1}


def test_edge_case_clusters_match_brute_force(odd_docs):
    assert to_multiset(
        find_duplicate_classes(odd_docs).collect()
    ) == cluster_by_brute_force(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        EDGE_CASE_ROWS[n] for n in (0, 3, 4, 5, 6, 7, 9, 10, 12)
    )
    assert {
        value for row in deduped_df.drop("doc_id", "text").collect() for value in row
    } == {"mine"}


def test_empty_input_produces_no_clusters(no_docs):
    assert find_duplicate_classes(no_docs).collect() == []


@pytest.mark.parametrize("compared", [25, 100, 205])
def test_pruning_threshold_matches_numerically_integrated_posterior(compared):
    def integrate_posterior(matches: int) -> float:
        grid = [(step + 0.5) / 20_000 for step in range(20_000)]
        density = [s**matches * (1 - s) ** (compared - matches) for s in grid]
        return math.fsum(density[16_000:]) / math.fsum(density)

    min_matches = least_matches(compared, 0.8, 1e-7)
    assert (
        integrate_posterior(min_matches - 1) < 1e-7 <= integrate_posterior(min_matches)
    )
