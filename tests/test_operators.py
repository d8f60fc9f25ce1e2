"""Test ranking, running totals, connected components and fuzzy matching against naive reference results."""

from itertools import accumulate, pairwise, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.operators.components import connected_components
from erario.operators.ranking import with_rank, with_running_totals
from erario.operators.similarity import generate_candidates, find_nearest_matches
from erario.session import create_small_dataframe
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows

TEXT_SCHEMA = "scope string, text string"


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("direction", [F.asc, F.desc_nulls_last, F.desc_nulls_first])
def test_with_rank_matches_window_rank(
    spark, many_partitions, configure, within, direction
):
    configure({"spark.sql.shuffle.partitions": "13"})
    rng = Random(0)
    records = [
        (n, rng.choice(["a", "a", "a", "b", None]), rng.choice([7, 7, None, n % 40]))
        for n in range(600)
    ]
    df = create_small_dataframe(spark, records, "id int, team string, score int")
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy(*within).orderBy(direction("score")))
    )
    assert_same_rows(with_rank(df, "place", {"score": direction}, within), expected_df)


def test_with_rank_distributes_ties_across_partitions(
    spark, many_partitions, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    ranked_df = with_rank(
        spark.range(4000).withColumn("score", F.lit(1)), "place", {"score": F.desc}
    )
    partition_counts = (
        ranked_df.groupBy(F.spark_partition_id(), "place").count().collect()
    )
    assert {row.place for row in partition_counts} == {1}
    assert max(row["count"] for row in partition_counts) < 4000 / 3


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    totals_df = with_running_totals(
        spark.range(500), {"so_far": F.col("id") % 7 - 3}, {"id": F.desc}
    )
    ids = range(499, -1, -1)
    assert_same_rows(totals_df, zip(ids, accumulate(n % 7 - 3 for n in ids)))


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(300)
    star = range(1000, 1200)
    ring = range(2000, 2005)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in star),
        *pairwise([*ring, 2000]),
        (2001, 2000),
        (9000, 9000),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]


def test_long_chain_converges_to_one_component(spark):
    components_df = connected_components(
        spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [50_001]


def assert_nearest_matches_brute_force(
    spark, queries: list, references: list, max_distance: int, comparisons: int
) -> None:
    """Compare with a brute-force search, assigning names randomly so tie-breaking is independent of text order."""
    named_refs = [
        (*ref, f"{number:04}")
        for ref, number in zip(
            references, Random(1).sample(range(len(references)), len(references))
        )
    ]
    best_matches = {}
    for (scope, text), (ref_scope, ref_text, name) in product(queries, named_refs):
        if (
            scope == ref_scope
            and (distance := edit_distance(text, ref_text)) <= max_distance
        ):
            best_matches[scope, text] = min(
                best_matches.get((scope, text), (distance, name)), (distance, name)
            )
    input_dfs = create_small_dataframe(
        spark, queries, TEXT_SCHEMA
    ), create_small_dataframe(spark, named_refs, f"{TEXT_SCHEMA}, name string")
    assert_same_rows(
        find_nearest_matches(*input_dfs, max_distance, comparisons),
        [(*key, *value) for key, value in best_matches.items()],
    )


@pytest.mark.parametrize(
    ("max_distance", "comparisons_per_text"),
    [(0, 50), (1, 2), (3, 50), (3, 12), (3, 2)],
)
def test_nearest_matches_equal_brute_force_on_random_strings(
    spark, max_distance, comparisons_per_text
):
    rng = Random(max_distance)

    def generate_texts() -> list[tuple[str, str]]:
        suffixes = (
            "".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(90)
        )
        return sorted(
            {
                (rng.choice("xxy"), rng.choice(["", "fundo "]) + suffix)
                for suffix in suffixes
            }
        )

    assert_nearest_matches_brute_force(
        spark, generate_texts(), generate_texts(), max_distance, comparisons_per_text
    )


def test_nearest_matches_handle_numbered_names_with_random_typos(spark):
    rng = Random(0)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(name))
            name = (
                name[:position]
                + rng.choice(["", "a", "d", " ", "1"])
                + name[position + rng.randrange(2) :]
            )
        return name

    references = [
        pattern.format(n)
        for n in range(90, 130)
        for pattern in ("unidade da saúde {}", "{}ª vara de dados")
    ]
    queries = sorted({add_typos(rng.choice(references)) for _ in range(150)})
    assert_nearest_matches_brute_force(
        spark,
        [("x", t) for t in queries],
        [("x", t) for t in references],
        3,
        comparisons=2,
    )


def test_candidate_count_is_linear_for_highly_similar_names(spark):
    def make_input_dfs(size: int) -> list:
        suffixes = [
            "".join(letters) for letters in product("abcdefghijklmnop", repeat=3)
        ][:size]
        references = [("x", f"unidade {n:04}", f"Unidade {n:04}") for n in range(size)]
        queries = [("x", f"unidade 0{suffix}", None) for suffix in suffixes]
        return [
            create_small_dataframe(spark, rows, f"{TEXT_SCHEMA}, name string")
            for rows in (queries, references)
        ]

    # Each query name is within edit distance 3 of 1,000 reference names.
    assert generate_candidates(*make_input_dfs(2000), 3, 50).count() <= 5 * 2000
    assert_same_rows(
        find_nearest_matches(*make_input_dfs(2000), 3).select("distance", "name"),
        [(3, "Unidade 0000")] * 2000,
    )
