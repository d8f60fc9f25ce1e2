"""Check approximate aggregates against exact results, and the audit sample against a full sort."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from hashlib import sha256

import pytest

from erario.analytics.audit import audit_sample
from erario.analytics.estimates import (
    QUANTILES,
    estimate_distinct_bodies,
    estimate_payment_quantiles,
)
from erario.schemas import CODE, MINISTRY, MONTH, PAID
from erario.sources import inputs
from tests.support.rows import JANUARY, month_from_offset, typed_row, make_silver_df


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "large groups"])
def silver(spark, request):
    if request.param != "large groups":
        return inputs.SILVER.read(spark, request.getfixturevalue(request.param))
    rows = [
        typed_row(str(n % 40_000), month_from_offset(n % 17), paid=n * n % 9973)
        for n in range(60_000)
    ]
    rows += [
        typed_row("", ministry="Beyond doubles", paid=10**17 + Decimal(n) / 100)
        for n in range(500)
    ]
    return make_silver_df(spark, rows).repartition(5)


def collect_non_null_rows(silver, column: str) -> list[tuple]:
    return [
        (ministry, month.year, value)
        for ministry, month, value in silver.select(MINISTRY, MONTH, column)
        .dropna()
        .collect()
    ]


def test_distinct_body_estimates_are_within_five_percent(silver):
    codes_by_group = defaultdict(list)
    for ministry, year, code in collect_non_null_rows(silver, CODE):
        for group in (
            ("ministerio_ano", ministry, year),
            ("ministerio", ministry, None),
            ("total", None, None),
        ):
            codes_by_group[group].append(code)
    estimates = estimate_distinct_bodies(silver).collect()
    assert len(estimates) == len(codes_by_group)
    for *group, n_rows, estimate in estimates:
        exact_count = len(set(codes_by_group[tuple(group)]))
        assert n_rows == len(codes_by_group[tuple(group)])
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(silver):
    payments_by_group = defaultdict(list)
    for name, year, paid in sorted(collect_non_null_rows(silver, PAID)):
        payments_by_group[name, year].append(paid)
    estimates = estimate_payment_quantiles(silver).collect()
    assert len(estimates) == len(payments_by_group)
    for row in estimates:
        values = payments_by_group[row[MINISTRY], row.ano]
        assert (row.n_rows, row.max_pago) == (len(values), values[-1])
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= len(values) / 100 + 1
                for rank in ranks
            )


@pytest.mark.parametrize("one_in", [50, 7])
def test_audit_sample_matches_full_sort_with_multiple_hashes_per_bucket(spark, one_in):
    codes = [str(n) for n in range(100_001)]
    sorted_hashes = sorted(
        sha256(f"{code}|{JANUARY}".encode()).hexdigest() for code in codes
    )
    sample_df = audit_sample(make_silver_df(spark, map(typed_row, codes)), one_in)
    assert (
        sorted(row.ticket for row in sample_df.collect())
        == sorted_hashes[: len(codes) // one_in + 1]
    )
