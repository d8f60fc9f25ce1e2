from erario.bronze import queries
from erario.schemas import CODE, PAID
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    EARLIER,
    HEADER,
    TOMORROW,
    TONIGHT,
    make_delivery,
    make_raw_row,
)


def test_manifest_detects_duplicates_by_file_name_and_any_prior_checksum(run):
    empty_md5 = "d41d8cd98f00b204e9800998ecf8427e"
    letter_a_md5 = "0cc175b9c0f1b6a831c399e269772661"
    files = [
        make_delivery(9, b"a", "x"),
        make_delivery(2, b"", "x", TONIGHT),
        make_delivery(3, b"a", "x", TONIGHT),
    ]
    files += [make_delivery(5, b"a", "X"), make_delivery(4, b"a", "X")]
    assert_same_rows(
        run(queries.stage_manifest, files=files).drop("arquivo", "recebido_em"),
        [
            (9, 1, letter_a_md5, "new"),
            (2, 0, empty_md5, "replaced"),
            (3, 1, letter_a_md5, "repeat"),
            (4, 1, letter_a_md5, "new"),
            (5, 1, letter_a_md5, "repeat"),
        ],
    )


def test_header_drift_ignores_case_quotes_and_byte_order_mark(run):
    headers = [
        "﻿" + HEADER.upper().replace("MES_ANO", '" MES_ANO"') + "\r\nmore",
        "\t".join(reversed(HEADER.split("\t"))),
        HEADER.replace(PAID, "vl_pago").replace("mes_ano", "vl_pago"),
        f"{HEADER}\tmes_ano",
        f"\n{HEADER}",
    ]
    drift_df = run(
        queries.stage_header_drift,
        files=[make_delivery(n, text.encode()) for n, text in enumerate(headers)],
    )
    assert_same_rows(
        drift_df,
        [
            (0, True, 9, 0, "", "ok"),
            (1, False, 9, 0, "", "reordered"),
            (2, False, 9, 2, "mes_ano,valor_pago", "changed"),
            (3, False, 10, 0, "", "changed"),
            (4, False, 0, 0, HEADER.replace("\t", ","), "empty"),
        ],
    )


def test_key_profile_counts_only_top_level_keys_of_distinct_valid_records(run):
    records = [(1, '{"a": "1", "b": {"a": 2}}', EARLIER)] * 2 + [
        (2, '{"\\u0061": "x", "A": null}', TONIGHT)
    ]
    records += [
        (3, '{"a": 1}', TOMORROW),
        (4, '{"a": 1, "a": 2}', TOMORROW),
        (5, None, TOMORROW),
    ]
    assert_same_rows(
        run(queries.bronze_variant_key_profile, records=records),
        [
            ("a", "string", 2, EARLIER, TONIGHT),
            ("a", "number", 1, TOMORROW, TOMORROW),
            ("b", "object", 1, EARLIER, EARLIER),
            ("A", "null", 1, TONIGHT, TONIGHT),
        ],
    )


def test_column_profile_distinguishes_null_blank_and_padded_values(run):
    codes = [None, "", "  ", " a", "a", "a", "\xa0a", "🙂🙂🙂"]
    profile_df = run(
        queries.bronze_column_profile,
        raw=[make_raw_row(n, code) for n, code in enumerate(codes)],
    )
    assert profile_df.count() == 9
    assert_same_rows(
        profile_df.filter(profile_df.column_name.isin(CODE, PAID)),
        [
            (EARLIER.date(), CODE, 8, 1, 2, 1, 6, 3),
            (EARLIER.date(), PAID, 8, 8, 0, 0, 0, None),
        ],
    )
