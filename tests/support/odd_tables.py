"""Small input tables of malformed and edge-case records. All names and corrupted values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from erario.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT
from erario.sources import inputs
from erario.sources.inputs import InputTable

MINISTRIES = ["Saúde"] * 6 + ["Educação"] * 3
MINISTRIES += ["SAUDE", "saúde ", "Saúde  Rural", "saude rural", "ﬁsco", "😀", "", None]
BODIES = [
    "Fundo A",
    "Fundo B",
    "fundo a",
    "Fundação É",
    "Fundacao E",
    "Agência Ñ",
    "Ag",
    "",
    None,
]
CODES = ["10001"] * 4 + ["010001", "2", "3", "4", "5", "ﬁ", "😀", "", None]
MONTH_TEXTS = [
    *(
        "jan/25",
        "JAN/2025",
        " 1/25 ",
        "01/25",
        "fev/25",
        "Mar/25",
        "12/24",
        "dez/21",
        "set/19",
        "jun/99",
    ),
    *(
        "13/25",
        "0/25",
        "feb/25",
        "mar-25",
        "mar/1925",
        "mar/25\n",
        " mar/25",
        "Total",
        "",
        " ",
        None,
    ),
]
AMOUNT_TEXTS = [
    *(
        "100,00",
        "100,00",
        '"100,00"',
        " 1.00,0 ",
        "25,00",
        "25,01",
        "50",
        "-50,00",
        "0,00",
        "0",
        "-0,004",
        "+7,",
    ),
    *(
        "1,005",
        "-1,005",
        ",5",
        "1234.56",
        "1.234",
        "1,20E+05",
        "5e-3",
        "999.999.999.999.999.999,99",
    ),
    *(
        "1.000.000.000.000.000.000",
        "R$ 1,00",
        "(1,00)",
        "NaN",
        "1,0,0",
        "1 0",
        "\t1",
        "١",
        "-",
        "",
        " ",
        None,
    ),
]
LARGEST_AMOUNT = Decimal("999999999999999999.99")
AMOUNT_VALUES = [
    *map(Decimal, "100 100 100 200 25 25.01 30 50 80 0.01 0 0 -50 -100 33.33".split()),
    LARGEST_AMOUNT,
    None,
]

_BASE_LOAD_TIME = datetime(2026, 3, 6, 2)
_LOAD_DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours, micros in (
        (0, 0),
        (1, 0),
        (26, 0),
        (51, 1),
        (100, 1),
        (149, 999_999),
        (199, 0),
        (216, 0),
    )
]


def write_table(
    data_dir: Path, table: InputTable, records: list[tuple], part_name: str = "part-0"
) -> None:
    """Add one Parquet file to an input table."""
    row_dicts = [
        dict(zip(table.schema.names, record, strict=True)) for record in records
    ]
    (data_dir / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema))
    pq.write_table(
        arrow_table, data_dir / f"{table.name}.parquet" / f"{part_name}.parquet"
    )


def generate_edge_case_records(seed: int = 1) -> dict[InputTable, list[tuple]]:
    rng = Random(seed)
    return {
        inputs.DELIVERIES: _generate_deliveries(rng),
        inputs.BRONZE: _generate_raw_rows(rng),
        inputs.BRONZE_JSON: _generate_json_records(rng),
        inputs.BRONZE_LEGACY: _add_duplicates(
            rng, [_generate_legacy_fields(rng) for _ in range(200)]
        ),
        inputs.SILVER: _add_duplicates(rng, _generate_typed_rows(rng)),
    }


def write_edge_case_tables(
    data_dir: Path, seed: int = 1, files_per_table: int = 3
) -> None:
    for table, records in generate_edge_case_records(seed).items():
        for n in range(files_per_table):
            write_table(data_dir, table, records[n::files_per_table], f"part-{n}")


def write_empty_tables(data_dir: Path) -> None:
    for table in inputs.ALL_TABLES:
        write_table(data_dir, table, [])


def _add_duplicates(rng: Random, records: list[tuple]) -> list[tuple]:
    with_duplicates = records + rng.choices(records, k=len(records) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _choose_padded_text(rng: Random, texts: list[str | None]) -> str | None:
    text = rng.choice(texts)
    return f" {text}  " if text is not None and rng.random() < 0.2 else text


def _generate_fields(rng: Random) -> list[str | None]:
    amounts = (
        rng.choices(AMOUNT_TEXTS, k=5)
        if rng.random() < 0.6
        else ["100,00", "0", "50", "30,00", None]
    )
    return [
        rng.choice(MONTH_TEXTS),
        *(_choose_padded_text(rng, texts) for texts in (MINISTRIES, CODES, BODIES)),
        *amounts,
    ]


def _generate_legacy_fields(rng: Random) -> tuple:
    month, ministry, _, body, *amounts = _generate_fields(rng)
    if body and rng.random() < 0.5:
        offset = rng.randrange(len(body))
        body = (
            body[:offset]
            + rng.choice(["", "x", "ÇÃ", "wxyz"])
            + body[offset + rng.randrange(3) :]
        )
    return month, ministry, body, *amounts[:4]


def _generate_raw_rows(rng: Random) -> list[tuple]:
    row_ids = rng.sample(range(-1000, 1000), 600)
    file_names = ["a.csv", " a.csv", "b.csv"]
    return [
        (
            n,
            *_generate_fields(rng),
            rng.choice(file_names),
            _BASE_LOAD_TIME + rng.choice(_LOAD_DELAYS),
        )
        for n in row_ids
    ]


def _generate_typed_rows(rng: Random) -> list[tuple]:
    dates = [
        date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)
    ] * 3
    dates += [
        date(2021, 12, 1),
        date(2024, 2, 29),
        date(2025, 2, 28),
        date(2025, 3, 31),
        date(2025, 1, 15),
    ]
    dates += [date(2026, 3, 1), None]
    timestamps = [
        datetime(2025, 6, 30, 23, 59, 59),
        datetime(2025, 7, 1),
        datetime(2026, 1, 1),
    ]
    timestamps += [datetime(2026, 1, 31, 2, 0, 0, 1), None]
    rows = []
    for _ in range(700):
        default_amounts = [Decimal(100), None, Decimal(50), Decimal(30), Decimal(0)]
        amounts = (
            rng.choices(AMOUNT_VALUES, k=5) if rng.random() < 0.6 else default_amounts
        )
        dimensions = (
            rng.choice(CODES),
            rng.choice(dates),
            rng.choice(MINISTRIES),
            rng.choice(BODIES),
        )
        rows.append(
            (
                *dimensions,
                *amounts,
                *rng.choices(timestamps, k=2),
                rng.choice(["old.csv", None]),
            )
        )
    return rows


def _generate_json_records(rng: Random) -> list[tuple]:
    payloads = [None, "", "null", "[]", "{}", '{"mes_ano": "jan', '{"a": 1} x']
    payloads += ['{"a": 1, "a": 2}', '{"a": [{"b": 1, "b": 2}]}']
    for _ in range(80):
        is_current = rng.random() < 0.7
        layout, values = (
            (CURRENT_LAYOUT, _generate_fields(rng))
            if is_current
            else (LEGACY_LAYOUT, _generate_legacy_fields(rng))
        )
        record = dict(zip(layout.fields, values, strict=True))
        for key in rng.sample(
            [*CURRENT_LAYOUT.fields, "MES_ANO", "é x", "orgao_vinculado"], 3
        ):
            record[key] = rng.choice(
                [12, -7, 1234.565, 1.5e3, 1e30, True, None, [1], {"mes_ano": "jan/25"}]
            )
        payloads.append(json.dumps(record, ensure_ascii=is_current))
    return _add_duplicates(
        rng,
        [
            (n, payload, _BASE_LOAD_TIME + rng.choice(_LOAD_DELAYS))
            for n, payload in enumerate(payloads)
        ],
    )


def _generate_line(rng: Random) -> str:
    fields = [
        (text or rng.choice(["", "NULL", '"NULL"', '""'])).replace("\n", "")
        for text in _generate_fields(rng)
    ]
    if rng.random() < 0.4:
        edge_cases = ['"a\tb"', '"a""b"', '""""', 'a"b', '"open', '"a"b', ' "a" ']
        edge_cases += ["a\rb", "a\\", '"\\"', "#", "\x85", "x" * 51, "a\tb"]
        fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
    return "\t".join(fields[: rng.choice([9] * 12 + [8, 0])])


def _generate_deliveries(rng: Random) -> list[tuple]:
    header = "\t".join(CURRENT_LAYOUT.fields)
    headers = [header] * 4
    headers += [
        header.upper(),
        f"{header}\textra",
        f"{header}\tmes_ano",
        f'"{header}',
        f"ï»¿{header}",
        "",
    ]
    headers += ["\t".join(reversed(CURRENT_LAYOUT.fields)), header.replace("\t", ";")]
    headers += [header.replace("mes_ano", '" mes_ano"')]
    contents = [b"", b"\n", b"\xef\xbb\xbf", header.encode()]
    for first_line in headers:
        newline = rng.choice(["\n", "\r\n"])
        text = newline.join(
            [first_line, *(_generate_line(rng) for _ in range(30))]
        ) + rng.choice(["", newline, "\r"])
        contents.append(text.encode("latin-1", errors="replace"))
    arrival_times = [
        datetime(2026, 4, 20),
        datetime(2026, 4, 30, 23, 59, 59),
        datetime(2026, 5, 1),
        datetime(2026, 5, 9),
    ]
    contents += rng.choices(contents, k=12)
    file_ids = rng.sample(range(-50, 50), len(contents))
    file_names = ["a.csv", "b.csv", "A.csv"]
    return [
        (n, rng.choice(file_names), rng.choice(arrival_times), data)
        for n, data in zip(file_ids, contents, strict=True)
    ]
