from datetime import timedelta
from itertools import accumulate

from erario.schemas import BODY, CODE, PAID, ROW_ID
from erario.streaming import queries
from tests.support.compare import assert_same_rows
from tests.support.rows import EARLIER, TONIGHT, make_raw_row


def test_late_row_is_counted_but_does_not_overwrite_latest(run):
    raw = [make_raw_row(9, "a", body="New"), make_raw_row(2, " a", "01/25", paid="5")]
    raw += [make_raw_row(3, " ", paid="1"), make_raw_row(4, None)]
    assert_same_rows(
        run(queries.stream_silver_upsert, raw=raw).select(
            CODE, BODY, PAID, ROW_ID, "n_deliveries"
        ),
        [("a", "New", None, 9, 2), ("", "B", 1, 3, 1)],
    )


def test_load_quality_counts_row_under_each_failed_check(run):
    raw = [
        make_raw_row(1, None, None, paid="NaN"),
        make_raw_row(2, paid="(1,00)", carried=""),
        make_raw_row(3, month="13/25"),
    ]
    assert_same_rows(
        run(
            queries.stream_load_quality,
            raw=[*raw, make_raw_row(4, ""), make_raw_row(5, loaded=TONIGHT)],
        ),
        [(EARLIER.date(), 4, 1, 2, 2, 2, 50), (TONIGHT.date(), 1, 0, 0, 0, 1, 100)],
    )


def test_25_hour_gap_extends_session_and_49_hour_gap_only_warns(run):
    gaps = [
        timedelta(hours=hours, seconds=seconds)
        for hours in (25, 49)
        for seconds in (0, 1)
    ]
    load_times = list(accumulate(gaps, initial=EARLIER))
    raw = [
        make_raw_row(n, ministry=" " * n + "M", loaded=loaded_at)
        for n, loaded_at in enumerate(load_times)
    ]
    assert_same_rows(
        run(
            queries.stream_delivery_sessions, raw=[*raw, make_raw_row(9, ministry=None)]
        ),
        [
            ("M", load_times[0], load_times[1], 2, None, None),
            ("M", load_times[2], load_times[2], 1, 90_001, "warn"),
            ("M", load_times[3], load_times[3], 1, 176_400, "warn"),
            ("M", load_times[4], load_times[4], 1, 176_401, "error"),
        ],
    )


def test_deduplicates_records_by_id_only(run):
    records = [
        (1, "{}", EARLIER),
        (2, "{}", EARLIER),
        (3, None, TONIGHT),
        (4, '{"cut', TONIGHT),
    ]
    assert_same_rows(
        run(queries.stream_record_dedup, records=records + records[::2]), records
    )
