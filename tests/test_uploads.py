"""All CSV lines in these tests are synthetic, and most are intentionally malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from arenamart.functions.times import utc
from arenamart.session import temporary_settings
from arenamart.sources import sinks
from arenamart.sources.csv_lines import parse_lines
from arenamart.sources.schemas import EVENT_COLUMNS
from arenamart.sources.uploads import UploadLoader
from tests.support import assert_rows_equal, make_df

HEADER = ",".join(EVENT_COLUMNS)


def make_csv_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in EVENT_COLUMNS)


def test_malformed_lines_report_reason_and_bad_column(spark):
    bad_values = {
        "timestamp_utc": [
            "2024-02-30 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01T10:00:00",
            "0000-01-01 00:00:00",
        ],
        "date_utc": ["2023-02-29", "2024-1-1", "01.01.2024", "2024-01-01 "],
        "score": ["ten", "1.0", "+1", " 1", "1\n", "1e3", "٣", str(2**63)],
        "price_usd": ['"1,99"', "1.", ".5", "1.999", "1" * 17],
    }
    expected_errors = {
        make_csv_line(**{column: value}): ("bad_value", column)
        for column, values in bad_values.items()
        for value in values
    }
    expected_errors |= {
        make_csv_line(player_id=value): ("quoting", None)
        for value in ['"open', 'in"side', '"a"b', ' "a"', '"""']
    }
    expected_errors |= {
        line: ("field_count", None)
        for line in [" ", make_csv_line() + ",", make_csv_line()[:-1], '"a,b"']
    }
    expected_errors |= {
        HEADER: ("bad_value", "timestamp_utc"),
        make_csv_line(score="x", reward="x"): ("bad_value", "score"),
    }
    parsed_df = parse_lines(make_df(spark, line_text=list(expected_errors)))
    assert_rows_equal(
        parsed_df.select("line_text", "reason", "bad_column"),
        [(line, *error) for line, error in expected_errors.items()],
    )


def test_valid_fields_are_cast_and_values_preserved(spark):
    long_text = 'a,"' * 20_000
    line = make_csv_line(
        timestamp_utc='"2024-02-29 23:59:59.5 UTC"',
        date_utc="2024-02-29",
        event_name='"' + long_text.replace('"', '""') + '"',
        player_id=" Ü\\n ",
        tournament_id='""',
        room_id='""""',
        balance_before=str(-(2**63)),
        entry_fee="0" * 30 + "7",
        price_usd="-" + "9" * 16 + ".9",
    )
    expected_strings = (long_text, " Ü\\n ", None, '"')
    expected_numbers = (-(2**63), 7, *[None] * 7, Decimal("-9999999999999999.90"))
    assert_rows_equal(
        parse_lines(make_df(spark, line_text=[line])).select(*EVENT_COLUMNS, "reason"),
        [
            (
                utc("2024-02-29 23:59:59.5"),
                date(2024, 2, 29),
                *expected_strings,
                *expected_numbers,
                None,
            )
        ],
    )


@pytest.fixture
def uploads(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


@pytest.fixture
def loader(spark, tmp_path):
    return UploadLoader(spark, str(tmp_path / "raw"))


def test_each_file_is_loaded_once_and_malformed_lines_are_quarantined(uploads, loader):
    (uploads / "one.csv").write_bytes(
        "\r\n".join(
            [HEADER, make_csv_line(score="1"), "", make_csv_line(score="1"), HEADER]
        ).encode()
    )
    loader.load(str(uploads))
    loader.load(str(uploads))
    (uploads / "two.csv").write_text(
        "\n".join(
            [
                make_csv_line(score="0"),
                "cut short",
                make_csv_line(score="2", date_utc="2024-03-01"),
            ]
        )
    )
    loader.load(str(uploads))

    assert_rows_equal(loader.events().select("score"), [(1,), (1,), (2,)])
    assert_rows_equal(
        loader.quarantine().selectExpr(
            "right(file_name, 7)", "line_no", "line_text", "reason"
        ),
        [
            ("one.csv", 5, HEADER, "bad_value"),
            ("two.csv", 2, "cut short", "field_count"),
        ],
    )


def test_boundary_dates_are_stored_unchanged(uploads, loader):
    timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59.999999",
    ]
    (uploads / "far.csv").write_text(
        "\n".join(
            [
                HEADER,
                *(
                    make_csv_line(timestamp_utc=ts, date_utc=ts[:10])
                    for ts in timestamps
                ),
            ]
        )
    )
    loader.load(str(uploads))
    stored_df = loader.events().selectExpr("unix_seconds(timestamp_utc)", "date_utc")
    assert_rows_equal(
        stored_df,
        [(int(utc(ts[:19]).timestamp()), utc(ts).date()) for ts in timestamps],
    )


def test_line_numbers_are_preserved_when_file_spans_multiple_partitions(
    spark, uploads, loader
):
    lines = [
        f"bad {line_no}" if line_no % 50 == 0 else make_csv_line(score=str(line_no))
        for line_no in range(2, 401)
    ]
    (uploads / "long.csv").write_text("\n".join([HEADER, *lines]))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        loader.load(str(uploads))
    assert_rows_equal(
        loader.quarantine().select("line_no", "line_text"),
        [(n, f"bad {n}") for n in range(50, 401, 50)],
    )
    assert loader.events().count() == 391


def test_retry_after_failed_load_completes_without_duplicates(
    uploads, loader, monkeypatch
):
    def raise_write_error(*args):
        raise OSError("stopped")

    (uploads / "one.csv").write_text(
        "\n".join([HEADER, make_csv_line(score="1"), "bad"])
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_table", raise_write_error)
        loader.load(str(uploads))
    loader.load(str(uploads))
    assert (loader.events().count(), loader.quarantine().count()) == (1, 1)
