"""Test raw JSON and CSV parsing on synthetic payloads and files, many intentionally malformed."""

import json
from datetime import date, datetime

from seriesforge.plans import feature_table, preprocessing
from seriesforge.sources.csv_text import FEATURE_FILES, READING_FILES
from seriesforge.sources.payloads import COMPONENTS
from seriesforge.sources.tables import read_table
from tests.support import write_table_file

NOON = datetime(2024, 3, 1, 12)
NOON_EPOCH = 1_709_294_400


def make_air_quality_item(dt=NOON_EPOCH, aqi=2):
    return {"dt": dt, "main": {"aqi": aqi}, "components": dict.fromkeys(COMPONENTS, 7)}


def make_forecast_item(dt=NOON_EPOCH, **overrides):
    return {
        "dt": dt,
        "main": {"temp": 20, "humidity": 50},
        "wind": {"speed": 10},
        **overrides,
    }


def make_response_rows(*bodies, **overrides):
    payloads = (json.dumps(body) if isinstance(body, dict) else body for body in bodies)
    defaults = {"station_id": 1, "fetched_at": NOON, "http_status": 200}
    return [
        {"response_id": i, **defaults, "body": payload, **overrides}
        for i, payload in enumerate(payloads)
    ]


def make_csv_file_rows(*csv_texts):
    return [
        {"file_id": i, "station_id": 1, "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def collect_sorted_tuples(df, *columns):
    return [tuple(row) for row in df.orderBy(df.columns[:2]).select(*columns).collect()]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered_csv = (
        "aqi,co,timestamp,aqi\r\n3.0,n/a,2024-03-01 12:00,9,surplus\r\n\r\n2.5,1\r\n"
    )
    timestamp_only_csv = "timestamp\n2024-03-01 12:00:00"
    write_table_file(
        tmp_path,
        "reading_files",
        make_csv_file_rows(reordered_csv, timestamp_only_csv, "aqi", "", None),
    )
    lines_df = READING_FILES.lines(read_table(spark, str(tmp_path), "reading_files"))
    assert collect_sorted_tuples(lines_df, "file_id", "line_no", "ts", "aqi", "co") == [
        (0, 2, NOON, 3, None),
        (0, 4, None, None, 1.0),
        (1, 2, NOON, None, None),
    ]
    validation_df = preprocessing.reading_file_validation(spark, str(tmp_path))
    assert collect_sorted_tuples(
        validation_df, "missing_columns", "data_lines", "valid_lines", "null_cells"
    ) == [
        (9, 2, 1, 10),
        (11, 1, 1, 11),
        (11, 0, 0, 0),
        *[(12, 0, 0, 0)] * 2,
    ]


def test_feature_headers_are_normalised_and_validated(spark, tmp_path):
    invalid_csv = (
        "DateTime,Temp C,temp-c,DAY-OF-WEEK,Minute\n2024-03-01 12:00,7,oops,Friday,0"
    )
    valid_csv = ",".join(["DATETIME", *FEATURE_FILES.numbers])
    write_table_file(
        tmp_path,
        "feature_files",
        make_csv_file_rows(invalid_csv, "Date Time,aqi\n2024-03-01 12:00,1", valid_csv),
    )
    lines_df = FEATURE_FILES.lines(read_table(spark, str(tmp_path), "feature_files"))
    assert collect_sorted_tuples(lines_df, "datetime", "temp_c", "day_of_week") == [
        (NOON, 7.0, None),
        (None,) * 3,
    ]
    validation_df = feature_table.feature_schema_check(spark, str(tmp_path))
    columns = ("unknown_columns", "doubled_columns", "mistyped_columns", "conforms")
    assert collect_sorted_tuples(validation_df, *columns) == [
        ("minute", "temp_c", "day_of_week", False),
        ("date_time", "", "", False),
        ("", "", "", True),
    ]
