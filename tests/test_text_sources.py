"""Tests for run requests, downloads, JSON responses and CSV exports. All URLs, bodies and lines are synthetic."""

import csv
import io
import json
import random
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
import requests
from pyspark.errors import PySparkException

from gridclime.plans import cities, fetch
from gridclime.products import FLUX
from gridclime.session import create_local_df
from gridclime.sources import manifest, point_service
from gridclime.sources.city_csv import EXPORT_HEADER, parse_lines
from gridclime.sources.download import download, web_client
from tests.builders import NAN, at, parse_date, explain_plan, table
from tests.compare import assert_same_rows


def test_run_requests_expand_to_days_or_are_rejected(spark):
    request_params = [
        {},
        {"run_date": "2022-01-02"},
        {"run_date": "nonsense", "start_date": "2022-12-31", "end_date": "2023-01-01"},
        {"run_date": ""},
        {"run_date": "2022-01-02", "end_date": "2022-01-03"},
        {"start_date": "2022-01-03", "end_date": "2022-01-02"},
    ]
    rows = (
        {"run_id": run_id, "requested_at": at("2024-05-06T23:59"), **params}
        for run_id, params in enumerate(request_params)
    )
    requests_df = table(spark, "run_requests", *rows)
    expected_days = [
        (0, parse_date("2024-05-06")),
        (1, parse_date("2022-01-02")),
        (2, parse_date("2022-12-31")),
        (2, parse_date("2023-01-01")),
    ]
    assert_same_rows(manifest.explode_requested_days(requests_df), expected_days)
    expected_reasons = [(3, "bad_date"), (4, "half_range"), (5, "reversed_range")]
    assert_same_rows(
        manifest.refused_requests(requests_df).select("run_id", "reason"),
        expected_reasons,
    )


def test_uri_templates_can_be_overridden(spark):
    monthly_templates = {
        "radiation": "https://cubes.example/{yyyy}/{product}_100%_{yyyyMM}.nc"
    }
    files_df = manifest.with_product_paths(
        manifest.date_range(spark, "2022-03-01", "2022-03-01"), monthly_templates
    )
    assert files_df.select("uri", "lake_path").collect() == [
        (
            "https://cubes.example/2022/radiation_100%_202203.nc",
            "radiation/2022/03/radiation_2022_03_01.parquet",
        )
    ]
    assert manifest.date_range(spark, "2022-03-02", "2022-03-01").isEmpty()


def test_logs_successful_and_failed_downloads(spark, warehouse):
    def fake_client():
        return nullcontext(
            lambda uri: (
                (200, b"grid")
                if uri == "made-up:flux_20220102.nc"
                else (404, b"no such file")
            )
        )

    days_by_product = {FLUX: [parse_date("2022-01-02"), parse_date("2022-01-03")] * 2}
    log_df = fetch.download_days(
        warehouse,
        days_by_product,
        {"flux": "made-up:{product}_{yyyyMMdd}.nc"},
        fake_client,
    )
    expected = [
        (parse_date("2022-01-02"), 200, b"grid"),
        (parse_date("2022-01-03"), 404, None),
    ]
    assert_same_rows(log_df.select("file_date", "status", "content"), expected)
    assert log_df.dtypes == table(spark, "source_files").dtypes


def test_web_client_sets_both_timeouts_and_follows_redirects(monkeypatch):
    captured = {}

    def fake_request(_session, method, url, **kwargs):
        captured.update(kwargs, method=method, url=url)
        return SimpleNamespace(status_code=503, content=b"busy")

    monkeypatch.setattr(requests.Session, "request", fake_request)
    with web_client() as get:
        assert get("https://grids.example/a.nc") == (503, b"busy")
    assert (captured["method"], captured["timeout"], captured["allow_redirects"]) == (
        "GET",
        (20, 200),
        True,
    )


def test_transport_error_fails_job(spark):
    def raise_connection_error(uri):
        raise ConnectionError(f"no route to {uri}")

    uris_df = create_local_df(spark, [("https://grids.example/a.nc",)], "uri string")
    with pytest.raises(PySparkException, match="no route"):
        download(uris_df, lambda: nullcontext(raise_connection_error)).collect()


def test_point_request_uris_are_built_from_columns(spark):
    point_params = {
        "start_day": "20221101",
        "end_day": "20221102",
        "latitude": 39.46,
        "longitude": -0.3,
        "parameters": "A;B",
    }
    request_rows = {"request_id": 1, "kind": "point", **point_params}, {
        "request_id": 2,
        "kind": "availability",
    }
    requests_df = table(spark, "point_replies", *request_rows)
    responses_df = point_service.fetch_responses(
        requests_df.drop("requested_at", "status", "body"),
        "https://api.example/point",
        "https://api.example/sources",
        client=lambda: nullcontext(lambda uri: (200, uri.encode())),
    )
    query = "start=20221101&end=20221102&latitude=39.46&longitude=-0.3&parameters=A%3BB&format=json&time-standard=utc"
    expected = [
        (1, f"https://api.example/point?{query}"),
        (2, "https://api.example/sources"),
    ]
    assert_same_rows(responses_df.select("request_id", "body"), expected)


def _make_response(
    request_id: int, body: dict | str | None, asked: str = "2022-11-05", **overrides
) -> dict:
    body = json.dumps(body) if isinstance(body, dict) else body
    request = {
        "request_id": request_id,
        "requested_at": at(asked),
        "kind": "point",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    return {**request, "status": 200, "body": body, **overrides}


def _make_series_body(hourly_values: dict, fill_value: float = -999.0) -> dict:
    return {
        "header": {"fill_value": fill_value},
        "point": [2.0, 1.0],
        "series": {"KT": hourly_values},
    }


def test_parses_hourly_values_only_from_complete_bodies(spark):
    hourly_values = {
        "2022110100": 1,
        "2022110101": None,
        "2022110102": -99,
        "2022110103": -999,
        "x": 5,
    }
    valid_body = json.dumps(_make_series_body(hourly_values, fill_value=-99.0))
    truncated_bodies = [valid_body[:length] for length in range(len(valid_body))]
    trailing_data_bodies = [
        valid_body + suffix
        for suffix in (
            " trailing",
            " junk }",
            valid_body[:-1],
            f",{valid_body}",
            "]",
            ',{"mark":""}]',
        )
    ]
    invalid_bodies = [
        None,
        "[]",
        "null",
        "<html></html>",
        f"[{valid_body}]",
        *trailing_data_bodies,
        *truncated_bodies,
    ]
    responses = [
        _make_response(0, valid_body),
        _make_response(1, valid_body, status=429),
        *(_make_response(2 + n, body) for n, body in enumerate(invalid_bodies)),
    ]
    responses = table(spark, "point_replies", *responses)
    values_df = point_service.parse_hourly_values(responses)
    expected = [
        (0, at(f"2022-11-01T0{hour}"), value)
        for hour, value in enumerate([1.0, None, None, -999.0])
    ]
    assert_same_rows(values_df.select("request_id", "time", "value"), expected)
    failure_counts_df = (
        point_service.failed_requests(responses).groupBy("problem").count()
    )
    assert_same_rows(
        failure_counts_df, [("refused", 1), ("unreadable_body", len(invalid_bodies))]
    )
    plan = explain_plan(point_service.parse_hourly_values(responses.coalesce(1)))
    assert (
        plan.count("from_json(") == 4
    ), "once each for completeness, body, header and hours"


def test_field_type_mismatch_does_not_invalidate_response(spark):
    valid_body = _make_series_body({"2022110100": 1.5})
    malformed_series = [
        {"series": {"A": bad_value, **valid_body["series"], "Z": bad_value}}
        for bad_value in ([], [1], "x", 5, None, {"key": {}})
    ]
    malformed_fields = [
        {"header": "x"},
        {"header": [1]},
        {"header": {"fill_value": {}}},
        {"sources": ["a"]},
        {"mark": []},
    ]
    responses_df = table(
        spark,
        "point_replies",
        *(
            _make_response(n, valid_body | override)
            for n, override in enumerate(malformed_series + malformed_fields)
        ),
    )
    values_df = point_service.parse_hourly_values(responses_df).select(
        "request_id", "parameter", "value"
    )
    assert_same_rows(values_df, [(request_id, "KT", 1.5) for request_id in range(11)])
    assert point_service.failed_requests(responses_df).isEmpty()

    availability_response = _make_response(
        1, {"series": 1, "sources": ["a", {"product": "flux"}]}, kind="availability"
    )
    availability_df = point_service.availability(
        table(spark, "point_replies", availability_response)
    )
    assert_same_rows(
        availability_df.select("position", "product"), [(0, None), (1, "flux")]
    )


def test_series_keeps_latest_non_missing_value(spark):
    responses_df = table(
        spark,
        "point_replies",
        _make_response(
            9,
            _make_series_body({"2022110100": 1.0, "2022110101": 1.0}),
            asked="2022-11-02",
        ),
        _make_response(2, _make_series_body({"2022110100": 2.0, "2022110101": -999.0})),
        _make_response(3, _make_series_body({"2022110100": 0.5})),
        _make_response(4, _make_series_body({"2022110100": 7.0}), latitude=NAN),
    )
    latest_df = point_service.get_latest_series(responses_df).select(
        "time", "value", "request_id", "versions"
    )
    assert_same_rows(
        latest_df, [(at("2022-11-01T00"), 0.5, 3, 3), (at("2022-11-01T01"), 1.0, 9, 1)]
    )


def test_availability_reports_lag_per_source(spark):
    sources = [
        {"product": "flux", "cadence": "daily", "latest": "2022-11-07"},
        {"latest": "2022-11-1"},
        None,
    ]
    responses = _make_response(
        1, {"sources": sources}, kind="availability"
    ), _make_response(2, {"sources": sources})
    availability_df = point_service.availability(
        table(spark, "point_replies", *responses)
    )
    assert_same_rows(
        availability_df,
        [
            (1, 0, "flux", "daily", parse_date("2022-11-07"), -2),
            *((1, n, *[None] * 4) for n in (1, 2)),
        ],
    )


def test_csv_parser_preserves_text_and_reports_rejection_reasons(spark):
    long_name = "x, " * 40_000
    valid_lines = {
        'Álta,"A, ""l"" ta",4.6,-74,NA,null, a ,"",7': (
            "Álta",
            'A, "l" ta',
            4.6,
            -74.0,
            "NA",
            "null",
            " a ",
            None,
            7,
        ),
        f'#1 \\,"{long_name}",95,,,, ,-0.5,': (
            "#1 \\",
            long_name,
            95.0,
            None,
            None,
            None,
            " ",
            -0.5,
            None,
        ),
        ",,,,,,,,": (None,) * 9,
    }
    invalid_lines = {
        "a,a,1,1,c,c,c,1": "wrong_field_count",
        "a,a,1,1,c,c,c,1,1,": "wrong_field_count",
        "   ": "wrong_field_count",
        "a," * 30_000: "wrong_field_count",
        "a,a,1e3,1,c,c,c,1,1": "bad_lat",
        "a,a,1, 1,c,c,c,1,1": "bad_lng",
        "a,a,1,1,c,c,c,NA,1": "bad_population",
        "a,a,1,1,c,c,c,1,1.0": "bad_id",
        "a,a,1,1,c,c,c,1,9223372036854775808": "bad_id",
    }
    numbered_lines = list(
        enumerate([EXPORT_HEADER, "", *valid_lines, *invalid_lines, EXPORT_HEADER])
    )
    parsed_df = parse_lines(
        create_local_df(spark, numbered_lines, "line_no long, line string")
    )
    assert_same_rows(
        parsed_df.filter("problem IS NULL").drop("line_no", "line", "problem"),
        list(valid_lines.values()),
    )
    assert_same_rows(
        parsed_df.filter("problem IS NOT NULL").select("line", "problem"),
        list(invalid_lines.items()),
    )


def test_csv_round_trip_preserves_random_text(spark):
    rng = random.Random(11)

    def make_text() -> str:
        return "".join(
            rng.choices([*"\", \t\\#'é\u0301\u2028", "NA"], k=rng.randrange(5))
        )

    def to_csv_line(record: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(record)
        return buffer.getvalue()

    records = [
        [
            make_text(),
            make_text(),
            1.5,
            2.5,
            make_text(),
            make_text(),
            make_text(),
            3.5,
            city_id,
        ]
        for city_id in range(3_000)
    ]
    lines_df = create_local_df(
        spark, list(enumerate(map(to_csv_line, records))), "line_no long, line string"
    )
    expected = [
        (*(None if value == "" else value for value in record), None)
        for record in records
    ]
    assert_same_rows(parse_lines(lines_df).drop("line_no", "line"), expected)


def test_city_export_is_parsed_using_its_header_and_appended(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        '"id","lng","lat","capital"\n5,-74.5,4.0,yes\nfive,0,0,no\n\n6,1,,no\n'
    )
    (tmp_path / "b.csv").write_text('"id","lng","lat","capital"\n4,0.0003,2,\n')
    for _ in range(2):
        cities.load_city_export(warehouse, f"{tmp_path}/*.csv")
    expected = [
        (5, "yes", 0, "POINT (-74.5 4)"),
        (6, "no", 1, None),
        (4, None, 2, "POINT (0.0003 2)"),
    ]
    assert_same_rows(
        warehouse.read(cities.CITIES_TABLE).drop("lng", "lat"), expected * 2
    )
    assert_same_rows(
        warehouse.read(cities.REJECTED_LINES_TABLE), [(3, "five,0,0,no", "bad_id")] * 2
    )
