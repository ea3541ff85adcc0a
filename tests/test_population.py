"""Tests for population API snapshots across runs. The malformed responses are synthetic."""

import json

from statmill.plans import population
from statmill.storage.snapshots import SnapshotStore
from statmill.storage.workspace import Workspace
from tests.support import (
    add_rows,
    at_minute,
    make_df,
    collect_rows,
    sorted_rows,
    stop_before_writing,
)


def make_response(response_id, minute, body, status=200):
    return response_id, "url", at_minute(minute), status, body


def test_snapshot_is_replaced_only_by_newer_valid_response(spark, output_dir, caplog):
    store = SnapshotStore(Workspace(spark, output_dir))

    def update(*responses):
        store.update(make_df(spark, responses, "api_responses"))
        return collect_rows(store.read().select("response_id", "body"))

    assert update(make_response(1, 0, "<html>")) == []
    assert "Population urls with failed calls: 1" in caplog.text
    pretty_json = json.dumps({"data": [{"Nation": "two\nlines"}]}, indent=2)
    expected = [(2, '{ "data": [ { "Nation": "two\\nlines" } ] }')]
    assert update(make_response(2, 5, pretty_json)) == expected
    assert (
        update(
            make_response(3, 6, '{"data": ['),
            make_response(4, 7, "{}", 500),
            make_response(5, 4, "{}"),
        )
        == expected
    )
    with stop_before_writing("landing/population"):
        update(make_response(6, 8, "{}"))
    assert collect_rows(store.read().select("response_id", "body")) == expected
    assert update(make_response(6, 8, "{}")) == [(6, "{}")]


def test_load_stores_flattened_records_and_logs_urls_without_records(
    spark, data_dir, output_dir, caplog
):
    body = '{"data": [null, {"Nation ID": "N\\u0031", "Year": "2013", "Population": 110.7}]}'
    empty_response = (2, "barren", at_minute(0), 200, '{"data": []}')
    add_rows(data_dir, api_responses=[make_response(1, 0, body), empty_response])
    population.load_population(spark, data_dir, output_dir)
    assert sorted_rows(Workspace(spark, output_dir).snapshot("population").read()) == [
        ("url", 0, None, None, None, None),
        ("url", 1, "N1", None, 2013, 110),
    ]
    assert 'give no records: 1, for example {"url":"barren"}' in caplog.text


def test_field_types_are_inferred_from_json_literal_format(spark, data_dir):
    body = '{"data": [{"a": 1, "b": 1.0, "c": 1e2, "d": "1", "e": 123456789012345678901234567890}]}'
    add_rows(data_dir, api_responses=[make_response(1, 0, body)])
    fields_df = population.infer_population_schema(spark, data_dir).select(
        "field_name", "field_type"
    )
    expected = {
        "a": "bigint",
        "b": "double",
        "c": "double",
        "d": "string",
        "e": "bigint",
    }
    assert dict(collect_rows(fields_df)) == expected


def test_json_encoded_string_is_not_parsed_as_record(spark, data_dir):
    encoded_record = json.dumps({"Year": 2014, "Population": 9, "Extra": 1})
    body = json.dumps({"data": [{"Year": 2013, "Population": 100}, encoded_record]})
    add_rows(data_dir, api_responses=[(1, "u", at_minute(0), 200, body)])
    records_df = population.load_population(spark, data_dir).select(
        "position", "year", "population"
    )
    assert sorted_rows(records_df) == [(0, 2013, 100), (1, None, None)]
    fields_df = population.infer_population_schema(spark, data_dir).select(
        "field_name", "n_present"
    )
    assert sorted_rows(fields_df) == [("Population", 1), ("Year", 1)]
    assert collect_rows(population.check_api_responses(spark, data_dir)) == [
        (1, "ok", 2, 1, 0)
    ]
