"""Tests that rerunning a job with the same output directory picks up input changes."""

from statmill.plans.archive import upsert_revisions
from statmill.plans.sentiment import latest_model_version
from statmill.plans.workflow import register_model
from tests.support import add_rows, at_minute, sorted_rows


def test_externally_registered_versions_are_included_and_not_reused(
    spark, data_dir, output_dir
):
    weights = [("m", "1", "great", 1.0)]
    add_rows(
        data_dir, model_versions=[("m", "1", at_minute(0), None)], model_weights=weights
    )
    register_model(spark, data_dir, output_dir)
    new_versions = [
        ("m", "2", at_minute(1), None),
        ("m", "7", at_minute(1), None),
        ("other", "1", at_minute(1), None),
    ]
    add_rows(data_dir, model_versions=new_versions, serving_endpoints=[])
    assert sorted_rows(
        register_model(spark, data_dir, output_dir).drop("n_tokens")
    ) == [
        ("m", "1", False, False),
        ("m", "2", False, False),
        ("m", "7", False, False),
        ("m", "8", True, True),
        ("other", "1", False, True),
    ]
    latest_df = latest_model_version(spark, data_dir, output_dir)
    assert sorted_rows(latest_df) == [("m", "8", 4), ("other", "1", 1)]


def test_archive_inserts_updates_and_deletes_propagate_to_observations(
    spark, tmp_path, output_dir
):
    def run_upsert(subdir, **values):
        rows = [
            (series_id, "2020", "Q01", value, None, "f")
            for series_id, value in values.items()
        ]
        revisions = [
            (n, series_id, "2020", "Q01", "5", None, at_minute(0))
            for n, series_id in enumerate("BCF")
        ]
        data_dir = add_rows(
            tmp_path / subdir, series_rows=rows, series_revisions=revisions
        )
        result_df = upsert_revisions(spark, data_dir, output_dir)
        return sorted_rows(result_df.select("series_id", "value", "action"))

    run_upsert("first", A="1", B="1", E="1", F="1")
    assert run_upsert("second", A="2", B="5", C="1", D="-") == [
        ("A", 2.0, "unchanged"),
        ("B", 5.0, "unchanged"),
        ("C", 5.0, "updated"),
        ("D", None, "unchanged"),
        ("F", 5.0, "inserted"),
    ]
