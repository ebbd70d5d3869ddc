"""Test approximate aggregates against exact results, and forecast models on held-out attempts."""

import logging
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, median

import pytest

from metaferry.forecast import jobs as forecast
from metaferry.functions.sql import PARSED_TABLES
from metaferry.storage.jobs import approx_file_size_quantiles
from metaferry.storage.sql import DATA_FILE_SIZES
from metaferry.usage.jobs import approx_schema_users
from metaferry.usage.sql import EXACT_SCHEMA_USERS
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import assert_rows_equal, day, entry, rows, run_sql, write_exports

CUTOFF = day(59)


@pytest.mark.parametrize("is_sample", [True, False], ids=["sample", "awkward"])
def test_size_quantile_rank_error_is_within_half_a_percent(
    spark, sample_data, exports, is_sample
):
    data_dir = (
        str(sample_data / "sf0.01")
        if is_sample
        else exports(**EdgeCaseEstateGenerator(7).exports())
    )
    sizes_by_provider = dict(rows(run_sql(DATA_FILE_SIZES, data_dir)).keys())

    results = approx_file_size_quantiles(spark, data_dir).collect()
    assert sorted(row.provider for row in results) == sorted(sizes_by_provider)
    for provider, num_files, *estimates in results:
        sizes = sizes_by_provider[provider]
        assert num_files == len(sizes)
        for quantile, size in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert size in sizes
            assert bisect_right(sizes, size) >= (quantile - 0.005) * num_files
            assert bisect_left(sizes, size) <= (quantile + 0.005) * num_files


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, exports):
    data_dir = exports(**EdgeCaseEstateGenerator(7).exports())
    expected = rows(run_sql(EXACT_SCHEMA_USERS, data_dir))
    assert_rows_equal(approx_schema_users(spark, data_dir), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, exports):
    accesses = [("big", f"t{n % 700}", f"user{n % 45_000}") for n in range(60_000)]
    accesses += [("small", "t", name) for name in ("ann", "Ann", "", None)] + [
        ("unused", "t", None)
    ]
    log = [
        (n, day(0), user, "SELECT", table, None, schema)
        for n, (schema, table, user) in enumerate(accesses)
    ]
    log += [
        (-n, day(0), "x", "SELECT", invalid_name, None, None)
        for n, invalid_name in enumerate(["a..b", "`a"], 1)
    ]
    users, tables = defaultdict(set), defaultdict(set)
    for schema, table, user in accesses:
        users[schema] |= {user} - {None}
        tables[schema].add(table)

    results = approx_schema_users(spark, exports(access_log=log)).collect()
    assert sorted(row.database_name for row in results) == sorted(tables)
    for row in results:
        assert row.approx_users == pytest.approx(
            len(users[row.database_name]), rel=0.05
        )
        assert row.approx_tables == pytest.approx(
            len(tables[row.database_name]), rel=0.05
        )


def simulate_migration_history() -> dict[str, list[tuple]]:
    """Simulate clone attempts, plus edge cases. CSV tables mostly fail; duration grows with size."""
    rng = random.Random(0)
    tables = [("s", "blank", False, None)]
    files = []
    attempts = []
    for n in range(900):
        provider = rng.choice(["csv", "orc", "parquet"])
        size = int(10 ** rng.uniform(6, 11))
        tables.append(
            entry(f"s.t{n}", Type="MANAGED", Provider=provider, Location=f"/lake/{n}/")
        )
        files += [
            (f"/lake/{n}", "part", size, day(0)),
            (f"/lake/{n}", "_log", 10**12, day(0)),
        ]
        message = (
            "Error"
            if rng.random() < (0.9 if provider == "csv" else 0.05)
            else "Complete"
        )
        duration_ms = int((2000 + size / 1e5) * rng.lognormvariate(0, 0.2))
        name = rng.choices([f"t{n}", "blank", "unlisted"], [30, 1, 1])[0]
        attempts.append(
            (n, day(n / 10), 1, "clone_managed", "s", name, duration_ms, message)
        )
    attempts.append((-1, day(70), 1, "clone_path", "s", "t0", None, None))
    attempts.append((-2, day(70), 1, "create_schema", "s", None, 5, "Complete"))
    return {
        "source_tables": tables,
        "storage_files": files,
        "outcome_log": attempts * 2,
    }


@pytest.fixture(scope="module", params=["sample", "simulated"])
def trained(request, spark, sample_data, tmp_path_factory) -> dict:
    """Train both models and return the data and model paths, logged attempts and predictions."""
    models_dir = str(tmp_path_factory.mktemp("models"))
    if request.param == "sample":
        data_dir = str(sample_data / "sf0.01")
    else:
        data_dir = write_exports(
            tmp_path_factory.mktemp("history"), simulate_migration_history()
        )
    query = f"SELECT DISTINCT *, started_at < '{CUTOFF}+00' AS is_past FROM outcome_log"
    return {
        "data_dir": data_dir,
        "models_dir": models_dir,
        "attempts": run_sql(query, data_dir).to_pylist(),
        "risks": forecast.predict_attempt_failure(
            spark, data_dir, output_dir=models_dir
        ).collect(),
        "times": forecast.predict_clone_duration(
            spark, data_dir, output_dir=models_dir
        ).collect(),
    }


def test_failure_model_beats_failure_rate_baseline(trained):
    finished = [
        a for a in trained["attempts"] if a["table_name"] and a["message"] is not None
    ]
    base_rate = fmean(a["message"] != "Complete" for a in finished if a["is_past"])
    holdout = {
        a["attempt_id"]: a["message"] != "Complete"
        for a in finished
        if not a["is_past"]
    }

    assert sorted((row.attempt_id, row.failed) for row in trained["risks"]) == sorted(
        holdout.items()
    )
    brier_score = fmean(
        (row.failure_probability - row.failed) ** 2 for row in trained["risks"]
    )
    assert brier_score <= 0.75 * fmean(
        (base_rate - failed) ** 2 for failed in holdout.values()
    )


def test_duration_model_beats_median_baseline(trained):
    clones = [
        attempt
        for attempt in trained["attempts"]
        if attempt["step_name"].startswith("clone") and attempt["message"] == "Complete"
    ]
    median_ms = median(clone["duration_ms"] for clone in clones if clone["is_past"])
    holdout = {
        clone["attempt_id"]: clone["duration_ms"]
        for clone in clones
        if not clone["is_past"]
    }

    assert sorted(row[:2] for row in trained["times"]) == sorted(holdout.items())
    log_mae = fmean(
        abs(math.log(row.predicted_ms / row.duration_ms)) for row in trained["times"]
    )
    assert log_mae <= 0.7 * fmean(
        abs(math.log(median_ms / actual)) for actual in holdout.values()
    )


def test_saved_models_score_unmigrated_tables(spark, trained):
    unmigrated_query = f"""
        WITH {PARSED_TABLES}
        SELECT database_name, table_name
        FROM parsed_tables ANTI JOIN target_tables USING (database_name, table_name)
        WHERE table_type IN ('MANAGED', 'EXTERNAL')"""
    data_dir = trained["data_dir"]
    models_dir = trained["models_dir"]
    results = forecast.forecast_remaining_work(
        spark, data_dir, models_dir=models_dir
    ).collect()
    assert sorted(row[:2] for row in results) == sorted(
        rows(run_sql(unmigrated_query, data_dir))
    )
    for row in results:
        assert 0 <= row.failure_probability <= 1
        assert (row.predicted_ms is not None) == (row.step_name == "clone_managed")


@pytest.mark.parametrize(
    "job", [forecast.predict_attempt_failure, forecast.predict_clone_duration]
)
def test_predictions_have_no_target_leakage(spark, tmp_path, caplog, job):
    def alter_holdout_outcome(attempt: tuple) -> tuple:
        *other_fields, duration_ms, message = attempt
        return (
            attempt
            if attempt[1] < CUTOFF
            else (*other_fields, 77 * (duration_ms or 1), "Complete")
        )

    def get_predictions(name: str, rows_by_export: dict) -> set:
        result_df = job(spark, write_exports(tmp_path / name, rows_by_export))
        return set(rows(result_df.select("attempt_id", result_df.columns[-1])))

    original = EdgeCaseEstateGenerator(seed=8).exports()
    altered = original | {
        "outcome_log": list(map(alter_holdout_outcome, original["outcome_log"]))
    }
    with caplog.at_level(logging.INFO, "metaferry"):
        assert (
            set()
            < get_predictions("real", original)
            <= get_predictions("changed", altered)
        )
    assert "error since" in caplog.text
