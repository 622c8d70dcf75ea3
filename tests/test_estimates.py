"""Compare approximations with exact values and evaluate models on held-out laps."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pitwall.queries import estimates
from tests import worlds
from tests.compare import assert_same_rows, collect_rows

SPLITS = ["split1_ms", "split2_ms", "split3_ms"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def has_status(laps, *statuses):
    return laps.lap_info.str.rstrip(" ").isin(statuses)


def clean_laps(data_dir):
    laps = table(data_dir, "lap")
    return laps[(laps.laptime_ms > 0) & ~has_status(laps, "DNF", "RET", "DSQ", "PIT")]


def split_by_time(laps):
    is_train = laps.date_time < estimates.TRAIN_UNTIL
    return laps[is_train], laps[~is_train]


def compute_roc_auc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_quantiles_are_observed_lap_times_within_half_percent_rank_error(
    spark, data_dir
):
    laps = clean_laps(data_dir).merge(table(data_dir, "car"))
    groups = (
        pd.concat([laps, laps.assign(drivetrain="ALL")])
        .groupby(["id_track", "drivetrain"])
        .laptime_ms
    )
    rows = estimates.laptime_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_laps for row in rows} == groups.size().to_dict()
    for row in rows:
        times = groups.get_group(row[:2])
        assert row.p05_ms <= row.p50_ms <= row.p95_ms
        for quantile, value in zip([0.05, 0.5, 0.95], row[3:]):
            assert (times == value).any()
            assert (times < value).sum() <= (quantile + 0.005) * len(times) + 1
            assert (times <= value).sum() >= (quantile - 0.005) * len(times) - 1


def test_share_slower_is_within_tolerance_and_monotonic(spark, data_dir):
    laps = clean_laps(data_dir)
    result = estimates.best_lap_percentile(spark, data_dir).toPandas()
    best_times = laps.groupby(["id_driver", "id_track"]).laptime_ms.min()
    assert (
        result.set_index(["id_driver", "id_track"]).best_ms.to_dict()
        == best_times.to_dict()
    )
    for track, rows in result.sort_values("best_ms").groupby("id_track"):
        times = laps.laptime_ms[laps.id_track == track].to_numpy()
        exact = (times > rows.best_ms.to_numpy()[:, None]).mean(axis=1)
        assert (abs(rows.share_slower - exact) <= 0.005 + 1 / len(times)).all()
        assert rows.share_slower.is_monotonic_decreasing


def test_active_drivers_counts_distinct_drivers_per_subtotal(spark, data_dir):
    groups = {}
    for lap in table(data_dir, "lap").itertuples():
        track = lap.id_track
        month = lap.date_time.date().replace(day=1)
        for key in (
            ("track_month", track, month),
            ("track", track, None),
            ("month", None, month),
        ):
            groups.setdefault(key, []).append(lap.id_driver)
        groups.setdefault(("total", None, None), []).append(lap.id_driver)
    rows = estimates.active_drivers(spark, data_dir).collect()
    assert {row[:3]: row.n_laps for row in rows} == {
        key: len(drivers) for key, drivers in groups.items()
    }
    assert all(
        row.n_drivers == pytest.approx(len(set(groups[row[:3]])), rel=0.03)
        for row in rows
    )


def test_driver_car_effects_match_row_level_backfitting(spark, odd_dir):
    laps = clean_laps(odd_dir)
    priors = {"track": 0, "car": 5, "driver": 5}
    effects = pd.DataFrame(0.0, laps.index, list(priors))
    for _ in range(10):
        for name, prior in priors.items():
            other_effects = effects.drop(columns=name).sum(axis=1)
            residuals = (np.log(laps.laptime_ms) - other_effects).groupby(
                laps[f"id_{name}"]
            )
            effects[name] = residuals.transform("sum") / (
                residuals.transform("size") + prior
            )
    expected = [
        (name, int(row_id), len(group), float(np.exp(group.iloc[0])))
        for name in priors
        for row_id, group in effects[name].groupby(laps[f"id_{name}"])
    ]
    assert_same_rows(estimates.driver_car_effects(spark, odd_dir), expected)


def test_lap_time_model_outperforms_track_median_baseline(spark, sample_dir):
    train_laps, test_laps = split_by_time(clean_laps(sample_dir))
    baselines = test_laps.set_index("id_lap").id_track.map(
        train_laps.groupby("id_track").laptime_ms.median()
    )
    result = estimates.predict_laptime(spark, sample_dir).toPandas()
    assert result.id_lap.is_unique
    assert (
        result.set_index("id_lap").baseline_ms.to_dict() == baselines.dropna().to_dict()
    )
    error = {
        c: (abs(result[c] / result.laptime_ms - 1)).median()
        for c in ("baseline_ms", "predicted_ms")
    }
    assert error["predicted_ms"] < 0.4 * error["baseline_ms"]


def test_retirement_risk_is_calibrated_and_meets_auc_threshold(spark, sample_dir):
    train_laps, test_laps = split_by_time(table(sample_dir, "lap"))
    result = estimates.predict_retirement(spark, sample_dir).toPandas()
    retired = has_status(test_laps, "DNF", "RET")
    assert sorted(zip(result.id_lap, result.retired)) == sorted(
        zip(test_laps.id_lap, retired)
    )
    assert result.risk.mean() == pytest.approx(
        has_status(train_laps, "DNF", "RET").mean(), rel=0.25
    )
    assert compute_roc_auc(result.retired, result.risk) > 0.6


def test_pit_scores_identify_pit_laps(spark, sample_dir):
    _, test_laps = split_by_time(table(sample_dir, "lap"))
    test_laps = test_laps[
        (test_laps.laptime_ms > 0) & ~has_status(test_laps, "DNF", "RET", "DSQ")
    ]
    result = estimates.detect_pit_laps(spark, sample_dir).toPandas()
    assert sorted(zip(result.id_lap, result.marked_pit)) == sorted(
        zip(test_laps.id_lap, has_status(test_laps, "PIT"))
    )
    assert compute_roc_auc(result.marked_pit, result.pit_score) > 0.98


@pytest.mark.parametrize(
    ("query", "column", "ceiling", "tamper"),
    [
        (
            estimates.predict_laptime,
            "predicted_ms",
            1e9,
            lambda lap: {"laptime_ms": 2 * lap["laptime_ms"]},
        ),
        (
            estimates.predict_retirement,
            "risk",
            1,
            lambda lap: {"lap_info": "DNF", "split3_ms": None},
        ),
        (
            estimates.detect_pit_laps,
            "pit_score",
            1,
            lambda lap: {"lap_info": lap["lap_info"] or "PIT"},
        ),
    ],
    ids=["laptime", "retirement", "pit"],
)
def test_predictions_have_no_target_leakage(
    spark, odd_world, odd_dir, tmp_path, query, column, ceiling, tamper
):
    cutoff = estimates.TRAIN_UNTIL
    laps = [
        lap | tamper(lap) if lap["date_time"] >= cutoff else lap
        for lap in odd_world["lap"]
    ]
    original_predictions = collect_rows(query(spark, odd_dir).select("id_lap", column))
    assert original_predictions and all(
        0 <= value <= ceiling for _, value in original_predictions
    )
    tampered_dir = worlds.write(odd_world | {"lap": laps}, tmp_path)
    tampered_predictions = dict(
        query(spark, tampered_dir).select("id_lap", column).collect()
    )
    assert tampered_predictions == pytest.approx(
        dict(original_predictions), rel=1e-4, abs=1e-6
    )


@pytest.mark.parametrize(
    "train_until", [datetime(2000, 1, 1), worlds.at(1)], ids=["no laps", "one lap"]
)
def test_models_handle_insufficient_training_data(spark, club_dir, train_until):
    for query in (estimates.predict_retirement, estimates.detect_pit_laps):
        scores = [row[-1] for row in query(spark, club_dir, train_until).collect()]
        assert scores and all(0 <= score <= 1 for score in scores)
    predicted = [
        row[-1]
        for row in estimates.predict_laptime(spark, club_dir, train_until).collect()
    ]
    assert predicted == pytest.approx([46800000] * 2 if train_until.year > 2000 else [])


def test_imputed_splits_sum_to_lap_time_and_match_track_proportions(spark, data_dir):
    laps = clean_laps(data_dir).set_index("id_lap").sort_index()
    n_missing = laps[SPLITS].isna().sum(axis=1)
    incomplete = laps[(n_missing > 0) & (laps[SPLITS].sum(axis=1) <= laps.laptime_ms)]
    imputed = (
        estimates.estimate_missing_splits(spark, data_dir)
        .toPandas()
        .set_index("id_lap")
        .sort_index()
    )
    assert imputed.n_filled.to_dict() == n_missing[incomplete.index].to_dict()
    assert (imputed[SPLITS].sum(axis=1) == incomplete.laptime_ms).all() and (
        imputed[SPLITS] >= 0
    ).all(axis=None)
    assert (incomplete[SPLITS].fillna(imputed[SPLITS]) == imputed[SPLITS]).all(
        axis=None
    )

    complete = laps[n_missing == 0]
    median_shares = (
        complete[SPLITS]
        .div(complete.laptime_ms, axis=0)
        .groupby(complete.id_track)
        .median()
    )
    for lap_id, lap in imputed[imputed.n_filled == 3].iterrows():
        assert (
            abs(
                lap[SPLITS] / lap.laptime_ms
                - median_shares.loc[incomplete.id_track[lap_id]]
            )
            < 0.02
        ).all()


def test_splits_are_imputed_evenly_when_no_lap_is_complete(spark, tmp_path):
    lap = worlds.make_small_dataset()["lap"][-1] | {"laptime_ms": 100}
    imputed_df = estimates.estimate_missing_splits(
        spark, worlds.write({"lap": [lap]}, tmp_path)
    )
    assert collect_rows(imputed_df) == [(9, 100, 3, 33, 33, 34)]


def test_car_clusters_are_compact_and_numbered_by_power(spark, data_dir):
    cars = table(data_dir, "car").merge(table(data_dir, "car_engine"))
    cars = cars.merge(
        estimates.cluster_cars(spark, data_dir).toPandas(), how="outer", validate="1:1"
    )
    log_features = np.log(cars[["bhp", "curb_weight", "displacement"]].astype(float))
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).loc[
        :, log_features.nunique() > 1
    ]
    centroids = points.groupby(cars.car_class).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(
        range(1, min(6, len(points.drop_duplicates())) + 1)
    )
    assert (centroids.bhp.diff().dropna() > -1e-9).all()
    assert (cars.class_size == cars.groupby("car_class").id_car.transform("size")).all()
    assert np.allclose(cars.distance, distances[cars.index, cars.car_class - 1])
    assert (distances.argmin(axis=1) + 1 == cars.car_class).mean() >= 0.98
    assert (cars.distance**2).sum() <= 0.3 * (points**2).to_numpy().sum()
