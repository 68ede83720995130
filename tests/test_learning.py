"""Tests for the ML models: held-out accuracy, data leakage, and recovery of known structure in synthetic data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from phaselens.analysis.durations import select_state_durations
from phaselens.analysis.jobs import compute_positive_job_totals
from phaselens.functions.instants import DAY, HOUR, SECOND, to_micros
from phaselens.functions.phase import is_active
from phaselens.learning import neighbours
from phaselens.learning.applications import classify_jobs, detect_anomalous_jobs
from phaselens.learning.clusters import cluster_jobs
from phaselens.learning.convergence import ConvergenceWarning
from phaselens.learning.features import compute_pattern_mixes
from phaselens.learning.forecasts import predict_access_time, predict_long_pauses
from phaselens.learning.neighbours import find_similar_jobs
from phaselens.learning.regimes import detect_regimes
from phaselens.learning.time_scales import fit_time_scales
from phaselens.operators.ranking import top_k
from phaselens.plans import learning, named_queries
from phaselens.plans.learning import TRAINING_END
from phaselens.schema import BATCH_JOB_SCHEMA
from phaselens.sources.tables import read_batch_jobs, read_phases
from tests.compare import assert_same_rows
from tests.made_up import create_dataframe, make_phase

TRAINING_END_MICROS = to_micros(TRAINING_END)
EARLY_TRAINING_END = TRAINING_END.replace(year=2024)
MODEL_QUERY_NAMES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == learning.__name__
]


@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_models_return_finite_values_for_edge_case_rows(spark, awkward_dir, name):
    result = named_queries()[name](spark, awkward_dir).toPandas()
    non_nullable = result.drop(
        columns=["pct_active", "mean_jobs", "top_pattern"], errors="ignore"
    )
    assert np.isfinite(non_nullable.select_dtypes(float)).all(axis=None)


def test_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    phases = read_phases(spark, medium_dir)
    jobs = (
        cluster_jobs(phases)
        .join(compute_pattern_mixes(phases), "job_id", "right")
        .toPandas()
        .sort_values("job_id")
    )
    mixes = np.stack(jobs.mix)
    clusters = jobs.cluster.to_numpy()
    centroids = np.stack(
        [mixes[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)

    assert np.allclose(mixes.sum(axis=1), 1)
    assert np.allclose(jobs.distance, distances[np.arange(len(jobs)), clusters])
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert jobs.distance.sum() <= 0.8 * ((mixes - mixes.mean(axis=0)) ** 2).sum()
    assert list(
        cluster_jobs(phases.repartition(3)).toPandas().sort_values("job_id").cluster
    ) == list(clusters)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    phases = create_dataframe(
        spark,
        [
            make_phase(0, 1, [1], [1, 2]),
            make_phase(0, 1, [2], [3]),
            make_phase(0, 1, [99], [4]),
        ],
    )
    rows = sorted(cluster_jobs(phases).collect())
    assert [row.distance for row in rows] == [0, 0, 0] and rows[0].cluster == rows[
        1
    ].cluster != rows[2].cluster


def test_classifier_predicts_applications_without_label_leakage(spark, medium_dir):
    phases = read_phases(spark, medium_dir)
    batch_jobs = read_batch_jobs(spark, medium_dir)
    predictions = (
        classify_jobs(phases, batch_jobs, TRAINING_END).toPandas().sort_values("job_id")
    )
    assert (predictions.app == predictions.predicted_app)[
        predictions.app.notna()
    ].mean() >= 0.6
    assert predictions.confidence.between(0, 1).all() and predictions.job_id.is_unique

    masked_jobs = batch_jobs.withColumn(
        "app",
        expr(f"if(unix_micros(submitted_at) < {TRAINING_END_MICROS}, app, 'hidden')"),
    )
    masked_predictions = (
        classify_jobs(phases, masked_jobs, TRAINING_END)
        .toPandas()
        .sort_values("job_id")
    )
    assert list(masked_predictions.predicted_app) == list(predictions.predicted_app)


def test_access_time_model_beats_mean_baseline(spark, medium_dir):
    phases = read_phases(spark, medium_dir)
    batch_jobs = read_batch_jobs(spark, medium_dir)
    predictions = predict_access_time(phases, batch_jobs, TRAINING_END).toPandas()
    training_totals = compute_positive_job_totals(phases).join(
        batch_jobs.where(f"unix_micros(submitted_at) < {TRAINING_END_MICROS}"),
        "job_id",
        "semi",
    )
    baseline = training_totals.selectExpr("avg(ln(total_duration))").first()[0]
    assert predictions.predicted_log.notna().all() and predictions.job_id.is_unique
    assert ((predictions.predicted_log - predictions.log_total) ** 2).mean() <= 0.95 * (
        (baseline - predictions.log_total) ** 2
    ).mean()


@pytest.mark.parametrize(
    "n_training, app, estimate",
    [(0, None, None), (1, "solver", 0.0), (2, "solver", 0.0)],
)
def test_job_models_handle_little_or_no_training_data(spark, n_training, app, estimate):
    phases = create_dataframe(spark, [make_phase(0, 1, jobs=[0, 1, 9])])
    training_rows = [
        {"job_id": job_id, "app": "solver", "submitted_at": EARLY_TRAINING_END}
        for job_id in range(n_training)
    ]
    batch_jobs = create_dataframe(
        spark,
        [*training_rows, {"job_id": 9, "submitted_at": TRAINING_END}],
        BATCH_JOB_SCHEMA,
    )
    assert_same_rows(
        classify_jobs(phases, batch_jobs, TRAINING_END).collect(),
        [(9, None, app, app and 1.0)],
    )
    assert_same_rows(
        predict_access_time(phases, batch_jobs, TRAINING_END).collect(),
        [(9, 0.0, estimate)],
    )


def test_long_pauses_get_higher_probabilities_without_temporal_leakage(
    spark, medium_dir
):
    phases = read_phases(spark, medium_dir)
    pauses = predict_long_pauses(phases, TRAINING_END).toPandas()
    long_probs, short_probs = (
        pauses.probability[pauses.is_long == flag].to_numpy() for flag in (True, False)
    )
    assert pauses.probability.between(0, 1).all()
    assert (np.sign(long_probs[:, None] - short_probs).mean() + 1) / 2 >= 0.65

    cutoff_us = int(pauses.start_us.sort_values().iloc[len(pauses) // 2])
    shifted_end_us = expr(f"if(end_us > {cutoff_us}, end_us + {DAY}, end_us)")
    truncated_phases = phases.where(f"start_us <= {cutoff_us}").withColumn(
        "end_us", shifted_end_us
    )
    comparison = (
        predict_long_pauses(truncated_phases, TRAINING_END)
        .toPandas()
        .merge(pauses, on="start_us")
    )
    assert cutoff_us in set(comparison.start_us)
    assert np.allclose(comparison.probability_x, comparison.probability_y, atol=1e-6)


def test_long_pause_probability_is_one_half_without_training_data(spark):
    phases = create_dataframe(
        spark,
        [
            make_phase(TRAINING_END_MICROS - 1, TRAINING_END_MICROS + 1, [-1]),
            make_phase(TRAINING_END_MICROS, TRAINING_END_MICROS + 100_000, [-1]),
        ]
        * 2,
    )
    assert_same_rows(
        predict_long_pauses(phases, TRAINING_END).collect(),
        [(TRAINING_END_MICROS, TRAINING_END_MICROS + 100_000, True, 0.5)],
    )


def test_mixture_beats_single_gaussian_and_reports_correct_log_likelihood(
    spark, medium_dir
):
    phases = read_phases(spark, medium_dir)
    durations = select_state_durations(phases).where("duration > 0").toPandas()
    fits = fit_time_scales(phases).toPandas().sort_values("component")
    for state, rows in durations.groupby("state"):
        x = np.log10(rows.duration.to_numpy())
        fit = fits[fits.state == state]
        weight, mu, sigma = fit[["weight", "mu", "sigma"]].to_numpy().T
        density = (
            weight
            * np.exp(-(((x[:, None] - mu) / sigma) ** 2) / 2)
            / (sigma * np.sqrt(2 * np.pi))
        ).sum(axis=1)
        assert list(fit.n) == [len(x)] * 3 and list(mu) == sorted(mu)
        assert np.allclose([weight.sum(), weight @ mu], [1, x.mean()])
        assert np.allclose(fit.mean_loglik, np.log(density).mean(), rtol=0, atol=1e-9)
        assert np.log(density).mean() >= -np.log(2 * np.pi * np.e * x.var()) / 2 + 0.03


def test_mixture_recovers_three_modes_and_skips_state_with_two_values(spark):
    active_phases = (
        [make_phase(0, 10)] * 50
        + [make_phase(0, 10**4)] * 30
        + [make_phase(0, 10**9)] * 20
    )
    fit = fit_time_scales(
        create_dataframe(
            spark,
            [
                *active_phases,
                make_phase(0, 5, [-1]),
                make_phase(0, 9, [-1]),
                make_phase(0, 0, [-1]),
            ],
        )
    ).toPandas()
    assert set(fit.state) == {"active"}
    assert np.allclose(
        fit.sort_values("component")[["weight", "mu"]], [[0.5, 1], [0.3, 4], [0.2, 9]]
    )


def test_detects_synthetic_storm_and_lull_regimes(spark):
    rng, phases = random.Random(4), []
    for window in range(120):
        is_storm = window // 20 % 2 == 1
        for index in range(rng.randint(25, 35) if is_storm else rng.randint(2, 4)):
            start = DAY + window * 10 * SECOND + index * 1000
            lull_phase = make_phase(
                start, start + rng.randint(500, 900), [-1] if index else [2]
            )
            phases.append(
                make_phase(start, start + 50, [7, 8, 9], range(rng.randint(8, 12)))
                if is_storm
                else lull_phase
            )
    segments = sorted(detect_regimes(create_dataframe(spark, phases)).collect())
    assert [(row.start_us - DAY, row.end_us - DAY) for row in segments] == [
        (index * 200 * SECOND, (index + 1) * 200 * SECOND) for index in range(6)
    ]
    assert [(row.label, row.top_pattern) for row in segments] == [
        ("lull", 2),
        ("storm", 7),
    ] * 3


def test_regimes_cover_every_phase_and_all_recorded_time_once(spark, medium_dir):
    phases = read_phases(spark, medium_dir)
    segments = detect_regimes(phases).toPandas().sort_values("start_us")
    duration_us = expr("greatest(end_us - start_us, 0)")
    totals = phases.agg(
        count("*"), F.sum(duration_us), F.sum(when(is_active(), duration_us))
    ).first()
    assert tuple(segments[["n_phases", "recorded_us", "active_us"]].sum()) == tuple(
        totals
    )
    assert (segments.start_us.to_numpy()[1:] >= segments.end_us.to_numpy()[:-1]).all()

    by_label = segments.groupby("label").sum()
    active_ratio = by_label.active_us / by_label.recorded_us
    phase_rate = by_label.n_phases / by_label.recorded_us
    assert (
        segments.regime.nunique() >= 4
        and active_ratio.lull < 0.1 < active_ratio.steady
        and phase_rate.idxmax() == "storm"
    )


def test_idle_period_spanning_midnight_is_single_lull_segment(spark):
    start, end = 10 * HOUR, 30 * HOUR
    segments = detect_regimes(
        create_dataframe(
            spark,
            [
                make_phase(0, start),
                make_phase(start, end, [-1]),
                make_phase(end, 3 * DAY),
            ],
        )
    )
    assert_same_rows(
        segments.select("start_us", "end_us", "label", "recorded_us").collect(),
        [
            (0, start, "steady", start),
            (start, end, "lull", end - start),
            (end, 3 * DAY, "steady", 3 * DAY - end),
        ],
    )


def test_regimes_with_equal_load_are_distinguished_by_pattern_mix(spark):
    mixes = [[1, 2], [15, 16]] * 3
    phases = [
        make_phase(second * SECOND, (second + 1) * SECOND, mixes[second // 200])
        for second in range(1200)
    ]
    segments = sorted(detect_regimes(create_dataframe(spark, phases)).collect())
    expected = [(block * 200 * SECOND, mix[0]) for block, mix in enumerate(mixes)]
    assert [(row.start_us, row.top_pattern) for row in segments] == expected
    assert len({row.regime for row in segments}) == 2


@pytest.mark.parametrize(
    "module, query",
    [
        ("clusters", "cluster_jobs_by_pattern_mix"),
        ("logistic", "predict_long_idle"),
        ("time_scales", "fit_duration_mixture"),
    ],
)
def test_fit_warns_when_max_iterations_is_reached(
    spark, small_dir, monkeypatch, module, query
):
    monkeypatch.setattr(f"phaselens.learning.{module}._MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning, match="after 1 iterations"):
        named_queries()[query](spark, small_dir)


def test_flags_only_jobs_that_are_outliers_within_their_application(spark):
    rng = random.Random(5)
    job_profiles = {
        job: ([1, 2], 1000) if job < 30 else ([8, 9], 10**6) for job in range(60)
    }
    job_profiles |= {0: ([8, 9], 1000), 30: ([8, 9], 1000)}
    phases = [
        make_phase(
            0, int(duration * rng.uniform(0.5, 2)), [rng.choice(patterns)], [job]
        )
        for job, (patterns, duration) in job_profiles.items()
        for _ in range(rng.randint(40, 60))
    ]
    batch_job_rows = [
        {"job_id": job, "app": "solver" if job < 30 else "mesher"}
        for job in job_profiles
    ]
    scored = detect_anomalous_jobs(
        create_dataframe(spark, phases),
        create_dataframe(spark, batch_job_rows, BATCH_JOB_SCHEMA),
    ).toPandas()
    flagged = scored[scored.is_unusual].set_index("job_id").trait
    assert len(scored) == 60 and flagged.to_dict() == {
        0: "pattern_mix",
        30: "phase_length",
    }


def test_anomaly_flag_is_null_for_jobs_with_too_few_peers(spark):
    batch_jobs = create_dataframe(
        spark, [{"job_id": 10, "app": "solver"}], BATCH_JOB_SCHEMA
    )
    assert [
        row.is_unusual
        for row in detect_anomalous_jobs(
            create_dataframe(spark, [make_phase(0, 1)]), batch_jobs
        ).collect()
    ] == [None]


def test_similarity_search_has_high_recall_regardless_of_partitioning(
    spark, large_data_spark, medium_dir
):
    mixes = (
        compute_pattern_mixes(read_phases(spark, medium_dir))
        .toPandas()
        .sort_values("job_id")
    )
    points = np.stack(mixes.mix)
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    ).ravel()
    result = (
        find_similar_jobs(read_phases(spark, medium_dir))
        .toPandas()
        .sort_values(["job_id", "rank"])
    )
    query_points, neighbour_points = (
        points[np.searchsorted(mixes.job_id, result[name])]
        for name in ("job_id", "similar_job_id")
    )
    assert np.allclose(
        result.distance, np.linalg.norm(query_points - neighbour_points, axis=1)
    )
    assert (result.job_id != result.similar_job_id).all() and not result.duplicated(
        ["job_id", "similar_job_id"]
    ).any()
    assert (result.distance <= exact_distances + 1e-9).mean() >= 0.95

    tiled_result = find_similar_jobs(
        read_phases(large_data_spark, medium_dir).repartition(3), tile_size=50
    ).toPandas()
    assert np.allclose(
        tiled_result.sort_values(["job_id", "rank"]).distance, result.distance
    )


def test_similarity_search_returns_all_other_jobs_for_small_input(spark):
    result = find_similar_jobs(
        create_dataframe(
            spark,
            [
                make_phase(0, 1, [1], [1, 2]),
                make_phase(0, 1, [2], [3]),
                make_phase(0, 1, [99], [4]),
            ],
        )
    )
    distance = 2**0.5
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, distance),
        (2, 1, 1, 0.0),
        (2, 2, 3, distance),
        (3, 1, 1, distance),
        (3, 2, 2, distance),
    ]
    assert_same_rows(result.collect(), expected)


def test_jobs_in_sparse_cells_still_get_five_neighbours(spark):
    phases = create_dataframe(
        spark, [make_phase(0, 1, [job], [job]) for job in range(22)]
    )
    neighbour_counts = find_similar_jobs(phases, probes=1).groupBy("job_id").count()
    assert_same_rows(neighbour_counts.collect(), [(job, 5) for job in range(22)])


def test_prunes_distant_candidates_before_ranking_without_losing_neighbours(
    spark, medium_dir, monkeypatch
):
    top_k_inputs = []
    monkeypatch.setattr(
        neighbours,
        "top_k",
        lambda df, *args: top_k_inputs.append(df) or top_k(df, *args),
    )
    phases = read_phases(spark, medium_dir)
    points = np.stack(
        compute_pattern_mixes(phases).toPandas().sort_values("job_id").mix
    )
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    ).ravel()
    result = (
        find_similar_jobs(phases, probes=len(points))
        .toPandas()
        .sort_values(["job_id", "rank"])
    )
    assert np.allclose(result.distance, exact_distances)
    assert top_k_inputs[-1].count() < 24 * len(points)
