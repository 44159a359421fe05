"""Check that sketches, samples and models stay within their error bounds of exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pytest

from rowsmith.operators.clustering import k_means
from rowsmith.operators.frequent import find_heavy_hitters
from rowsmith.operators.quantiles import equal_depth_histogram
from rowsmith.operators.sampling import stratified_sample
from rowsmith.plans.logins import queries as logins
from rowsmith.plans.logins.activity import ActivitySketches
from rowsmith.plans.logins.forecast import forecast_logins
from rowsmith.plans.quality import queries as quality
from rowsmith.plans.workload import queries as workload
from rowsmith.sources.inputs import read_input
from rowsmith.sources.store import Store
from tests.helpers import collect_multiset, make_df, run_sql, collect_tuples

RUNS_SQL = """(
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)"""
MEASURED_RUNS_SQL = f"(FROM {RUNS_SQL} WHERE duration_us >= 0 AND logical_reads >= 0 AND row_count >= 0)"


def assert_within_rank_error(values, estimate, quantile, error):
    assert bisect_left(values, estimate) < bisect_right(values, estimate)
    assert bisect_left(values, estimate) <= (quantile + error) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - error) * len(values) - 1


def test_latency_percentiles_are_within_rank_error(spark, any_dir):
    durations_sql = f"""
        SELECT client_app_name, CAST(ts AS DATE), list(duration_us ORDER BY duration_us)
        FROM {RUNS_SQL} GROUP BY ALL"""
    durations = {
        row[:2]: row[2] for row in collect_tuples(run_sql(any_dir, durations_sql))
    }
    rows = collect_tuples(workload.approx_latency_percentiles(spark, any_dir))
    assert len(rows) == len(durations)
    for app, day, count, *estimates in rows:
        assert count == len(durations[app, day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_within_rank_error(durations[app, day], estimate, quantile, 0.005)


def test_active_employee_estimates_are_within_five_percent(spark, any_dir):
    exact_counts_sql = """
        SELECT grain, CAST(date_trunc(grain, last_login) AS DATE), count(*),
            count(DISTINCT employee_id)
        FROM (SELECT unnest(['day', 'month', 'year']) AS grain, * FROM employee_log)
        WHERE last_login IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(collect_tuples(logins.approx_active_employees(spark, any_dir)))
    for estimate, exact in zip(
        estimates, collect_tuples(run_sql(any_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_reprocessing_a_day_overwrites_only_its_sketch(spark):
    def make_log_df(*logins):
        rows = [(0, employee_id, datetime(2024, 1, day)) for employee_id, day in logins]
        return make_df(spark, "employee_log", rows)

    sketches = ActivitySketches(Store(spark))
    sketches.summarise(make_log_df((1, 1), (2, 2)))
    sketches.summarise(make_log_df((2, 2), (3, 2), (1, 3)))
    assert ("month", date(2024, 1, 1), 4, 3) in collect_tuples(sketches.estimates())


def test_detects_all_hot_keys(spark, any_dir):
    estimates_by_source = defaultdict(dict)
    for source, value, count in collect_tuples(quality.approx_hot_keys(spark, any_dir)):
        estimates_by_source[source][value] = count
    for table, column in quality.SHUFFLE_KEYS:
        keys_df = read_input(spark, any_dir, table).select(column).dropna()
        counts = Counter(str(value) for (value,) in collect_tuples(keys_df))
        total, estimates = counts.total(), estimates_by_source[f"{table}.{column}"]
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(estimates)
        assert all(counts[value] >= 0.005 * total for value in estimates)
        assert all(
            abs(count - counts[value]) <= 0.005 * total
            for value, count in estimates.items()
        )


def test_detects_hot_key_when_cardinality_far_exceeds_counters(spark):
    keys_df = spark.range(0, 1_000_000, 1, 8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 211 = 1 THEN -2 ELSE id END AS key"
    )
    [(value, count)] = collect_tuples(find_heavy_hitters(keys_df, "key", 0.01))
    assert value == -1 and abs(count - 10_000) <= 1_250


def test_histogram_has_approximate_bounds_and_exact_counts(spark, any_dir):
    log_df = read_input(spark, any_dir, "employee_log")
    timestamps = sorted(
        ts for (ts,) in collect_tuples(log_df.select("last_login").dropna())
    )
    buckets = sorted(collect_tuples(logins.approx_login_histogram(spark, any_dir)))
    assert [bucket[0] for bucket in buckets] == (
        list(range(1, 101)) if timestamps else []
    )
    cumulative_count = 0
    for bucket_no, upper_bound, count in buckets:
        assert_within_rank_error(timestamps, upper_bound, bucket_no / 100, 0.001)
        cumulative_count += count
        assert cumulative_count == bisect_right(timestamps, upper_bound)
    assert cumulative_count == len(timestamps)


def test_histogram_bounds_preserve_values_beyond_double_precision(spark):
    values = [2**60 + 1, 2**61 - 1, 2**62 + 3, 2**63 - 1]
    histogram_df = equal_depth_histogram(
        make_df(spark, "value bigint", zip(values * 5)), "value", 4
    )
    assert sorted(collect_tuples(histogram_df)) == [
        (bucket_no, value, 5) for bucket_no, value in enumerate(values, 1)
    ]


def test_stratified_sample_has_exact_sizes_and_no_bias(spark, any_dir):
    ids_by_level = defaultdict(list)
    samples_by_level = defaultdict(list)
    for row in sorted(read_input(spark, any_dir, "employees").collect()):
        ids_by_level[row.permission_level].append(row.employee_id)
    for employee_id, level in sorted(
        collect_tuples(logins.stratified_parameter_sample(spark, any_dir))
    ):
        samples_by_level[level].append(employee_id)
    for level, ids in ids_by_level.items():
        sample = samples_by_level[level]
        assert len(sample) == len(set(sample) & set(ids)) == ceil(len(ids) / 10)
        for rank, employee_id in enumerate(ids, 1):
            sample_cdf = bisect_right(sample, employee_id) / len(sample)
            assert abs(sample_cdf - rank / len(ids)) <= 3 / sqrt(len(sample))


def test_stratified_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(0, 3_000, 1, 1).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 7) AS stratum"
    )

    def collect_sample(source_df, seed):
        return collect_multiset(
            stratified_sample(source_df, ["stratum"], "id", Fraction(1, 10), seed)
        )

    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def test_latency_model_outperforms_logical_reads_baseline(spark, sample_dir):
    runs_pdf = run_sql(
        sample_dir, f"FROM {MEASURED_RUNS_SQL} ORDER BY event_id"
    ).to_pandas()
    train_pdf = runs_pdf[runs_pdf.ts < "2024-01-24"]
    test_pdf = runs_pdf[runs_pdf.ts >= "2024-01-24"]
    baseline_coeffs = np.polyfit(
        np.log1p(train_pdf.logical_reads), np.log1p(train_pdf.duration_us), 1
    )
    predictions_pdf = (
        workload.query_latency_model(spark, sample_dir)
        .toPandas()
        .sort_values("event_id")
    )

    def compute_rmsle(log_predicted):
        return np.std(
            np.asarray(log_predicted) - np.log1p(test_pdf.duration_us.values), mean=0
        )

    assert (
        predictions_pdf.iloc[:, :2].values.tolist()
        == test_pdf[["event_id", "duration_us"]].values.tolist()
    )
    log_baseline = np.polyval(baseline_coeffs, np.log1p(test_pdf.logical_reads))
    assert compute_rmsle(np.log1p(predictions_pdf.predicted_us)) < compute_rmsle(
        log_baseline
    )


def test_latency_predictions_are_finite_and_require_training_data(spark, awkward_dir):
    predictions = [
        row[2]
        for row in collect_tuples(workload.query_latency_model(spark, awkward_dir))
    ]
    assert predictions and all(0 <= value < float("inf") for value in predictions)
    assert (
        workload.query_latency_model(spark, awkward_dir, datetime(1900, 1, 1)).count()
        == 0
    )


def compute_within_cluster_sse(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_workload_clusters_converge_and_are_no_worse_than_equal_size_bins(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    features_sql = f"""
        SELECT query_hash, ln(1 + avg(duration_us)), ln(1 + avg(logical_reads)),
            ln(1 + avg(row_count))
        FROM {MEASURED_RUNS_SQL} GROUP BY ALL ORDER BY 1"""
    rows = sorted(collect_tuples(workload.query_workload_clusters(spark, folder)))
    assert [row[:4] for row in rows] == list(
        map(pytest.approx, collect_tuples(run_sql(folder, features_sql)))
    )

    rows.sort(key=lambda row: (row[1], row[0]))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.99
    baseline_labels = np.repeat(
        range(5), [len(bucket) for bucket in np.array_split(points, 5)]
    )
    assert compute_within_cluster_sse(points, labels) <= compute_within_cluster_sse(
        points, baseline_labels
    )


@pytest.mark.parametrize(
    "values, clusters",
    [
        ([0.1] * 40 + [1.0, 2.0, 3.0, 4.0], 5),
        ([0.1] * 30 + [0.7] * 7, 2),
        ([0.3], 1),
        ([], 0),
    ],
)
def test_k_means_assigns_one_cluster_per_distinct_point_up_to_k(
    spark, values, clusters
):
    points_df = make_df(spark, "id bigint, x double", enumerate(values))
    assignments = {
        row[1:] for row in collect_tuples(k_means(points_df, ["x"], "id", 5))
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, any_dir):
    login_dates_sql = """
        SELECT permission_level, CAST(last_login AS DATE)
        FROM employee_log JOIN employees USING (employee_id) WHERE last_login IS NOT NULL"""
    counts = collect_multiset(run_sql(any_dir, login_dates_sql))
    ordinals = [day.toordinal() for _, day in counts] or [1]
    days = list(map(date.fromordinal, range(min(ordinals), max(ordinals) + 1)))
    train_days, holdout_days = days[:-28], days[-28:]
    levels = {level for level, day in counts if day < holdout_days[0]}
    rows = collect_tuples(logins.login_volume_forecast(spark, any_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (level, day, counts[level, day]) for level in levels for day in holdout_days
    )

    def compute_weekday_mean(level, day):
        return np.mean(
            [
                counts[level, train_day]
                for train_day in train_days
                if (day - train_day).days % 7 == 0
            ]
        )

    forecast_sse = sum((predicted - actual) ** 2 for *_, actual, predicted in rows)
    assert forecast_sse <= 1.2 * sum(
        (compute_weekday_mean(*row[:2]) - row[2]) ** 2 for row in rows
    )
    assert all(row[3] >= 0 for row in rows)


@pytest.mark.parametrize(
    "weeks", [[10] * 12 + [30] * 8 + [10] * 4, list(range(30, 6, -1))]
)
def test_forecast_defaults_to_weekday_mean_over_full_history(spark, weeks):
    start = datetime(2023, 1, 2)
    days = range(7 * len(weeks))
    rows = [
        (0, 1, start + timedelta(days=day))
        for day in days
        for _ in range(weeks[day // 7])
    ]
    employees_df = make_df(spark, "employees", [(1, "ann", 3)])
    forecast_df = forecast_logins(
        make_df(spark, "employee_log", rows), employees_df, 28, hold_out=True
    )
    assert [row[3] for row in collect_tuples(forecast_df)] == pytest.approx(
        [np.mean(weeks[:20])] * 28
    )


def test_forecast_extrapolates_linear_growth_when_trend_is_enabled(spark):
    start = datetime(2023, 1, 2)
    rows = [
        (0, 1, start + timedelta(days=day))
        for day in range(140)
        for _ in range(100 + day)
    ]
    employees_df = make_df(spark, "employees", [(1, "ann", 3)])
    log_df = make_df(spark, "employee_log", rows)
    forecast = sorted(
        collect_tuples(forecast_logins(log_df, employees_df, 7, trend=True))
    )
    assert [row[:3] for row in forecast] == [
        (3, date(2023, 5, 22 + day), None) for day in range(7)
    ]
    assert [row[3] for row in forecast] == pytest.approx(range(240, 247), rel=0.03)


def test_forecast_zero_fills_missing_days_and_predicts_zero_for_unseen_weekdays(spark):
    def run_forecast(*days):
        log_df = make_df(
            spark, "employee_log", [(0, 1, datetime(2024, 1, day)) for day in days]
        )
        forecast_df = forecast_logins(
            log_df, make_df(spark, "employees", [(1, "ann", 3)]), 7
        )
        return [row[3] for row in sorted(collect_tuples(forecast_df))]

    assert run_forecast(1, 1, 3) == [0, 0, 0, 0, 2, 0, 1]
    assert run_forecast(1, 3, 9, 9, 9) == [1, 0, 0, 0, 0, 0.5, 1.5]
