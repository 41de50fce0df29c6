"""Tests for jobs without a SQL specification, validated against brute force, error bounds or held-out data."""

import bisect
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit

from tallyflow.jobs.analysis.estimates import (
    approx_change_quantiles,
    approx_diff_size,
    approx_key_cardinality,
)
from tallyflow.jobs.analysis.forecast import population_forecast
from tallyflow.jobs.analysis.profiles import age_profile_clusters
from tallyflow.jobs.analysis.suspects import suspect_figure_scores
from tallyflow.jobs.changes.names import find_candidate_pairs, rename_candidates
from tallyflow.jobs.population import AGE_BANDS
from tallyflow.jobs.specification import load_specification_sql
from tallyflow.operators.clustering import assign_clusters
from tests.awkward import MAX_LONG, write_dataset
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    query_duckdb,
    collect_rows,
)


def query_positive_totals(input_dir):
    figures_sql = load_specification_sql("muni_figures")
    predicate = "provincia IS NOT NULL AND municipio IS NOT NULL AND sexo = 'Ambos sexos' AND population > 0"
    return {
        row[:3]: row[3]
        for row in query_duckdb(
            input_dir, f"SELECT * EXCLUDE (sexo) FROM ({figures_sql}) WHERE {predicate}"
        )
    }


def is_within_tolerance(estimate, exact, size):
    return abs(estimate - exact) <= max(2, 0.05 * size)


@pytest.fixture(params=["awkward", "sf0.1"])
def sketch_dir(request):
    """Return a dataset directory. The larger dataset has groups that exceed a sketch's capacity."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_dir(request.param)
    )


def test_key_cardinalities_are_within_five_percent(spark, sketch_dir):
    sql = """
        SELECT yr, provincia, count(*), count(DISTINCT [municipio, seccion, sexo, edad]),
               count(DISTINCT [municipio, seccion])
        FROM age_population GROUP BY 1, 2
    """
    exact = {row[:2]: row[2:] for row in query_duckdb(sketch_dir, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_key_cardinality(spark, sketch_dir))
    }
    assert estimates.keys() == exact.keys()
    for group, (row_count, key_count, section_count) in exact.items():
        assert estimates[group][0] == row_count
        assert is_within_tolerance(
            estimates[group][1], key_count, key_count
        ) and is_within_tolerance(estimates[group][2], section_count, section_count)


def test_diff_sizes_are_within_five_percent_of_the_union(spark, sketch_dir):
    sql = """
        SELECT provincia, sum(olds), sum(news), count_if(news = 0), count_if(olds = 0), count(*)
        FROM (
            SELECT * EXCLUDE (yr), count_if(yr = 2024) AS olds, count_if(yr = 2025) AS news
            FROM age_population GROUP BY ALL
        )
        GROUP BY 1
    """
    exact = {row[0]: row[1:] for row in query_duckdb(sketch_dir, sql)}
    estimates = {
        row[0]: row[1:] for row in collect_rows(approx_diff_size(spark, sketch_dir))
    }
    assert estimates.keys() == exact.keys()
    for province, (
        old_count,
        new_count,
        only_old,
        only_new,
        union_size,
    ) in exact.items():
        assert estimates[province][:2] == (old_count, new_count)
        assert is_within_tolerance(
            estimates[province][2], only_old, union_size
        ) and is_within_tolerance(estimates[province][3], only_new, union_size)


def test_quantiles_are_observed_ratios_within_rank_tolerance(spark, sketch_dir):
    totals = query_positive_totals(sketch_dir)
    ratios = defaultdict(list)
    for (year, *muni_key), population in totals.items():
        if previous_population := totals.get((year - 1, *muni_key)):
            bisect.insort(ratios[year], float(population) / float(previous_population))
    quantiles = collect_rows(approx_change_quantiles(spark, sketch_dir))
    assert sorted(row[:2] for row in quantiles) == [
        (year, p) for year in sorted(ratios) for p in (1, 25, 50, 75, 99)
    ]
    for year, percentile, count, ratio in quantiles:
        min_rank = bisect.bisect_left(ratios[year], ratio) + 1
        max_rank = bisect.bisect_right(ratios[year], ratio)
        tolerance = 0.005 * count + 1
        assert count == len(ratios[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_forecasts_cover_municipalities_with_sufficient_history(spark, dataset_dir):
    totals = query_positive_totals(dataset_dir)
    muni_keys = [key[1:] for key in totals if key[0] == 2024]
    year_counts = {
        muni_key: sum((year, *muni_key) in totals for year in range(2000, 2025))
        for muni_key in muni_keys
    }
    forecasts_df = population_forecast(spark, dataset_dir)
    expected = [
        (*muni_key, totals[(2024, *muni_key)], n)
        for muni_key, n in year_counts.items()
        if n >= 3
    ]
    assert_rows_equal(forecasts_df.drop("forecast"), expected)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(forecasts_df))


def test_forecasts_beat_naive_baseline_on_held_out_year_without_leakage(
    spark, tmp_path
):
    input_dir = data_dir("sf0.01")
    totals = query_positive_totals(input_dir)
    forecasts = collect_rows(population_forecast(spark, input_dir))
    held_out = [
        (totals[(2025, *row[:2])], row[2], row[4])
        for row in forecasts
        if (2025, *row[:2]) in totals
    ]
    baseline_error = statistics.median(
        abs(previous - actual) / actual for actual, previous, _ in held_out
    )
    assert (
        statistics.median(
            abs(forecast - actual) / actual for actual, _, forecast in held_out
        )
        < 0.9 * baseline_error
    )
    write_dataset(
        tmp_path,
        "muni_population",
        query_duckdb(input_dir, "FROM muni_population WHERE yr < 2025"),
    )
    assert_rows_equal(population_forecast(spark, str(tmp_path)), forecasts)


def test_suspect_scores_meet_auc_threshold_on_held_out_labels_without_leakage(
    spark, tmp_path
):
    input_dir = data_dir("sf0.01")
    scored_rows = collect_rows(suspect_figure_scores(spark, input_dir))
    scores = {row[:3]: row[3] for row in scored_rows}
    label_rows = query_duckdb(
        input_dir, "SELECT yr, provincia, municipio, is_error FROM review_labels"
    )
    labeled_scores = [
        (scores[row[:3]], row[3]) for row in label_rows if row[:3] in scores
    ]
    valid_scores, error_scores = (
        np.array([score for score, is_error in labeled_scores if is_error == label])
        for label in (0, 1)
    )
    assert (error_scores[:, None] > valid_scores).mean() >= 0.85

    write_dataset(
        tmp_path, "muni_population", query_duckdb(input_dir, "FROM muni_population")
    )
    write_dataset(
        tmp_path,
        "review_labels",
        query_duckdb(input_dir, "FROM review_labels WHERE yr <= 2023"),
    )
    assert_rows_equal(suspect_figure_scores(spark, str(tmp_path)), scored_rows)


@pytest.mark.parametrize("last_training_year", [2023, 1900])
def test_every_named_municipality_is_scored_with_or_without_labels(
    spark, awkward_dir, last_training_year
):
    scores_df = suspect_figure_scores(spark, awkward_dir, last_training_year)
    sql = "SELECT DISTINCT yr, provincia, municipio FROM muni_population WHERE yr IN (2024, 2025)"
    assert_rows_equal(
        scores_df.drop("score"),
        [row for row in query_duckdb(awkward_dir, sql) if None not in row],
    )
    assert all(0 <= row[-1] <= 1 for row in collect_rows(scores_df))


def assert_converged(points, labels, distances, num_clusters):
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances, centroid_distances[np.arange(len(points)), labels])
    assert (distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.99


def test_age_profiles_are_assigned_to_nearest_centroid(spark, dataset_dir):
    bands_by_section = defaultdict(dict)
    for year, *section, sex, band, count in query_duckdb(
        dataset_dir, load_specification_sql("age_figures")
    ):
        if (
            (year, sex) == (2025, "Ambos sexos")
            and None not in section
            and band in AGE_BANDS
            and count is not None
        ):
            bands_by_section[tuple(section)][band] = count
    counts = {
        key: [band_counts[band] for band in AGE_BANDS]
        for key, band_counts in bands_by_section.items()
        if len(band_counts) == 6
    }
    profiles = {
        key: [n / sum(row) for n in row]
        for key, row in counts.items()
        if min(row) >= 0 and sum(row) >= 100
    }
    assignments = {
        row[:3]: row[3:]
        for row in collect_rows(age_profile_clusters(spark, dataset_dir))
    }
    assert assignments.keys() == profiles.keys()
    labels, distances = map(np.array, zip(*(assignments[key] for key in profiles)))
    assert_converged(np.array(list(profiles.values())), labels, distances, 4)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_points_get_their_own_clusters(spark, distinct):
    points = [[0.0, 0.0]] * 3_000 + [[n * 1e-7, 0.0] for n in range(1, distinct)]
    rows = collect_rows(
        assign_clusters(
            make_df(spark, "point array<double>", [(point,) for point in points]),
            "point",
            4,
        )
    )
    assert_converged(*map(np.array, zip(*rows)), distinct)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def reference_renames(input_dir):
    totals = query_positive_totals(input_dir)
    existing_keys = set(
        query_duckdb(input_dir, "SELECT yr, provincia, municipio FROM muni_population")
    )
    removed, added = (
        [
            (*key[1:], n)
            for key, n in totals.items()
            if key[0] == year and (other_year, *key[1:]) not in existing_keys
        ]
        for year, other_year in ((2024, 2025), (2025, 2024))
    )
    for province, old_name, old_total in removed:
        same_province = [
            (new_name, new_total)
            for new_province, new_name, new_total in added
            if new_province == province
        ]
        candidates = [
            (new_name, new_total)
            for new_name, new_total in same_province
            if abs(new_total - old_total) * 10 <= old_total
        ]
        scored = [
            (edit_distance(old_name.lower(), new_name.lower()), new_name, new_total)
            for new_name, new_total in candidates
        ]
        if matches := [
            candidate
            for candidate in scored
            if candidate[0] * 2 <= max(len(old_name.lower()), len(candidate[1].lower()))
        ]:
            distance, new_name, new_total = min(matches)
            yield province, old_name, new_name, old_total, new_total, distance


def test_rename_candidates_match_brute_force_on_standard_dataset(spark):
    assert_rows_equal(
        rename_candidates(spark, data_dir("sf0.01")),
        reference_renames(data_dir("sf0.01")),
    )


def test_rename_candidates_match_brute_force_on_similar_and_edge_case_names(
    spark, tmp_path
):
    rng = random.Random(7)
    provinces = ["Sur", "Sur", "Norte", None]
    populations = [
        1,
        9,
        10,
        11,
        89,
        90,
        100,
        110,
        111,
        1_000,
        MAX_LONG,
        MAX_LONG - 10**17,
        0,
        -5,
    ]
    rows = [
        (
            year,
            rng.choice(provinces),
            "".join(rng.choices("aAbñÑ🌲 ", k=rng.randint(0, 9))),
            sex,
            total,
        )
        for year in (2024, 2025)
        for sex, total in [
            (rng.choice(["Ambos sexos"] * 9 + [None]), str(rng.choice(populations)))
            for _ in range(900)
        ]
    ]
    write_dataset(tmp_path, "muni_population", rows)
    expected = list(reference_renames(str(tmp_path)))
    assert len(expected) > 100
    assert_rows_equal(rename_candidates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("limit", [1, 2, 4])
def test_candidate_pair_count_scales_linearly(spark, limit):
    def count_candidate_pairs(num_names: int) -> int:
        # At edit distance 1, names may differ only in their number; larger distances need distinct segments.
        name_expr = (
            "concat('villa ', id * 7919)" if limit == 1 else "left(md5(string(id)), 20)"
        )
        names_df = spark.range(num_names).selectExpr(
            "'Sur' AS provincia", "1 AS band", f"{name_expr} AS name"
        )
        removed_df = names_df.withColumnRenamed("name", "old_lower")
        added_df = names_df.selectExpr(
            "provincia", "band", f"concat(name, repeat('x', {limit})) AS new_lower"
        )
        pairs_df = (
            find_candidate_pairs(removed_df, added_df, limit)
            .select("old_lower", "new_lower")
            .distinct()
        )
        match_count_expr = count_if(
            col("new_lower") == concat("old_lower", lit("x" * limit))
        )
        pair_count, match_count = pairs_df.agg(F.count("*"), match_count_expr).first()
        assert match_count == num_names
        return pair_count

    assert (
        count_candidate_pairs(4_000)
        <= 2.5 * count_candidate_pairs(2_000)
        <= 2.5 * 2 * 2_000
    )
