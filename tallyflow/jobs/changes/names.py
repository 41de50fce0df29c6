"""Entity resolution for municipalities across spelling variants, renames and mergers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    left,
    lit,
    log,
    lower,
    min_by,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.names import fold
from tallyflow.functions.numbers import exact_sum, parse_grouped_integer, wide
from tallyflow.jobs.population import (
    BOTH_SEXES,
    CURRENT_YEAR,
    MUNICIPALITY_KEY,
    municipality_figures,
)
from tallyflow.operators.chains import resolve_chains
from tallyflow.operators.ordered import asof_join_next
from tallyflow.operators.skew import tiled_join, with_group_aggregates
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import checkpoint, spill

# Population bands are about 2.5% wide.
_BANDS_PER_LOG_UNIT = 40
# Each character found in only one of two names requires an edit, so this is a cheap, guaranteed lower bound on edit distance.
_EDIT_DISTANCE_LOWER_BOUND = "greatest(bit_count(old_letters & ~new_letters), bit_count(new_letters & ~old_letters))"
_STEP_LIMITS = (1, 2, 4)


def standardize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each municipality spelling to the most frequent variant that differs only in case, whitespace or accents."""
    valid_df = read_dataset(spark, data_dir, "muni_population").where(
        all_not_null(*MUNICIPALITY_KEY)
    )
    normalized_keys = {f"{name}_key": fold(name) for name in MUNICIPALITY_KEY}
    spellings_df = checkpoint(
        valid_df.groupBy(*MUNICIPALITY_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns(normalized_keys)
    )
    most_frequent = F.min(struct(-col("row_count"), *MUNICIPALITY_KEY))
    return with_group_aggregates(
        spellings_df,
        list(normalized_keys),
        {f"preferred_{name}": most_frequent[name] for name in MUNICIPALITY_KEY},
    )


def resolve_name_changes(notices_df: DataFrame) -> DataFrame:
    """Resolve each complete change notice to its `final_name`, with the number of `hops` and whether any hop `merged`.

    Each notice links to the earliest later notice that changes its new name. Links only point forward
    in time, so a reused name cannot create a cycle.
    """
    order_columns = ["yr", "change_id"]
    complete_df = notices_df.where(
        all_not_null("yr", "provincia", "old_name", "new_name")
    )
    links_df = asof_join_next(
        complete_df.withColumn("name", col("new_name")),
        complete_df.withColumn("name", col("old_name")),
        ["provincia", "name"],
        order_columns,
        "successor",
    ).select(
        *order_columns,
        "provincia",
        "old_name",
        col("new_name").alias("final_name"),
        col("kind").eqNullSafe("merged").cast("bigint").alias("mergers"),
        col("successor.change_id").alias("successor_id"),
    )
    resolved_df = resolve_chains(
        links_df,
        "change_id",
        "successor_id",
        from_end=["final_name"],
        sum_along=["mergers"],
    )
    return resolved_df.withColumns(
        {"hops": (col("hops") + 1).cast("int"), "merged": col("mergers") > 0}
    )


def successor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current municipality name for each change notice."""
    resolved_df = resolve_name_changes(read_dataset(spark, data_dir, "name_changes"))
    return resolved_df.select(
        "change_id", "provincia", "old_name", "final_name", "hops", "merged"
    )


def constant_boundary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each year's population by current municipality, so renames and mergers do not appear as changes."""
    resolved_df = resolve_name_changes(read_dataset(spark, data_dir, "name_changes"))
    yearly_df = municipality_figures(read_dataset(spark, data_dir, "muni_population"))
    return (
        _with_first_notice_after(yearly_df, "yr", resolved_df, "final_name")
        .groupBy(
            "yr",
            "provincia",
            coalesce("notice.final_name", "municipio").alias("current_name"),
        )
        .agg(
            exact_sum("population").alias("population"),
            count("*").alias("source_count"),
        )
    )


def stale_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities that remain in an upserted table but are missing from the latest file, with any related notice."""
    population_df = read_dataset(spark, data_dir, "muni_population")
    latest_year = population_df.agg(F.max("yr")).first()[0]
    last_seen_df = (
        population_df.where(all_not_null(*MUNICIPALITY_KEY))
        .groupBy(*MUNICIPALITY_KEY)
        .agg(F.max("yr").alias("last_yr"))
    )
    stale_df = last_seen_df.where(col("last_yr") < lit(latest_year))
    notices_df = read_dataset(spark, data_dir, "name_changes")
    enriched_df = _with_first_notice_after(
        stale_df, "last_yr", notices_df, "kind", "new_name"
    )
    return enriched_df.select(
        *MUNICIPALITY_KEY, "last_yr", "notice.kind", "notice.new_name"
    )


def _with_first_notice_after(
    municipalities_df: DataFrame, year_column: str, notices_df: DataFrame, *fields: str
) -> DataFrame:
    """Add a `notice` column with the municipality's first notice effective after `year_column`, or null if there is none."""
    # Deduplicate to one notice per name and year first, so each collected list is bounded by the number of years.
    notices_by_name_df = (
        notices_df.where(all_not_null("yr"))
        .groupBy("provincia", col("old_name").alias("municipio"), "yr")
        .agg(min_by(struct("yr", *fields), "change_id").alias("notice"))
        .groupBy(*MUNICIPALITY_KEY)
        .agg(sort_array(collect_list("notice")).alias("notices"))
    )
    later_notices = F.filter("notices", lambda notice: notice["yr"] > col(year_column))
    return (
        municipalities_df.join(notices_by_name_df, MUNICIPALITY_KEY, "left")
        .withColumn("notice", get(later_notices, 0))
        .drop("notices")
    )


def rename_candidates(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Fuzzy match each removed municipality name to the most similar added name in the same province.

    The new population must be within 10% of the old one, and the edit distance at most half the length
    of the longer name. Narrow population bands covering this tolerance serve as blocking keys.

    The best match has the smallest distance, so the search runs in passes with increasing thresholds. Each pass
    finds all pairs within its threshold by joining on hashes that such names must share, then excludes the matched
    old names from later passes. Only the remaining names are compared with every new name in their bands,
    in a join distributed across many tasks. The search is exact: no candidate is missed.
    """
    population_df = read_dataset(spark, data_dir, "muni_population").where(
        col("yr").isin(year - 1, year) & all_not_null(*MUNICIPALITY_KEY)
    )
    population = F.max(when(col("sexo") == BOTH_SEXES, parse_grouped_integer("total")))
    single_year_df = checkpoint(
        population_df.groupBy(*MUNICIPALITY_KEY)
        .agg(
            F.min("yr").alias("yr"),
            F.max("yr").alias("last_yr"),
            population.alias("population"),
        )
        .where("yr = last_yr AND population > 0")
    )

    def build_join_side(prefix: str, snapshot_year: int) -> DataFrame:
        return single_year_df.where(col("yr") == snapshot_year).select(
            "provincia",
            col("municipio").alias(f"{prefix}_name"),
            lower("municipio").alias(f"{prefix}_lower"),
            _character_bitmask(lower("municipio")).alias(f"{prefix}_letters"),
            col("population").alias(f"{prefix}_population"),
        )

    old_population = wide("old_population")
    tolerance = expr("old_population DIV 10")
    candidate_bands = sequence(
        _population_band(old_population - tolerance),
        _population_band(old_population + tolerance),
    )
    removed_df = build_join_side("old", year - 1).withColumn(
        "band", explode(candidate_bands)
    )
    added_df = build_join_side("new", year).withColumn(
        "band", _population_band(col("new_population"))
    )

    matched_dfs = []
    for max_distance in (*_STEP_LIMITS, None):
        # levenshtein exits early and returns -1 when the distance exceeds its threshold.
        half_length_sql = "int(greatest(length(old_lower), length(new_lower)) DIV 2)"
        best_matches_df = (
            find_candidate_pairs(removed_df, added_df, max_distance)
            .where(F.abs(col("new_population") - col("old_population")) <= tolerance)
            .where(f"{_EDIT_DISTANCE_LOWER_BOUND} <= {half_length_sql}")
            .withColumn(
                "distance",
                expr(
                    f"levenshtein(old_lower, new_lower, least({half_length_sql}, {max_distance or 'NULL'}))"
                ),
            )
            .where("distance >= 0")
            .groupBy("provincia", "old_name", "old_population")
            .agg(F.min(struct("distance", "new_name", "new_population")).alias("best"))
            .select(
                "provincia",
                "old_name",
                "best.new_name",
                "old_population",
                "best.new_population",
                "best.distance",
            )
        )
        matched_dfs.append(
            best_matches_df if max_distance is None else spill(best_matches_df)
        )
        removed_df = removed_df.join(
            matched_dfs[-1], ["provincia", "old_name"], "left_anti"
        )
    return reduce(DataFrame.unionByName, matched_dfs)


def find_candidate_pairs(
    removed_df: DataFrame, added_df: DataFrame, max_distance: int | None
) -> DataFrame:
    """Return pairs in the same province and band, including all with `old_lower` and `new_lower` within `max_distance` edits."""
    join_keys = ["provincia", "band"]
    if max_distance is None:
        return tiled_join(removed_df, added_df, join_keys)
    old_name = col("old_lower")
    new_name = col("new_lower")
    old_hashes, new_hashes = (
        (_deletion_hashes(old_name), _deletion_hashes(new_name))
        if max_distance == 1
        else _segment_hashes(old_name, new_name, max_distance)
    )
    exploded_dfs = (
        df.withColumn("part", explode(array_distinct(hashes)))
        for df, hashes in ((removed_df, old_hashes), (added_df, new_hashes))
    )
    return tiled_join(*exploded_dfs, [*join_keys, "part"])


def _character_bitmask(name: Column) -> Column:
    """Encode the set of characters in a name as a 64-bit mask. Different characters may collide on the same bit."""
    one = lit(1).cast("long")
    bits = transform(
        split(name, ""),
        lambda char: call_function("shiftleft", one, F.ascii(char) % 64),
    )
    return aggregate(bits, one - 1, lambda mask, bit: mask.bitwiseOR(bit))


def _deletion_hashes(name: Column) -> Column:
    """Hash the name and each of its single-character deletions. Names one edit apart share at least one hash."""
    return transform(
        sequence(lit(0), F.length(name)),
        lambda pos: xxhash64(concat(left(name, pos), substr(name, pos + 2))),
    )


def _segment_hashes(
    old_name: Column, new_name: Column, max_distance: int
) -> tuple[Column, Column]:
    """Hash the old name's `max_distance + 1` segments and the substrings of the new name that could match them.

    For names within `max_distance` edits, some segment `i` is unchanged, with at most `i` edits before it and the rest after it.
    """

    def hash_segment(
        name: Column, length: Column, index: Column, shift: Column
    ) -> Column:
        start, end = (
            floor(length * boundary / (max_distance + 1)).cast("int")
            for boundary in (index, index + 1)
        )
        return xxhash64(length, index, substr(name, start + shift + 1, end - start))

    alignments_sql = ", ".join(
        f"named_struct('growth', {length_delta}, 'number', {index}, 'shift', {shift})"
        for length_delta in range(-max_distance, max_distance + 1)
        for index in range(max_distance + 1)
        for shift in range(-index, index + 1)
        if abs(length_delta - shift) <= max_distance - index
    )
    return (
        transform(
            sequence(lit(0), lit(max_distance)),
            lambda index: hash_segment(old_name, F.length(old_name), index, lit(0)),
        ),
        transform(
            expr(f"array({alignments_sql})"),
            lambda alignment: hash_segment(
                new_name,
                F.length(new_name) - alignment["growth"],
                alignment["number"],
                alignment["shift"],
            ),
        ),
    )


def _population_band(population: Column) -> Column:
    return floor(log(population.cast("double")) * _BANDS_PER_LOG_UNIT)
