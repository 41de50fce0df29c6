import random

import pytest
from pyspark.sql.functions import expr, lit

from tallyflow import DigestTree, diff, digest_diff
from tallyflow.jobs.changes.sections import check_sections
from tallyflow.jobs.population import SECTION_KEY
from tests.support import assert_rows_equal, make_df, collect_rows, work_of

CELL_SCHEMA = "provincia string, municipio string, seccion string, sexo string, edad string, total string"


@pytest.mark.parametrize("buckets", [3, 1 << 20])
def test_digest_diff_matches_diff_with_null_and_duplicate_keys(spark, buckets):
    rng = random.Random(buckets)
    old = [
        (rng.choice([None, *range(150)]), rng.choice(["a", "", None]))
        for _ in range(200)
    ]
    new = [*old[10:], (1, "b"), (500, None), old[-1], old[-1]]
    old = make_df(spark, "k int, v string", old)
    new = make_df(spark, "K bigint, v string", new).withColumn("extra", lit(1))
    assert_rows_equal(
        digest_diff(old, new, ["k"], buckets=buckets),
        collect_rows(diff(old, new, ["k"])),
    )


def test_rows_in_unchanged_buckets_are_not_shuffled(spark):
    old_df = spark.range(0, 400_000, 1, 2).selectExpr("id AS k", "string(id) AS v")
    new_df = old_df.where("k != 5").withColumn("v", expr("if(k = 9, 'new', v)"))
    with work_of(spark) as metrics:
        changes = collect_rows(
            digest_diff(old_df, new_df, ["k"], buckets=1_024, unique_keys=True)
        )
    assert sorted(changes) == [
        (5, "5", None, None, "ELIMINADO"),
        (9, "9", 9, "new", "MODIFICADO"),
    ]
    assert metrics.rows_shuffled < 12_000


def test_digest_detects_content_changes_and_ignores_row_order(spark, tmp_path):
    def make_row(a=None, b=None, items=None, pair=None, named=None):
        return a, b, items, pair, named

    x, y = make_row("x", "1"), make_row("y", "2")
    cases = {
        "swapped": ([x, y], [make_row("x", "2"), make_row("y", "1")]),
        "two more copies": ([x], [x] * 3),
        "other copies": ([x] * 3 + [y], [x] + [y] * 3),
        "moved null": ([make_row(a="x")], [make_row(b="x")]),
        "moved letter": ([make_row("ab", "c")], [make_row("a", "bc")]),
        "empty text": ([make_row()], [make_row("")]),
        "null item": ([make_row(items=[1, None])], [make_row(items=[None, 1])]),
        "empty list": ([make_row()], [make_row(items=[])]),
        "empty struct": ([make_row()], [make_row(pair=(None,))]),
        "null entry": ([make_row(named=[("k", None)])], [make_row(named=[])]),
        "": ([x], []),
        None: ([], [x]),
        "reordered": (
            [x, y, make_row(named=[("k", 1), ("l", 2)])],
            [make_row(named=[("l", 2), ("k", 1)]), y, x],
        ),
    }
    schema = "g string, a string, b string, items array<int>, pair struct<n: int>, named map<string, int>"
    dfs = [
        make_df(
            spark, schema, [(name, *row) for name in cases for row in cases[name][side]]
        )
        for side in (0, 1)
    ]
    DigestTree.of(dfs[0], ["g"], str(tmp_path))
    changed_groups = DigestTree.read(spark, str(tmp_path)).changes_to(
        DigestTree.of(dfs[1], ["G"])
    )

    labels = {"": "ELIMINADO", None: "NUEVO"}
    del cases["reordered"]
    expected = [
        (name, *map(len, sides), labels.get(name, "MODIFICADO"))
        for name, sides in cases.items()
    ]
    assert_rows_equal(changed_groups.rows, expected)
    for broadcast_bytes in (0, 1 << 20):
        assert_rows_equal(
            changed_groups.narrow(dfs[1], broadcast_bytes),
            collect_rows(dfs[1].where("NOT g <=> 'reordered'")),
        )


def test_only_changed_sections_are_compared_and_exported(spark, tmp_path):
    # A row-level diff would flag unchanged section 1 because of its null and duplicate keys.
    unchanged_rows = [
        ("P", "A", "1", None, "75+", "1"),
        ("P", "A", "1", "H", "75+", "2"),
        ("P", "A", "1", "H", "75+", "3"),
    ]
    old_df, new_df = (
        make_df(
            spark, CELL_SCHEMA, [*unchanged_rows, ("P", "A", "2", "H", "75+", total)]
        )
        for total in "45"
    )
    paths = [str(tmp_path / name) for name in ("old", "new", "export")]
    for df, path in zip((old_df, new_df), paths):
        DigestTree.of(df, SECTION_KEY, path)
    result = check_sections(old_df, new_df, *paths)
    assert not result.passed and collect_rows(result.sections) == [
        ("P", "A", "2", 1, 1, "MODIFICADO")
    ]
    assert_rows_equal(
        spark.read.csv(paths[2], sep=";", header=True).select("old_total", "new_total"),
        [("4", "5")],
    )
    assert check_sections(old_df, old_df, paths[0], paths[0], paths[2]).passed
