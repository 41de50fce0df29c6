"""Exact Jaccard self-join on word shingles, implemented as a grouped prefix join (Bouros, Ge and Mamoulis).

With shingles in a global order, rarest first, two similar sets must share shingles in their short
prefixes. Documents with the same prefix and size form a group, and only groups are indexed and
paired. Pairs that pass the length, position and count filters are expanded to members and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import PackedTexts, hash_list_column, concat_ranges
from tallyflow.llm.components import connected_components
from tallyflow.llm.tasks import (
    BatchIterator,
    count_cells,
    map_text_batches,
    prefilter_by_keys,
    with_text_columns,
)
from tallyflow.operators.key_filter import KeyFilter
from tallyflow.operators.skew import join_lookup, get_shuffle_partitions, tiled_join
from tallyflow.storage import spill

_NUM_COUNTERS = 1 << 21
_SHARED = 2  # Prefixes are extended by one so that similar sets share two shingles, which prunes chance matches.
_TILE_SHINGLES = 200_000
_TILE_DOCUMENTS = 256
_TILE_POSTINGS = 2_000


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the smallest id in its near-duplicate component.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`. Text is
    ASCII-lowercased, and a text shorter than `shingle_words` is a single shingle. Texts with no words and rows
    with a null id never match; rows that share an id belong to one component. Very long texts are read in
    chunks and compared in full: the task holds the text plus about 30 bytes per distinct shingle.

    Each group is first verified against its most representative neighbour to cluster near duplicates.
    After that, only different clusters are compared, which avoids work quadratic in the cluster size.
    """
    join = _PrefixJoin.of(docs, shingle_words, threshold, id_col, text_col)
    singletons = join.members.withColumn("cluster", col("id"))
    initial_matches = spill(
        join.verify(join.likely_links(), singletons, every_link=False)
    )
    centers = initial_matches.groupBy(col("guest").alias("id")).agg(
        F.min("host").alias("hub")
    )
    clusters = spill(
        join.members.join(centers, "id", "left").withColumn(
            "cluster", coalesce("hub", "id")
        )
    )
    cross_cluster_matches = join.verify(
        join.candidate_pairs(clusters), clusters, every_link=False
    )

    edges = (
        initial_matches.union(cross_cluster_matches)
        .select("guest", "host")
        .union(join.classes)
        .toDF("a", "b")
    )
    return join.sets.join(
        connected_components(edges), col("id") == col("node"), "left"
    ).select(
        col("id").alias(id_col),
        col("size").cast("long").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs (`first`, `second`, `similarity`) and a mapping from id to `class`.

    Documents with identical shingle sets form a class, identified by its smallest id, so duplicates are not expanded.
    Matching and edge cases follow `near_duplicates`, which is far cheaper for large clusters of near duplicates.
    """
    join = _PrefixJoin.of(docs, shingle_words, threshold, id_col, text_col)
    singletons = join.members.withColumn("cluster", col("id"))
    matches = join.verify(join.candidate_pairs(singletons), singletons, every_link=True)
    pairs = matches.groupBy(
        least("guest", "host").alias("first"), greatest("guest", "host").alias("second")
    )
    return pairs.agg(
        F.max("similarity").alias("similarity")
    ), join.classes.distinct().toDF(id_col, "class")


@dataclass(frozen=True)
class _PrefixJoin:
    """Intermediate DataFrames for a prefix join.

    `members` has one row per class, and `postings` has one per group and shared prefix shingle.
    In candidate pairs, `host` is the build (indexed) side and `guest` is the probe side.
    """

    texts: DataFrame
    sets: DataFrame
    classes: DataFrame
    members: DataFrame
    postings: DataFrame
    width: int
    ratio: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, threshold: float, id_col: str, text_col: str
    ) -> _PrefixJoin:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        ratio = Fraction(str(threshold)).limit_denominator(1_000_000)
        texts = docs.select(
            column(id_col).cast("long").alias("id"), column(text_col).alias("text")
        )
        sets = spill(_summarize_shingle_sets(texts, width, ratio))

        valid_sets = sets.where("size > 0 AND id IS NOT NULL")
        distinct_sets = valid_sets.groupBy("digest", "prefix_digest", "size").agg(
            F.min("id").alias("class"), F.max("commonness").alias("commonness")
        )
        distinct_sets = spill(distinct_sets)
        classes = (
            valid_sets.select("id", "digest")
            .join(distinct_sets, "digest")
            .select("id", "class")
        )
        groups = distinct_sets.groupBy("prefix_digest", "size").agg(
            F.min("class").alias("group"),
            count("*").alias("weight"),
            F.max("commonness").alias("commonness"),
        )
        groups = spill(groups)
        members = distinct_sets.join(
            groups.select("prefix_digest", "size", "group"), ["prefix_digest", "size"]
        )
        members = spill(members.select(col("class").alias("id"), "size", "group"))

        # Only shingles shared by several classes can produce candidate pairs, and most occur in just one.
        prefixes = valid_sets.select(
            col("id").alias("group"), "prefix_digest", "prefix"
        )
        tokens = posexplode("prefix").alias("place", "token")
        indexed = prefixes.join(groups, ["group", "prefix_digest"])
        indexed = indexed.select("group", "size", "weight", "commonness", tokens)
        token_counts = indexed.groupBy("token").agg(F.sum("weight").alias("holders"))
        shared_tokens = spill(token_counts.where("holders > 1").select("token"))
        # False positives from the filter produce no pairs, so no exact join is needed afterwards.
        key_filter = KeyFilter.of(shared_tokens, ["token"], shared_tokens.count())
        postings = (
            key_filter.candidates(indexed)
            if key_filter
            else indexed.join(shared_tokens, "token")
        )
        return cls(
            texts, sets, classes, members, spill(postings.drop("weight")), width, ratio
        )

    def likely_links(self) -> DataFrame:
        """Return up to two (`guest`, `host`) candidates per class: its group's representative and best neighbour."""
        center = struct(
            "commonness", (-1 - col("group")).alias("order"), "group", "size", "place"
        )
        centers = spill(self.postings.groupBy("token").agg(F.max(center).alias("hub")))
        size = col("size")
        center_size = col("hub.size")
        may_match = self._may_link(
            size - col("place"), size, center_size - col("hub.place"), center_size
        )
        candidates = (
            self.postings.join(centers, "token")
            .where((col("group") != col("hub.group")) & may_match)
            .groupBy(col("group").alias("guest"), col("hub.group").alias("host"))
            .agg(F.max("hub.commonness").alias("commonness"), count("*").alias("votes"))
            .where(col("votes") >= _SHARED)
        )
        best_pairs = candidates.groupBy("guest").agg(
            max_by("host", struct("commonness", -1 - col("host")))
        )
        return (
            self.members.where("id != group")
            .select("id", "group")
            .union(best_pairs)
            .toDF("guest", "host")
        )

    def candidate_pairs(self, clusters: DataFrame) -> DataFrame:
        """Return all pairs of different clusters (`guest`, `host`) whose groups pass the filters; `host` is larger."""
        group_clusters = spill(clusters.select("group", "cluster").distinct())
        postings = self.postings.join(group_clusters, "group").groupBy(
            "token", "cluster"
        )
        postings = spill(
            postings.agg(
                F.max(col("size") - col("place")).alias("rest"),
                F.min("size").alias("size"),
            )
        )
        # In the smaller set of a pair, shared shingles must occur early enough to match a set of the same size.
        # Few postings from boilerplate qualify, which avoids pairing up all the documents that contain it.
        remaining, size = col("rest"), col("size")
        postings = postings.withColumn(
            "early", self._may_link(remaining, size, remaining, size)
        )
        left = col("cluster")
        right = col("other_cluster")
        is_unique_pair = (left != right) & ((left < right) | ~col("early"))
        may_match = self._may_link(
            remaining, size, col("other_rest"), col("other_size")
        )
        min_overlap = ceil(
            size.cast("long") * self.ratio.numerator / self.ratio.denominator
        )
        pairs = (
            _join_early_postings(postings)
            .where(is_unique_pair & may_match)
            .groupBy(
                least(left, right).alias("first"), greatest(left, right).alias("second")
            )
            .agg(
                count("*").alias("shared"),
                F.min(least("size", "other_size")).alias("size"),
            )
            .where(col("shared") >= least(lit(_SHARED), min_overlap))
        )
        cluster_sizes = spill(
            clusters.groupBy("cluster").agg(F.sum("size").alias("load"))
        )
        for side in ("first", "second"):
            pairs = pairs.join(cluster_sizes.toDF(side, f"{side}_load"), side)
        ordered_pair = when(
            col("first_load") < col("second_load"), array("first", "second")
        )
        ordered_pair = ordered_pair.otherwise(array("second", "first"))
        return pairs.select(
            ordered_pair[0].alias("guest"), ordered_pair[1].alias("host")
        )

    def _may_link(
        self,
        remaining: Column,
        size: Column,
        other_remaining: Column,
        other_size: Column,
    ) -> Column:
        """Position filter: check that enough shingles follow a shared one in both sets. Implies the length filter."""
        max_overlap = least(remaining, other_remaining).cast("long") + (_SHARED - 1)
        numerator = self.ratio.numerator
        denominator = self.ratio.denominator
        return (
            max_overlap * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )

    def verify(
        self, pairs: DataFrame, clusters: DataFrame, *, every_link: bool
    ) -> DataFrame:
        """Expand cluster pairs to their members and return (`guest`, `host`, `similarity`) for those that match.

        Each build-side cluster and its probe documents are split into slices of bounded size, and each pair of
        slices forms a tile. Unless `every_link` is set, a probe document emits at most one match per tile.
        """
        pairs = spill(pairs)
        members = clusters.select("cluster", "id", "size")
        probe_df = spill(
            pairs.join(members.withColumnRenamed("cluster", "guest"), "guest").select(
                "host", "id", "size"
            )
        )
        build_df = members.withColumnRenamed("cluster", "host").withColumn(
            "visiting", lit(False)
        )
        combined = spill(
            _with_slice_counts(
                probe_df.withColumn("visiting", lit(True)).unionByName(build_df)
            )
        )
        tiled = _assign_tiles(combined).join(
            prefilter_by_keys(self.texts, combined, "id"), "id"
        )
        tiled = tiled.repartition(
            get_shuffle_partitions(tiled), "tile"
        ).sortWithinPartitions("tile", "visiting")
        compare = partial(
            _compare_within_tiles,
            width=self.width,
            ratio=self.ratio,
            every_link=every_link,
        )
        return map_text_batches(
            tiled, compare, "guest long, host long, similarity double"
        )


def _join_early_postings(postings: DataFrame) -> DataFrame:
    """Join each posting to all `early` postings for the same token. Hot tokens use a tiled join to handle skew."""

    def select_early(df: DataFrame) -> DataFrame:
        renamed = (
            col(name).alias(f"other_{name}") for name in ("cluster", "rest", "size")
        )
        return df.where("early").select("token", *renamed)

    hot_tokens = spill(
        postings.groupBy("token")
        .count()
        .where(col("count") > _TILE_POSTINGS)
        .select("token")
    )
    if hot_tokens.isEmpty():
        return postings.join(select_early(postings), "token")
    cold, hot = (
        spill(postings.join(hot_tokens, "token", how))
        for how in ("left_anti", "left_semi")
    )
    return cold.join(select_early(cold), "token").unionByName(
        tiled_join(hot, select_early(hot), ["token"], _TILE_POSTINGS)
    )


def _with_slice_counts(df: DataFrame) -> DataFrame:
    """Add the probe-side and build-side slice counts for each `host` cluster, dropping those with no probe rows."""
    # A minimum weight per document limits how many short documents fit in a slice.
    is_probe = col("visiting")
    weight = greatest("size", lit(_TILE_SHINGLES // _TILE_DOCUMENTS))
    counts = df.groupBy("host").agg(
        *(
            ceil(F.sum(when(on_side, weight)) / _TILE_SHINGLES)
            for on_side in (is_probe, ~is_probe)
        )
    )
    counts = counts.toDF("host", "guest_slices", "host_slices").where(
        "guest_slices > 0"
    )
    return join_lookup(df, counts, ["host"], "inner").drop("size")


def _assign_tiles(df: DataFrame) -> DataFrame:
    """Replicate each (`visiting`, `id`) row to every `tile` that pairs its slice with a slice of the other side."""
    is_probe = col("visiting")

    def explode_slices(on_side: Column, count_col: str) -> Column:
        assigned_slice = array(pmod(xxhash64("id"), col(count_col)))
        return explode(
            when(on_side, assigned_slice).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        df.withColumn("guest_slice", explode_slices(is_probe, "guest_slices"))
        .withColumn("host_slice", explode_slices(~is_probe, "host_slices"))
        .select(
            xxhash64("host", "guest_slice", "host_slice").alias("tile"),
            "visiting",
            "id",
        )
    )


def _compare_within_tiles(
    batches: BatchIterator, width: int, ratio: Fraction, every_link: bool
) -> Iterator[list]:
    """Yield matches per tile. Build rows must come first and are indexed; probe rows stream against the index."""
    current_tile = None
    for batch in batches:
        matches = []
        rows = zip(*(batch[name].to_pylist() for name in ("tile", "visiting", "id")))
        for (tile, is_probe, doc_id), shingles in zip(
            rows, PackedTexts.of(batch["text"]).shingle_sets(width)
        ):
            if tile != current_tile:
                current_tile, build_ids, build_sets, index = tile, [], [], None
            if not is_probe:
                build_ids.append(doc_id)
                build_sets.append(shingles)
            elif build_ids:
                index = index or _TileIndex(build_sets)
                overlap = index.overlaps(shingles)
                union = index.sizes + len(shingles) - overlap
                hits = np.flatnonzero(
                    (overlap * ratio.denominator >= union * ratio.numerator)
                    & (overlap > 0)
                )
                matches += [
                    (doc_id, build_ids[i], overlap[i] / union[i])
                    for i in hits[: None if every_link else 1]
                ]
        if matches:
            yield list(zip(*matches))


class _TileIndex:
    """Inverted index from shingles to a tile's build-side documents."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.shingles = np.concatenate(sets)
        doc_indices = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        self.holders = doc_indices[np.argsort(self.shingles, kind="stable")]
        self.shingles.sort()

    def overlaps(self, probe_shingles: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.sizes), np.int64)
        for offset in range(0, len(probe_shingles), _TILE_SHINGLES):
            chunk = probe_shingles[offset : offset + _TILE_SHINGLES]
            starts = np.searchsorted(self.shingles, chunk)
            ends = np.searchsorted(self.shingles, chunk, "right")
            counts += np.bincount(
                self.holders[concat_ranges(starts, ends - starts)],
                minlength=len(counts),
            )
        return counts


def _summarize_shingle_sets(texts: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Compute each shingle set's size, digests, prefix and mean frequency rank (`commonness`).

    Frequencies are estimated with hashed counters over the whole corpus. Collisions only perturb the
    ordering, and the join is exact under any ordering shared by all documents.
    """

    def get_counter_indices(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (_NUM_COUNTERS - 1)

    counts = count_cells(
        texts,
        lambda batch: [get_counter_indices(np.concatenate(batch.shingle_sets(width)))],
        _NUM_COUNTERS,
    )
    frequency_ranks = np.minimum(
        np.unique(counts, return_inverse=True)[1], 0xFFFF
    ).astype(np.uint16)

    def summarize_batch(batch: PackedTexts) -> list:
        sets = batch.shingle_sets(width)
        prefixes = []
        mean_ranks = []
        for shingles in sets:
            ranks = frequency_ranks[get_counter_indices(shingles)]
            min_overlap = -(-len(shingles) * ratio.numerator // ratio.denominator)
            prefixes.append(
                shingles[
                    np.argsort(ranks, kind="stable")[
                        : len(shingles) - min_overlap + _SHARED
                    ]
                ]
            )
            mean_ranks.append(int(ranks.sum()) / max(len(shingles), 1))
        digests = [
            [xxh3_128_digest(hashes) for hashes in hash_arrays]
            for hash_arrays in (sets, prefixes)
        ]
        return [
            [len(shingles) for shingles in sets],
            mean_ranks,
            *digests,
            hash_list_column(prefixes),
        ]

    schema = "size int, commonness float, digest binary, prefix_digest binary, prefix array<bigint>"
    return with_text_columns(texts, col("text"), summarize_batch, schema, keep=["id"])
