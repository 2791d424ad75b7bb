"""An exact Jaccard self-join on word shingles that uses relations between sets to prune comparisons.

This is a distributed implementation of the two techniques of Wang, Qin, Lin, Zhang and Chang, "Leveraging set
relations in exact set similarity join" (2017).

*Index-level skipping.* Sets are indexed by the rare tokens in their prefix. Each posting list is split into blocks of
equal set size, sorted by the token's position in the set. A probe skips a block whose first position leaves too few
tokens for a match, and otherwise skips from the first such entry to the end of the block.

*Answer-level skipping.* Highly similar sets form a family, and are stored as deltas from its leader. Full set
intersections are computed only for leaders. A member's overlaps are derived from its leader's using those deltas.

Families are partitioned into blocks of bounded size, and the index stores *units* rather than sets. A unit is one block
or, if only connected components are needed, the *core* of a family: all members that match the leader, and so need no
pairwise comparison. Runtime is then linear in the number of duplicates and near-duplicates. Every aggregation uses
partial aggregation, and every join on a potentially skewed key has a plain shuffle on both sides, so adaptive query
execution (AQE) can split skewed partitions.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.arrays import segment_indices, locate
from ampatlas.llm.corpus import (
    with_row_key,
    nest_rows,
    unnest_rows,
    materialise_and_clean_shuffles,
)
from ampatlas.llm.shingle_sets import HASH_BITS, shingle_sets
from ampatlas.operators.components import connected_components, compute_component_labels

# Target number of shingles per family block. Each member adds a fixed overhead of `_MEMBER_SHINGLES`.
BLOCK_SHINGLES = 2**18

_MEMBER_SHINGLES = 256
_INDEX_BLOCK_BITS = 16
_SLAB_TOKENS = 4096
_CORE = -1
_EDGE_SCHEMA = "a binary, b binary, overlap bigint"


class JaccardPairs(NamedTuple):
    """All matching pairs of distinct sets, and the mapping from rows to sets.

    Attributes:
        pairs: `doc_a`, `doc_b`, `n_shared` and `jaccard`. Each set is represented by its smallest `doc_id`.
        members: For each row, its `doc_id`, `n_shingles`, and the `representative_id` of its set.
    """

    pairs: DataFrame
    members: DataFrame


def _meets_threshold(overlap: str, size_a: str, size_b: str, min_percent: int) -> str:
    """Build a SQL predicate for whether two sets with these sizes and overlap meet the Jaccard threshold."""
    return (
        f"{100 + min_percent}L * ({overlap}) >= {min_percent}L * ({size_a} + {size_b})"
    )


def _summarise_families(rows: DataFrame) -> DataFrame:
    """Compute each family's `leader`, whether it is a singleton (`is_lone`), and its partition count (`parts`)."""
    set_count = "approx_count_distinct(set_id, 0.2)"
    agg_exprs = aliased_columns(
        leader="max_by(struct(set_id, size, tokens), struct(centrality, size, set_id))",
        is_lone="min(set_id) = max(set_id)",
        parts=f"greatest(1, least({set_count}, ceil({set_count} * (max(size) + {_MEMBER_SHINGLES}) / {BLOCK_SHINGLES})))",
    )
    return materialise_and_clean_shuffles(
        rows.filter("set_id IS NOT NULL").groupBy("family").agg(*agg_exprs)
    )


def _build_blocks(
    rows: DataFrame, families: DataFrame, min_percent: int, with_cores: bool
) -> DataFrame:
    """Collect the `members` (as deltas from the leader), `prefixes` and `sets` of each `unit` and `part`.

    Identical sets are deduplicated. A member's `node` in the similarity graph is its own id, or its leader's in a core.
    """
    set_attributes = {name: f"first({name})" for name in ("size", "tokens", "family")}
    first_row = "min(struct(doc_id IS NULL AS no_id, doc_id, text_hash))"
    sets = (
        rows.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(*aliased_columns(first_row=first_row, **set_attributes))
    )
    matches_leader = _meets_threshold(
        "size(tokens) - size(added)", "size", "leader.size", min_percent
    )
    in_core = f"set_id = leader.set_id OR {matches_leader}" if with_cores else "is_lone"
    members = with_columns(
        sets.join(families.hint("merge"), "family"),
        part="pmod(xxhash64(set_id), parts)",
        added="array_except(tokens, leader.tokens)",
        dropped="array_except(leader.tokens, tokens)",
        private="size - size(tokens)",
        prefix=f"slice(tokens, 1, int(size(tokens) - ({min_percent} * size + 99) DIV 100 + 1))",
    )
    members = with_columns(
        members,
        unit=f"struct(family, if({in_core}, {_CORE}, part) AS part)",
        node=f"if({in_core}, leader.set_id, set_id)",
    )
    agg_exprs = aliased_columns(
        members="collect_list(struct(node, size, added, dropped))",
        prefixes="collect_list(struct(size, private, prefix))",
        sets="collect_list(struct(set_id, node, first_row, size))",
    )
    return materialise_and_clean_shuffles(
        members.groupBy("unit", "part").agg(*agg_exprs)
    )


def _find_candidate_pairs(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate pairs (`unit_a`, `unit_b`) that the prefix index cannot prune."""
    entries = (
        blocks.selectExpr("unit", "inline(prefixes)")
        .selectExpr("unit", "size", "private", "posexplode(prefix) AS (place, token)")
        .groupBy("token", "unit", "size")
        .agg(*aliased_columns(position="min(private + place)"))
    )
    # A token's leading bits bound the length of its posting list, which determines the number of shards.
    num_shards = f"shiftleft(1L, greatest(int(shiftright(token, {HASH_BITS})) - {_INDEX_BLOCK_BITS}, 0))"
    index = (
        entries.filter(_meets_threshold("size - position", "size", "size", min_percent))
        .groupBy(
            "token",
            *aliased_columns(
                listed_size="size", way=f"pmod(xxhash64(unit), {num_shards})"
            ),
        )
        .agg(
            *aliased_columns(listed="sort_array(collect_list(struct(position, unit)))")
        )
    )

    def build_position_filter(entry_index: str) -> str:
        return _meets_threshold(
            f"listed_size - get(listed, {entry_index}).position",
            "size",
            "listed_size",
            min_percent,
        )

    probe_filter = _meets_threshold(
        "size - position", "size", "listed_size", min_percent
    )
    probed_blocks = entries.join(index, "token").filter(
        f"listed_size <= size AND {probe_filter} AND {build_position_filter('0')}"
    )
    next_cutoff = "cut + shiftleft(1, bit)"
    binary_search = (
        f"aggregate(sequence(length(bin(size(listed))) - 1, 0), 0, "
        f"(cut, bit) -> if({build_position_filter(f'{next_cutoff} - 1')}, {next_cutoff}, cut))"
    )
    candidates = probed_blocks.selectExpr(
        "unit", f"explode(slice(listed, 1, {binary_search}).unit) AS other"
    ).filter("unit != other")
    cross_unit_pairs = candidates.selectExpr(
        "least(unit, other) AS unit_a", "greatest(unit, other) AS unit_b"
    ).distinct()
    return cross_unit_pairs.union(
        blocks.filter(f"unit.part != {_CORE} AND size(members) > 1").select(
            "unit", "unit"
        )
    )


def _compute_leader_overlaps(
    candidates: DataFrame, families: DataFrame, min_percent: int
) -> DataFrame:
    """Compute the `overlap` of each pair's leaders. A pair is `settled` if its members need no comparison."""
    for side in "ab":
        leaders = families.selectExpr(
            "family", f"struct(leader.*, is_lone, parts) AS leader_{side}"
        ).hint("merge")
        candidates = candidates.join(
            leaders, expr(f"unit_{side}.family = family")
        ).drop("family")
    overlaps = with_columns(
        candidates,
        overlap="bigint(size(array_intersect(leader_a.tokens, leader_b.tokens)))",
    )
    overlaps = with_columns(
        overlaps,
        linked=_meets_threshold(
            "overlap", "leader_a.size", "leader_b.size", min_percent
        ),
    )
    both_cores = f"unit_a.part = {_CORE} AND unit_b.part = {_CORE}"
    return with_columns(
        overlaps,
        settled=f"{both_cores} AND (linked OR leader_a.is_lone AND leader_b.is_lone)",
    )


class _MemberDeltas:
    """The members of a block as sparse vectors that are 1 for an added token and -1 for a dropped one."""

    def __init__(self, members: pa.StructArray):
        self.ids = members.field("node")
        self.sizes = members.field("size").to_numpy()
        deltas = [members.field("added"), members.field("dropped")]
        row_indices = [
            segment_indices(delta.value_lengths().to_numpy())[0] for delta in deltas
        ]
        self.tokens = np.concatenate([delta.flatten().to_numpy() for delta in deltas])
        self._rows = np.concatenate(row_indices)
        self._signs = np.repeat([1, -1], [len(indices) for indices in row_indices])

    def gains(self, other_leader: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `other_leader`, minus its own leader's overlap with it."""
        return np.bincount(
            self._rows,
            self._signs * np.isin(self.tokens, other_leader),
            len(self.sizes),
        )

    def dense(self, tokens: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        entries, columns = locate(self.tokens, tokens)
        matrix[self._rows[entries], columns] = self._signs[entries]
        return matrix


def _compute_tile_edges(
    min_percent: int, forest: bool, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's edges. For leaders a, b and deltas x, y, the overlap (a + x)(b + y) is ab + xb + ay + xy."""
    for batch in tiles:
        for overlap, is_same_unit, leader_a, leader_b, members_a, members_b in zip(
            *batch.columns, strict=True
        ):
            a = _MemberDeltas(members_a.values)
            b = _MemberDeltas(members_b.values)
            gains_a = a.gains(leader_b.values.to_numpy())
            gains_b = b.gains(leader_a.values.to_numpy())
            overlaps = float(overlap.as_py()) + gains_a[:, None] + gains_b
            common_tokens = np.intersect1d(a.tokens, b.tokens)
            for start in range(0, len(common_tokens), _SLAB_TOKENS):
                token_batch = common_tokens[start : start + _SLAB_TOKENS]
                overlaps += a.dense(token_batch) @ b.dense(token_batch).T
            is_match = (100 + min_percent) * overlaps >= min_percent * (
                a.sizes[:, None] + b.sizes
            )
            left, right = np.nonzero(
                np.triu(is_match, 1) if is_same_unit.as_py() else is_match
            )
            ids = pa.concat_arrays([a.ids, b.ids])
            edge_overlaps = overlaps[left, right].astype(np.int64)
            right += len(a.ids)
            if forest:
                roots = compute_component_labels(left, right, len(ids))
                left = np.flatnonzero(roots != np.arange(len(ids)))
                right = roots[left]
                edge_overlaps = pa.nulls(len(left), pa.int64())
            yield pa.record_batch(
                {"a": ids.take(left), "b": ids.take(right), "overlap": edge_overlaps}
            )


def _find_edges(
    families: DataFrame, blocks: DataFrame, min_percent: int, forest: bool
) -> DataFrame:
    """Return edges (`a`, `b`) with their `overlap`, or, if `forest` is set, only enough to connect each component."""
    tiles = _compute_leader_overlaps(
        _find_candidate_pairs(blocks, min_percent), families, min_percent
    ).filter("linked OR NOT settled")
    for side in "ab":
        unit = f"unit_{side}"
        leader = f"leader_{side}"
        members = f"members_{side}"
        parts = f"if({unit}.part = {_CORE}, sequence(0L, {leader}.parts - 1), array({unit}.part))"
        # Settled pairs join on a sentinel part that matches no block, so their members fall back to the leaders.
        sentinel_part = f"array(xxhash64(unit_a, unit_b) | {-(2**62)})"
        block_members = blocks.selectExpr(
            f"unit AS {unit}", "part", f"members AS {members}"
        ).hint("merge")
        tiles = with_columns(
            tiles, part=f"explode(if(settled, {sentinel_part}, {parts}))"
        ).join(block_members, [unit, "part"], "left")
        leader_only = f"array(struct({leader}.set_id AS node, {leader}.size AS size, array() AS added, array() AS dropped))"
        tiles = with_columns(tiles, **{members: f"ifnull({members}, {leader_only})"})
    tile_inputs = tiles.selectExpr(
        "overlap",
        "unit_a = unit_b AS same",
        "leader_a.tokens AS a",
        "leader_b.tokens AS b",
        "members_a",
        "members_b",
    )
    return tile_inputs.mapInArrow(
        partial(_compute_tile_edges, min_percent, forest), _EDGE_SCHEMA
    ).filter("a != b")


def jaccard_pairs(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> JaccardPairs:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least `min_percent`%.

    See `jaccard_classes` for shingling and edge cases. Rows with identical sets are members of one set, not pairs.
    """
    rows = shingle_sets(documents, width, min_percent)
    families = _summarise_families(rows)
    blocks = _build_blocks(rows, families, min_percent, with_cores=False)
    sets = blocks.selectExpr("inline(sets)")
    edges = _find_edges(families, blocks, min_percent, forest=False)
    for side in "ab":
        endpoints = sets.selectExpr(
            f"set_id AS {side}", f"first_row AS row_{side}", f"size AS size_{side}"
        )
        edges = edges.join(endpoints, side)
    pairs = edges.selectExpr(
        "least(row_a, row_b).doc_id AS doc_a",
        "greatest(row_a, row_b).doc_id AS doc_b",
        "overlap AS n_shared",
        "overlap / (size_a + size_b - overlap) AS jaccard",
    )
    members = _with_first_row(rows, sets).selectExpr(
        "doc_id", "n_shingles", "first_id AS representative_id"
    )
    return JaccardPairs(pairs, members)


def _with_first_row(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each row to its set's `first_row` in `representatives`. A row with a null `set_id` represents itself."""
    salted_key = "ifnull(set_id, unhex(hex(xxhash64(doc_id, text_hash))))"
    lookup = representatives.selectExpr("set_id AS key", "first_row")
    return (
        with_columns(rows, key=salted_key)
        .join(lookup, "key", "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "size AS n_shingles",
            "if(set_id IS NULL, doc_id, first_row.doc_id) AS first_id",
            "set_id IS NULL OR (first_row.doc_id <=> doc_id AND first_row.text_hash = text_hash) AS is_first",
        )
    )


def jaccard_classes(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `min_percent`%.

    A text's set holds its distinct `width`-word shingles, split on ASCII whitespace, with A-Z lower-cased. A shorter
    text is one shingle. A null text or one with no words has an empty set and no edges. Texts are never truncated.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `text_hash`,
    and `is_first`, which marks the row with that id, breaking ties by smallest `text_hash`. Rows with a duplicate or
    null id are matched on their text like any other; `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = shingle_sets(documents, width, min_percent)
    families = _summarise_families(rows)
    blocks = _build_blocks(rows, families, min_percent, with_cores=True)
    labels = connected_components(
        _find_edges(families, blocks, min_percent, forest=True)
    )
    labelled = with_columns(
        blocks.selectExpr("inline(sets)").join(labels, "node", "left"),
        label="ifnull(component, node)",
    )
    # Grouping by a struct forces the join to reshuffle this side, which AQE needs in order to split skewed partitions.
    representatives = labelled.groupBy(*aliased_columns(group="struct(label)")).agg(
        *aliased_columns(first_row="min(first_row)")
    )
    components = labelled.select("set_id", "label").join(
        representatives.select("group.label", "first_row"), "label"
    )
    return _with_first_row(rows, components).selectExpr(
        "doc_id", "n_shingles", "first_id AS component_id", "text_hash", "is_first"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first row of each `jaccard_classes` component, with all its columns, deduplicated by id and text."""
    representatives = (
        jaccard_classes(documents, width, min_percent)
        .filter("is_first")
        .select("doc_id", "text_hash")
    )
    deduplicated = (
        nest_rows(documents)
        .dropDuplicates(["row_key"])
        .join(with_row_key(representatives).distinct().hint("merge"), "row_key")
    )
    return unnest_rows(deduplicated)
