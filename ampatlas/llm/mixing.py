"""Mix sources by target weight into shards of fixed-length word blocks. Runs entirely in the JVM.

1. Concatenate each source's documents in pseudorandom order and split them into numbered blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution. Draws are capped at
   each source's quota and a final shard takes any remaining quota, so every target word count is met exactly.
3. Map each source's k-th draw to a block using a different pseudorandom permutation per epoch. This samples without
   replacement, so no block repeats until all the others have been used.
4. Join slots to blocks on that block index.

All randomness comes from seeded hashes, so results are reproducible regardless of partitioning. Only sizes and offsets
are shuffled until `MixPlan.texts` is used to assemble the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    double,
    let_binding,
    literal,
    aliased_columns,
)
from ampatlas.llm.corpus import ROW_KEY, materialise_and_clean_shuffles
from ampatlas.llm.words import WHITESPACE_TOKEN_PATTERN
from ampatlas.session import get_shuffle_partitions

# Hash each source into this many buckets (the `strip` column) so that its sort is distributed across tasks.
_LAYOUT_BUCKETS = 4096
_SAMPLING_CELLS = 2**16
_SHUFFLE_ROUNDS = 24
_MIN_TASK_DRAWS = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling and packing plan for a weighted mix of sources.

    Attributes:
        sources: One row per `source`, with its `source_id`, `weight`, `source_size` and `target`.
        layout: One row per input row, with its `row_key`, `source_id`, `size` and `start` word offset in its source.
        blocks: One row per `shard` and `slot`, with its `source`, `epoch`, `block`, `n_words` and `pieces`. Each piece
            is a span of `n_words` words starting at `first_word` in an input row, placed at `offset` in the block.
    """

    sources: DataFrame
    layout: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

        `taken` is the number of words sampled from the row, including repeats.
        """
        pieces = self.blocks.selectExpr("source_id", "inline(pieces)")
        sampled_counts = pieces.groupBy("source_id", "start", "row_key").agg(
            *aliased_columns(taken="sum(n_words)")
        )
        return self.layout.join(
            sampled_counts, ["source_id", "start", "row_key"], "left"
        ).selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "ifnull(taken, 0) AS taken",
            "source",
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the `source`, `n_words`, `doc_ids` and space-joined `text` for each `shard` and `slot`."""
        pieces = self.blocks.selectExpr("shard", "slot", "source", "inline(pieces)")
        # Duplicate rows share `row_key` but not `start`, so the collected lists don't grow with the duplicate count.
        by_row = pieces.groupBy("row_key", "source", "start")
        row_pieces = by_row.agg(
            *aliased_columns(
                wanted="collect_list(struct(shard, slot, source, offset, first_word, n_words))"
            )
        )
        texts = documents.select(
            *aliased_columns(row_key=ROW_KEY), "text"
        ).dropDuplicates(["row_key"])
        slice_expr = "array_join(slice(words, int(piece.first_word) + 1, int(piece.n_words)), ' ')"
        pieces_expr = let_binding(
            "words",
            f"regexp_extract_all(text, {literal(WHITESPACE_TOKEN_PATTERN)}, 0)",
            f"transform(wanted, piece -> struct(piece AS piece, {slice_expr} AS words))",
        )
        piece_texts = row_pieces.join(texts.hint("merge"), "row_key").selectExpr(
            "row_key.doc_id", f"inline({pieces_expr})"
        )
        block_parts = piece_texts.groupBy(
            "piece.shard", "piece.slot", "piece.source"
        ).agg(
            *aliased_columns(
                n_words="sum(piece.n_words)",
                parts="sort_array(collect_list(struct(piece.offset, doc_id, words)))",
            )
        )
        return with_columns(
            block_parts, doc_ids="parts.doc_id", text="array_join(parts.words, ' ')"
        ).drop("parts")


def _exclusive_prefix_sum(value: str, window: str) -> str:
    """Build SQL that sums `value` over the preceding rows of a window, excluding the current row."""
    return f"(sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {value})"


def permute_index(index: str, count: str, key: str) -> str:
    """Build SQL for a pseudorandom permutation of [0, `count`) using the Hoang-Morris-Rogaway swap-or-not shuffle."""
    partner_expr = f"pmod(pmod(xxhash64({key}, turn), {count}) - here, {count})"
    swap_expr = f"if(xxhash64({key}, turn, greatest(here, {partner_expr})) < 0, {partner_expr}, here)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (here, turn) -> {swap_expr})"


def _weight_expression(weights: Sequence[float] | Mapping[str | None, float]) -> str:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return f"array({', '.join(map(double, values))})[source_id % {len(values)}]"
    names = ["NULL" if source is None else literal(source) for source in weights]
    cases = (
        f"WHEN source <=> {name} THEN {double(value)}"
        for name, value in zip(names, values, strict=True)
    )
    return f"CASE {' '.join(cases)} ELSE 0D END"


def _compute_targets(
    bucket_sizes: DataFrame, weight_expr: str, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across sources by weight, subject to each source's cap (water-filling).

    Capping sources in order of cap-to-weight ratio leaves a budget per unit of weight for the remaining sources at each
    step. The maximum of these values is the level that iterative redistribution would converge to.
    """
    sources = bucket_sizes.groupBy("origin.source").agg(
        *aliased_columns(source_size="sum(strip_size)")
    )
    sources = with_columns(
        sources, source_id="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    sources = with_columns(
        with_columns(sources, weight=weight_expr),
        cap=f"if(weight > 0, {max_epochs} * source_size, 0)",
    )
    order_by = "ORDER BY try_divide(cap, weight), source_id"
    remaining_budget = f"{double(share)} * sum(source_size) OVER () - {_exclusive_prefix_sum('cap', order_by)}"
    remaining_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, source_id DESC ROWS UNBOUNDED PRECEDING)"
    sources = with_columns(
        sources, level=f"try_divide({remaining_budget}, {remaining_weight})"
    )
    return with_columns(
        sources, target="least(double(cap), weight * max(level) OVER ())"
    ).drop("cap", "level")


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's block `quota` and `first_ticket`, the start of its `quota`-wide sampling range."""
    sources = with_columns(
        sources,
        budget="bigint(round(target))",
        per_epoch=f"(source_size + {block_words - 1}) DIV {block_words}",
    )
    quota_expr = f"budget DIV source_size * per_epoch + (budget % source_size + {block_words - 1}) DIV {block_words}"
    sources = with_columns(sources, quota=f"if(budget = 0, 0, {quota_expr})")
    return with_columns(
        sources, first_ticket=_exclusive_prefix_sum("quota", "ORDER BY source_id")
    )


def _assign_offsets(
    doc_sizes: DataFrame, bucket_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    bucket_offsets = with_columns(
        bucket_sizes,
        strip_start=_exclusive_prefix_sum(
            "strip_size", "PARTITION BY origin ORDER BY strip"
        ),
    )
    source_metadata = sources.selectExpr(
        "struct(source) AS origin", "source", "source_id", "source_size", "target"
    )
    joined = doc_sizes.join(
        bucket_offsets.join(source_metadata, "origin"), ["origin", "strip"]
    )
    start_expr = f"strip_start + {_exclusive_prefix_sum('size', 'PARTITION BY origin, strip ORDER BY row_key')} AS start"
    return joined.selectExpr(
        "row_key", "source", "source_id", "source_size", "target", "size", start_expr
    )


def _pack_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    block_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    pieces = with_columns(
        with_columns(layout.filter("size > 0"), block=block_expr),
        offset=f"greatest(start - block * {block_words}, 0)",
        first_word=f"greatest(block * {block_words} - start, 0)",
    )
    packed_expr = (
        "sort_array(collect_list(struct(offset, first_word, size, start, row_key)))"
    )
    return pieces.groupBy("source_id", "block").agg(
        *aliased_columns(packed=packed_expr)
    )


def _count_draws(
    sources: DataFrame, n_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the number of `slots` and the starting draw index, `first_draw`, for each shard and source."""
    cell_size = n_blocks // _SAMPLING_CELLS + 1
    active_sources = sources.filter("quota > 0")
    source_cells = with_columns(
        active_sources,
        cell=f"explode(sequence(first_ticket DIV {cell_size}, (first_ticket + quota - 1) DIV {cell_size}))",
    )
    samples = sources.sparkSession.range(n_blocks).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {max(n_blocks, 1)}) AS ticket",
    )
    candidates = with_columns(samples, cell=f"ticket DIV {cell_size}").join(
        source_cells, "cell"
    )
    counts = (
        candidates.filter("ticket - first_ticket BETWEEN 0 AND quota - 1")
        .groupBy(*active_sources.columns, "shard")
        .count()
    )
    remainder_shard = with_columns(
        active_sources, shard=f"{-(-n_blocks // shard_blocks)}L", count="quota"
    )
    counts = with_columns(
        counts.union(remainder_shard),
        first_draw=_exclusive_prefix_sum(
            "count", "PARTITION BY source_id ORDER BY shard"
        ),
    )
    return with_columns(counts, slots="least(count, quota - first_draw)").filter(
        "slots > 0"
    )


def _assign_slots(
    counts: DataFrame, n_blocks: int, block_words: int, seed: int
) -> DataFrame:
    """Interleave each shard's draws and map them to blocks. A source's partial block comes last in every epoch."""
    counts = with_columns(
        counts,
        first_slot=_exclusive_prefix_sum(
            "slots", "PARTITION BY shard ORDER BY source_id"
        ),
        shard_slots="sum(slots) OVER (PARTITION BY shard)",
        whole=f"source_size DIV {block_words}",
    )
    # Repartition explicitly: each row explodes into up to a full shard of draws, but Spark sizes partitions by bytes
    # and would process them all in one task.
    n_partitions = min(
        n_blocks // _MIN_TASK_DRAWS + 1, get_shuffle_partitions(counts.sparkSession)
    )
    repartitioned = counts.repartition(n_partitions, "shard", "source_id")
    draws = with_columns(
        repartitioned, draw="explode(sequence(first_draw, first_draw + slots - 1))"
    )
    draws = with_columns(draws, epoch="draw DIV per_epoch", place="draw % per_epoch")
    block_expr = f"if(place < whole, {permute_index('place', 'whole', f'{seed}, source, epoch')}, place)"
    return with_columns(
        with_columns_no_pushdown(draws, block=block_expr),
        slot=permute_index(
            "first_slot + draw - first_draw", "shard_slots", f"{seed}, shard"
        ),
        n_words=f"least({block_words}, least(source_size, budget - epoch * source_size) - place * {block_words})",
    ).select("shard", "slot", "source", "source_id", "epoch", "block", "n_words")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `documents`, allocated across `source` values by weight.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence that is cycled
    over the sources in code point order, nulls last. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed by weight. Each source contributes its target rounded to the nearest word, and no row
    contributes more than `max_epochs` times its size.

    Words are split on ASCII whitespace. Null and empty texts have size 0 and appear in no block; long texts span
    multiple blocks. A null `source` is treated as its own source. Rows with duplicate or null ids are counted and
    packed individually. Other columns are ignored. Input with no rows or no words produces no blocks.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or share < 0:
        raise ValueError(
            "Lengths and max_epochs must be positive, and share not negative"
        )
    weight_expr = _weight_expression(weights)
    size_expr = (
        f"bigint(ifnull(regexp_count(text, {literal(WHITESPACE_TOKEN_PATTERN)}), 0))"
    )
    doc_sizes = documents.select(
        *aliased_columns(
            row_key=ROW_KEY, origin="struct(string(source) AS source)", size=size_expr
        )
    )
    doc_sizes = materialise_and_clean_shuffles(
        with_columns(
            doc_sizes, strip=f"pmod(xxhash64({seed}, row_key), {_LAYOUT_BUCKETS})"
        )
    )
    bucket_sizes = doc_sizes.groupBy("origin", "strip").agg(
        *aliased_columns(strip_size="sum(size)")
    )
    sources = materialise_and_clean_shuffles(
        _with_quotas(
            _compute_targets(bucket_sizes, weight_expr, share, max_epochs), block_words
        )
    )
    layout = materialise_and_clean_shuffles(
        _assign_offsets(doc_sizes, bucket_sizes, sources)
    )

    n_blocks = sources.selectExpr("sum(quota)").first()[0] or 0
    slots = _assign_slots(
        _count_draws(sources, n_blocks, shard_blocks, seed), n_blocks, block_words, seed
    )
    piece_struct = (
        "struct(piece.offset AS offset, piece.first_word AS first_word, piece.start AS start, "
        "piece.row_key AS row_key, least(piece.size - piece.first_word, n_words - piece.offset) AS n_words)"
    )
    pieces_expr = f"transform(filter(packed, piece -> piece.offset < n_words), piece -> {piece_struct})"
    blocks = with_columns(
        slots.join(_pack_blocks(layout, block_words), ["source_id", "block"]),
        pieces=pieces_expr,
    ).drop("packed")
    return MixPlan(
        sources.select("source", "source_id", "weight", "source_size", "target"),
        layout,
        blocks,
    )
