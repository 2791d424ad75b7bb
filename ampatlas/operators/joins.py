"""Skew-safe joins to lookup tables that grow with the data: broadcast if the measured size allows, salted otherwise."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ampatlas.functions.expressions import with_columns, aliased_columns, quoted
from ampatlas.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

RECORD_ID = ("record_id",)

# A stream's key frequencies are not known in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 32

# Maximum 64-bit words in the `split_duplicate_candidates` Bloom filter, so it can be broadcast for any input.
_SIEVE_WORDS = 2**20


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this in-memory size is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed DataFrame with the size statistics observed while it was written."""

    frame: DataFrame
    rows: int
    size_bytes: int
    weight: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.size_bytes)

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if small, or a sort-merge hint otherwise. Not for skewed keys."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def _byte_size_expr(value: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_expr(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr(f"item{depth}", data_type.elementType, depth + 1)
        return f"ifnull(aggregate({value}, 24L, (total{depth}, item{depth}) -> total{depth} + {element_size}), 8)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + ifnull(octet_length({value}), 0)"
    if isinstance(data_type, MapType | VariantType):
        raise TypeError(f"Cannot measure {value}")
    return "8"


def measure(df: DataFrame, weight: str = "1") -> SizedTable:
    """Checkpoint `df`, computing its row count, in-memory size and the sum of `weight` in the same pass."""
    row_size = " + ".join(
        [
            "8L",
            *(
                _byte_size_expr(quoted(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation,
            *aliased_columns(
                rows="count(*)", size_bytes=f"sum({row_size})", weight=f"sum({weight})"
            ),
        )
    )
    return SizedTable(
        checkpointed, **{name: value or 0 for name, value in observation.get.items()}
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: SizedTable,
    count_col: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Left join, salting keys with more rows than an average partition. There are fewer such keys than partitions."""
    rows_per_partition = (
        key_counts.weight // get_shuffle_partitions(df.sparkSession) + 1
    )
    hot_keys = broadcast(
        key_counts.frame.filter(f"{count_col} > {rows_per_partition}")
        .groupBy(*aliased_columns(_hash="xxhash64(lookup_key)"))
        .agg(
            *aliased_columns(
                _pieces=f"max(ceil(8 * {count_col} / {rows_per_partition}))"
            )
        )
    )

    def add_salt(input_df: DataFrame, salt: str) -> DataFrame:
        joined = with_columns(input_df, _hash="xxhash64(lookup_key)").join(
            hot_keys, "_hash", "left"
        )
        return with_columns(joined, _salt=salt).drop("_hash", "_pieces")

    row_hash = f"xxhash64({', '.join(map(quoted, row_id))})"
    salted = add_salt(
        df, f"if(lookup_key IS NULL, {row_hash}, pmod({row_hash}, ifnull(_pieces, 1)))"
    )
    replicated = add_salt(lookup, "explode(sequence(0L, ifnull(_pieces, 1) - 1))")
    return salted.join(replicated.hint("merge"), ["lookup_key", "_salt"], "left").drop(
        "_salt"
    )


def _uniform_salted_join(
    df: DataFrame, lookup: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    row_hash = f"xxhash64({', '.join(map(quoted, row_id))})"
    salted = with_columns(
        df,
        _salt=f"if(lookup_key IS NULL, {row_hash}, pmod({row_hash}, {_STREAM_SALT_BUCKETS}))",
    )
    replicated = with_columns(
        lookup, _salt=f"explode(sequence(0L, {_STREAM_SALT_BUCKETS - 1}))"
    )
    return salted.join(replicated.hint("merge"), ["lookup_key", "_salt"], "left").drop(
        "_salt"
    )


def skew_safe_left_join(
    df: DataFrame,
    join_key: str,
    lookup: DataFrame | SizedTable,
    row_id: Sequence[str] = RECORD_ID,
    key_rows: str | None = None,
) -> DataFrame:
    """Left join `df` to `lookup`, broadcasting or salting to avoid skew from hot keys.

    Args:
        df: The left side of the join. Rows whose key is null or not in `lookup` get nulls.
        join_key: SQL expression for the join key. Use a struct for a composite key; null fields then compare equal.
        lookup: The lookup table, keyed by `lookup_key`. It is measured unless it is already a `SizedTable`.
        row_id: Columns that distinguish rows with the same key, used to derive the salt.
        key_rows: Column of `lookup` with precomputed row counts per key. If omitted, they are computed when needed.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else measure(lookup, key_rows or "1")
    )
    keyed = with_columns(df, lookup_key=join_key)
    if sized_lookup.is_small:
        joined = keyed.join(sized_lookup.for_join(), "lookup_key", "left")
    elif df.isStreaming:
        joined = _uniform_salted_join(keyed, sized_lookup.frame, row_id)
    else:
        key_counts = (
            sized_lookup
            if key_rows
            else measure(keyed.groupBy("lookup_key").count(), "count")
        )
        joined = _salted_join(
            keyed, sized_lookup.frame, key_counts, key_rows or "count", row_id
        )
    return joined.drop("lookup_key")


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], condition: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `columns` and rows that are guaranteed to be unique.

    Only hashes are shuffled, and the duplicated ones populate a Bloom filter. There are no false negatives, but
    the false positive rate rises as the filter fills. Rows that do not meet `condition` are treated as unique.
    `columns` are scanned eagerly and each output rescans `df`, so the input must be deterministic.
    """
    hashed = with_columns(
        df, _hash=f"if({condition}, xxhash64({', '.join(map(quoted, columns))}), NULL)"
    )
    word_index = f"_hash & {_SIEVE_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    duplicate_hashes = (
        hashed.groupBy("_hash")
        .agg(*aliased_columns(count="count(_hash)"))
        .filter("count > 1")
    )
    bloom_filter = checkpoint(
        duplicate_hashes.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bitmask})")
        )
    )
    probed = with_columns(hashed, _word=word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = f"ifnull((_bits | {bitmask}) = _bits, false)"
    output_cols = list(map(quoted, df.columns))
    return probed.filter(is_candidate).selectExpr(*output_cols), probed.filter(
        f"NOT {is_candidate}"
    ).selectExpr(*output_cols)
