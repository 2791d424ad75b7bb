"""NumPy and Arrow helpers that tasks apply to their batches."""

import numpy as np
import pyarrow as pa

_POSITION_BITS = 40


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive pieces: its piece, and its place in that piece."""
    pieces = np.repeat(np.arange(len(lengths)), lengths)
    return pieces, np.arange(len(pieces)) - offsets(lengths)[pieces]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which a run of equal rows starts."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """For every key, the least index at which that key stands."""
    order = np.argsort(keys)
    heads = run_starts(keys[order])
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, heads), np.diff(heads, append=len(keys))
    )
    return first


def locate(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the `wanted` values that are among `keys`, and the index of each in `keys`."""
    places = first_occurrence_indices(np.concatenate([keys, wanted]))[len(keys) :]
    found = np.flatnonzero(places < len(keys))
    return found, places[found]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive pieces of `values` as one list each."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress rows of integers. Bytes of equal significance are stored together, so unused ones cost nothing."""
    planes = (
        np.ascontiguousarray(matrix, "<i8")
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .transpose(0, 2, 1)
    )
    squeezed = pa.compress(
        np.ascontiguousarray(planes).reshape(-1), "zstd", asbytes=True
    )
    return np.array(matrix.shape, "<i8").tobytes() + squeezed


def unpack(packed: bytes) -> np.ndarray:
    """The matrix that `pack` was given."""
    rows, columns = np.frombuffer(packed, "<i8", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[16:], rows * columns * 8, "zstd"), np.uint8
    ).reshape(rows, 8, columns)
    return (
        np.stack([planes[:, byte] for byte in range(8)], axis=2)
        .view("<i8")
        .reshape(rows, columns)
    )


class Postings:
    """The ascending positions of numbered terms."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray):
        self._keys = np.append(
            np.sort((terms.astype(np.int64) << _POSITION_BITS) + positions), 2**62
        )

    def _index(
        self, terms: np.ndarray | int, positions: np.ndarray | int = 0
    ) -> np.ndarray:
        return np.searchsorted(self._keys, (terms << _POSITION_BITS) + positions)

    def counts(self, terms: np.ndarray) -> np.ndarray:
        """How often each term occurs."""
        return self._index(terms + 1) - self._index(terms)

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the terms: which of them it is, and its position."""
        which, place = segment_indices(self.counts(terms))
        return which, self._keys[self._index(terms)[which] + place] - (
            terms[which] << _POSITION_BITS
        )

    def next(self, terms: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Each term's first occurrence at or after its position; a number beyond all positions if there is none."""
        return self._keys[self._index(terms, positions)] - (terms << _POSITION_BITS)
