"""Verify fuzzy search candidates using the edit distance between a needle and any substring."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CELLS_PER_BATCH = 1 << 20
_PAD_CODE_POINT = 0x110000


def each_within_edits(
    needles: pa.Array, contexts: pa.Array, edits: pa.Array
) -> pa.Array:
    """Apply :func:`is_within_edit_distance` to a list of contexts per needle."""
    context_counts = pc.list_value_length(contexts).to_numpy()
    row_indices = np.repeat(np.arange(len(context_counts)), context_counts)
    is_match = is_within_edit_distance(
        needles.take(row_indices), contexts.flatten(), edits.take(row_indices)
    )
    return pa.ListArray.from_arrays(
        np.append(0, context_counts.cumsum()).astype(np.int32), is_match
    )


def is_within_edit_distance(
    needles: pa.Array, contexts: pa.Array, edits: pa.Array
) -> pa.Array:
    """Check per row whether any substring of the context is within ``edits`` of the needle."""
    lengths = pc.utf8_length(needles).to_numpy()
    min_distances = np.zeros(len(needles), int)
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = _MAX_CELLS_PER_BATCH // length + 1
        for rows in np.split(
            same_length_rows, range(batch_size, len(same_length_rows), batch_size)
        ):
            needle_codes = _to_code_point_matrix(needles.take(rows))
            context_codes = _to_code_point_matrix(contexts.take(rows))
            min_distances[rows] = _min_edit_distances(needle_codes, context_codes)
    return pa.array(min_distances <= edits.to_numpy())


def _to_code_point_matrix(strings: pa.Array) -> np.ndarray:
    """Return one column of code points per string, padded with a value no character matches."""
    lengths = pc.utf8_length(strings).to_numpy()
    codes = np.full((len(strings), lengths.max()), _PAD_CODE_POINT, np.uint32)
    utf32_bytes = "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer(
        utf32_bytes, "<u4"
    )
    return np.ascontiguousarray(codes.T)


def _min_edit_distances(needles: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Run the Levenshtein DP row by row for all candidates; matches start anywhere at no cost."""
    positions = np.arange(len(contexts) + 1, dtype=np.int32)[:, None]
    costs = np.zeros((len(positions), needles.shape[1]), np.int32)
    for needle_chars in needles:
        costs[1:] = np.minimum(costs[:-1] + (contexts != needle_chars), costs[1:] + 1)
        costs[0] += 1
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min(axis=0)
