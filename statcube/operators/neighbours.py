"""Approximate nearest neighbour search over the territory profiles of each table.

Each table is sorted along several randomly rotated Z-order curves and split into blocks along
each. Profiles are only compared within a block, so the cost is linear in the number of profiles.
Similar profiles share a block on most curves, and the best candidates across all curves are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from statcube.functions.arrow import iter_consecutive_groups
from statcube.operators.skew import KeyLoad, with_row_numbers
from statcube.sources.storage import checkpoint
from statcube.spec import SERIES_KEY

_SCHEMA = "table_id bigint, territory string, neighbour string, distance double"


def find_nearest_profiles(
    profiles: DataFrame, k: int = 5, block_size: int = 256, num_curves: int = 8
) -> DataFrame:
    """Return each profile's approximate ``k`` nearest neighbours in its table, with exact distances."""
    profiles = checkpoint(profiles.select(*SERIES_KEY, "profile"))

    @arrow_udf("array<binary>")
    def z_order_udf(points: pa.Array) -> pa.Array:
        return _compute_z_order_keys(_to_matrix(points), num_curves)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_nearest_in_block(block, k)
            for block in iter_consecutive_groups(batches, "block")
        )

    with_z_keys = profiles.select(
        "*", posexplode(z_order_udf("profile")).alias("curve", "place")
    )
    load = KeyLoad.measure(profiles, ["table_id"])
    block_no = f"(pos - 1) * ceil(group_size / {block_size:d}) div group_size"
    blocks = (
        with_row_numbers(
            with_z_keys, ["table_id", "curve"], ["place", "territory"], load=load
        )
        .selectExpr(
            *SERIES_KEY,
            "profile",
            f"concat_ws('/', table_id, curve, {block_no}) AS block",
        )
        .repartition("block")
        .sortWithinPartitions("block", "territory")
    )
    candidates = (
        blocks.mapInArrow(search_blocks, _SCHEMA).repartition(*SERIES_KEY).distinct()
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY distance, neighbour)"
    ranked = candidates.selectExpr(
        *SERIES_KEY, f"{rank} AS pos", "neighbour", "distance"
    )
    return ranked.filter(f"pos <= {k:d}")


def _to_matrix(profiles: pa.ListArray) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


def _find_nearest_in_block(block: pa.RecordBatch, k: int) -> pa.RecordBatch:
    points = _to_matrix(block["profile"])
    rows = np.arange(len(points))
    k = min(k, len(points) - 1)
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    distances[rows, rows] = np.inf
    nearest_indices = np.empty((k, len(rows)), int)
    nearest_distances = np.empty((k, len(rows)))
    for pos in range(k):
        nearest_indices[pos] = distances.argmin(axis=1)
        nearest_distances[pos] = distances[rows, nearest_indices[pos]]
        distances[rows, nearest_indices[pos]] = np.inf
    query_rows = block.take(np.tile(rows, k))
    return pa.record_batch(
        {
            "table_id": query_rows["table_id"],
            "territory": query_rows["territory"],
            "neighbour": block["territory"].take(nearest_indices.ravel()),
            "distance": nearest_distances.ravel(),
        }
    )


def _compute_z_order_keys(points: np.ndarray, num_curves: int) -> pa.ListArray:
    """Return each point's Z-order key per curve. Rotated coordinates must lie in [-100, 100]."""
    rng, (num_points, num_dims) = np.random.default_rng(0), points.shape
    rotations, _ = np.linalg.qr(rng.normal(size=(num_curves, num_dims, num_dims)))
    shifts = rng.uniform(0, 0.5, size=(num_curves, num_dims))
    normalized = (np.einsum("cij,pj->pci", rotations, points) + 100) / 400 + shifts
    coordinates = np.ascontiguousarray(normalized * 2**32, ">u4")[..., None]
    bits = np.unpackbits(coordinates.view(np.uint8), axis=3)
    z_keys = np.packbits(bits.swapaxes(2, 3).ravel()).view(f"V{4 * num_dims}")
    return pa.array(
        z_keys.reshape(num_points, num_curves).tolist(), pa.list_(pa.binary())
    )
