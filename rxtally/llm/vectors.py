"""Cosine similarity on vectors packed as binary, which Spark transfers far faster than arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rxtally.llm.arrays import lengths_to_offsets, reduce_rows


@dataclass(frozen=True)
class CosineMetric:
    """Matches vectors whose cosine similarity is at least `threshold`. Packing is lossless."""

    threshold: float
    is_single_precision: bool

    def packed(self, vector: Column) -> Column:
        """Pack a numeric array as binary; null unless all values are finite and one is nonzero."""

        def pack(vectors: pa.Array) -> pa.Array:
            row_offsets = lengths_to_offsets(
                vectors.value_lengths().fill_null(0).to_numpy()
            )
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            max_abs = reduce_rows(np.maximum, np.abs(values), row_offsets)
            byte_offsets = (row_offsets * values.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
            packed = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
            return pc.if_else(np.isfinite(max_abs) & (max_abs > 0), packed, None)

        float_vector = vector.cast(
            "array<float>" if self.is_single_precision else "array<double>"
        )
        return arrow_udf(pack, "binary")(float_vector)

    def units(self, packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
        byte_lengths = pc.binary_length(packed).to_numpy()
        for byte_length in np.unique(byte_lengths).tolist():
            row_indices = np.flatnonzero(byte_lengths == byte_length)
            buffer = packed.take(row_indices).buffers()[2][
                : byte_length * len(row_indices)
            ]
            values = np.frombuffer(
                buffer, np.float32 if self.is_single_precision else np.float64
            )
            values = values.astype(np.float64).reshape(len(row_indices), -1)
            values /= np.abs(values).max(axis=1, keepdims=True)
            yield row_indices, values / np.linalg.norm(values, axis=1, keepdims=True)

    def margins(self, left_units: np.ndarray, right_units: np.ndarray) -> np.ndarray:
        """Return pairwise cosine similarity minus the threshold; a margin >= 0 is a match.

        The subtraction is done in double precision, so casting to float32 preserves the sign.
        """
        cosines = left_units @ right_units.swapaxes(-1, -2)
        cosines -= self.threshold
        return cosines.astype(np.float32)

    def cosine(self, left_col: str, right_col: str) -> Column:
        """Return the cosine similarity of two columns of packed vectors with equal dimensions."""

        def cosine_similarity(
            left_packed: pa.Array, right_packed: pa.Array
        ) -> pa.Array:
            result = np.zeros(len(left_packed))
            for (row_indices, left), (_, right) in zip(
                self.units(left_packed), self.units(right_packed)
            ):
                result[row_indices] = (left * right).sum(axis=1)
            return pa.array(result)

        return arrow_udf(cosine_similarity, "double")(left_col, right_col)
