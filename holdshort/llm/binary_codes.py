"""Binary quantization for unbiased cosine similarity estimates (RaBitQ; Gao and Long, 2024).

A unit vector is randomly rotated and quantized to its sign bits. The stored correction factor is
the cosine between the vector and its signs. Dividing the signs' inner product with a query vector
by this factor gives an unbiased estimate of the true inner product, with known variance. The query
vector is quantized to four bits per coordinate with stochastic rounding, which is also unbiased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

HALF_RANGE = 7.5

CODE_FIELDS = {
    "signs": pa.binary(),
    "factor": pa.float32(),
    "levels": pa.binary(),
    "step": pa.float32(),
}


class VectorQuantizer:
    """Quantizer for fixed-dimension vectors, with a seeded rotation and rounding offsets."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        num_bits = -(-dimensions // 64) * 64
        q, r = np.linalg.qr(rng.standard_normal((num_bits, dimensions)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._offsets = rng.random(num_bits)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        """Quantize unit vectors into the `CODE_FIELDS` columns."""
        rotated = unit_vectors @ self._rotation
        step = np.abs(rotated).max(axis=1) / HALF_RANGE
        scaled = rotated / step[:, None] + HALF_RANGE
        levels = np.clip(scaled + self._offsets, 0, 15).astype(np.uint8)
        columns = {
            "signs": list(map(bytes, np.packbits(rotated > 0, axis=1))),
            "factor": np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]),
            "levels": list(map(bytes, levels[:, 0::2] << 4 | levels[:, 1::2])),
            "step": step,
        }
        return {
            name: pa.array(values, CODE_FIELDS[name])
            for name, values in columns.items()
        }


@dataclass(frozen=True)
class Codes:
    """Unpacked equal-length codes. Dot products are exact, so results match across tasks."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Codes":
        """Unpack the `CODE_FIELDS` columns of a non-empty table."""
        signs, packed_levels = (
            np.frombuffer(b"".join(table[name].to_numpy()), np.uint8).reshape(
                len(table), -1
            )
            for name in ("signs", "levels")
        )
        levels = np.stack([packed_levels >> 4, packed_levels & 15], axis=2).reshape(
            len(table), -1
        )
        return cls(
            np.unpackbits(signs, axis=1).astype(np.float32) * 2 - 1,
            table["factor"].to_numpy(),
            levels.astype(np.float32) - HALF_RANGE,
            table["step"].to_numpy(),
        )

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the pairwise cosine similarity between these vectors and ``queries``."""
        scale = self.factor * self.signs.shape[1] ** 0.5
        return self.signs @ queries.levels.T * queries.step / scale[:, None]

    def may_reach(
        self, queries: "Codes", threshold: float, deviations: float
    ) -> np.ndarray:
        """Return a mask of pairs whose upper confidence bound is at least ``threshold``."""
        sign_var = (
            np.abs(1 - self.factor**2) * (1 - threshold**2) / (self.signs.shape[1] - 1)
        )
        std_dev = (
            np.sqrt(sign_var[:, None] + queries.step**2 / 4) / self.factor[:, None]
        )
        return self.estimates(queries) + deviations * std_dev >= threshold
