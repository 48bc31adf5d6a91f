"""64-bit codes whose Hamming distance approximates angular distance, and exact cosine helpers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CODE_BITS = 64


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors as their sign bits after L2 normalization, centring and projection."""

    centre: np.ndarray
    projection: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit code per row."""
        sign_bits = (l2_normalize(vectors) - self.centre) @ self.projection > 0
        return np.packbits(sign_bits, axis=1).view(np.int64).ravel()


def fit_quantizer(
    sample: np.ndarray, iterations: int = 30, seed: int = 0
) -> BinaryQuantizer:
    """Learn a rotation by iterative quantization (ITQ; Gong and Lazebnik, 2011).

    Each iteration rotates the PCA-projected points towards their nearest hypercube vertices. With
    fewer dimensions than bits, the rotation also embeds them in the higher-dimensional code space.
    """
    unit_vectors = l2_normalize(sample)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    projected = centred @ principal_axes
    target = np.random.default_rng(seed).standard_normal(
        (principal_axes.shape[1], CODE_BITS)
    )
    for _ in range(iterations + 1):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = projected.T @ np.sign(projected @ rotation)
    return BinaryQuantizer(unit_vectors.mean(axis=0), principal_axes @ rotation)


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled losslessly so squares cannot overflow."""
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((vectors * vectors).sum(axis=1))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / row_norms(vectors)[:, None]
