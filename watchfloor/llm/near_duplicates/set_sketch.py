"""SetSketch: a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

(Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021.)
"""

from dataclasses import dataclass

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")

_RATE = 20.0
_BLOCK_ELEMENTS = 1 << 16
_SIMILARITY_GRID = np.linspace(0.0, 1.0, 41)


@dataclass(frozen=True)
class SetSketch:
    """Sketch configuration: `bands` LSH bands of `band_width` two-byte registers each.

    Each register samples an exponential value per set element and keeps the minimum, quantized to
    a power of `base`. The probability that two sets match in a register approximates their Jaccard
    similarity, so with the defaults a pair at 0.75 shares no band with probability 2.3e-6.
    """

    bands: int = 48
    band_width: int = 5
    base: float = 1.001
    seed: int = 0

    def of(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the registers for each row of a ragged array of 64-bit hashes; zeros if empty.

        Hashes are processed in blocks that fit in the CPU cache. If a set spans multiple blocks,
        its partial sketches are merged.
        """
        registers = np.zeros(
            (len(bounds) - 1, self.bands * self.band_width), dtype=REGISTER_DTYPE
        )
        for start in range(0, len(hashes), _BLOCK_ELEMENTS):
            block = hashes[start : start + _BLOCK_ELEMENTS]
            block_bounds = (bounds - start).clip(0, len(block))
            rows = np.flatnonzero(np.diff(block_bounds))
            registers[rows] = self.merge(
                registers[rows], self._of_parts(block, block_bounds[rows])
            )
        return registers

    @staticmethod
    def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Merge the sketches of two sets into the sketch of their union."""
        return np.maximum(first, second)

    def share_band(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return whether each candidate sketch matches `query` in all registers of at least one band."""
        return (
            (candidates == query)
            .reshape(-1, self.bands, self.band_width)
            .all(axis=2)
            .any(axis=1)
        )

    def estimate(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's maximum-likelihood Jaccard estimate and log-likelihood ratio.

        The joint likelihood uses both set sizes and the counts of higher, lower and equal
        registers. The ratio compares the likelihood at the estimate with that at `threshold`,
        measuring the evidence that the similarity is below it. It is 0 if the estimate meets the
        threshold, and infinite if the set sizes make the threshold unreachable.
        """
        num_higher, num_lower = (
            (op(query, candidates)).sum(axis=1)[:, None] for op in (np.greater, np.less)
        )
        query_fraction = (query_size / (query_size + candidate_sizes))[:, None]
        max_similarity = np.minimum(query_size, candidate_sizes) / np.maximum(
            query_size, candidate_sizes
        )
        similarity = np.column_stack(
            [
                np.minimum(max_similarity, threshold),
                np.outer(max_similarity, _SIMILARITY_GRID),
            ]
        )

        def prob_register_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 0
            )
            return -np.log1p(
                -exclusive_fraction * (self.base - 1) / self.base
            ) / np.log(self.base)

        p_higher = prob_register_higher(query_fraction)
        p_lower = prob_register_higher(1 - query_fraction)
        outcomes = (
            (num_higher, p_higher),
            (num_lower, p_lower),
            (len(query) - num_higher - num_lower, 1 - p_higher - p_lower),
        )
        log_likelihood = sum(
            count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes
        )
        estimates = similarity[
            np.arange(len(candidates)), log_likelihood.argmax(axis=1)
        ]
        log_ratio = np.where(
            estimates < threshold, log_likelihood.max(axis=1) - log_likelihood[:, 0], 0
        )
        return estimates, np.where(max_similarity < threshold, np.inf, log_ratio)

    def _of_parts(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        num_registers = self.bands * self.band_width
        multipliers = np.random.SeedSequence(self.seed).generate_state(
            num_registers
        ) | np.uint32(1)
        low_bits = hashes.astype(np.uint32)
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        samples = np.empty_like(low_bits)
        minima = np.empty((num_registers, len(starts)), dtype=np.uint32)
        for register, multiplier in enumerate(multipliers):
            np.multiply(low_bits, multiplier, out=samples)
            samples += high_bits
            minima[register] = np.minimum.reduceat(samples, starts)

        # The uniform-to-exponential transform is monotonic, so apply it only to the minima.
        exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / _RATE
        levels = np.floor(1 - np.log(exponential) / np.log(self.base))
        return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)
