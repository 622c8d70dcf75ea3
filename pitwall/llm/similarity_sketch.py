"""Vectorized fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Classic MinHash hashes every element once per coordinate. Here, each round hashes every element into one
bin, and each bin keeps the minimum value from the earliest round that hit it. A large set fills all bins
in one round. After as many rounds as there are bins, each further round assigns all elements to one bin,
so even a single element fills every bin. Two sets match in a bin with probability equal to their Jaccard
similarity, and the fraction of matching bins has the same concentration bounds as MinHash.
"""

from __future__ import annotations

import numpy as np

from pitwall.llm.shingles import HashLists, mix64

MAX_BINS = 2**14
_VALUE_BITS = 48
_EMPTY = np.uint64(2**64 - 1)


def sketch_sets(sets: HashLists, num_bins: int, seed: int = 0) -> np.ndarray:
    """Compute a sketch of `num_bins` values for each set. Only the sketches of empty sets remain unfilled."""
    sketches = np.full((len(sets), num_bins), _EMPTY)
    is_unfilled = sets.sizes > 0
    elements, set_ids = sets.values, sets.owners
    salts = mix64(
        np.arange(2 * num_bins, dtype=np.uint64) + mix64(np.array([seed], np.uint64))
    )
    for i, salt in enumerate(salts):
        if not len(elements):
            break
        hashes = mix64(elements ^ salt)
        bin_ids = (((hashes >> _VALUE_BITS) * num_bins) >> (64 - _VALUE_BITS)).view(
            np.int64
        )
        values = (hashes & (2**_VALUE_BITS - 1)) | (i << _VALUE_BITS)
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * num_bins + (bin_ids if i < num_bins else i - num_bins),
            values,
        )

        pending_ids = np.flatnonzero(is_unfilled)
        is_unfilled[pending_ids] = sketches[pending_ids].max(axis=1) == _EMPTY
        if not is_unfilled[pending_ids].all():
            is_active = is_unfilled[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> HashLists:
    """Compute one hash per sketch and LSH band. Different bands produce different hashes."""
    num_sketches, num_bins = sketches.shape
    salted = mix64(sketches ^ mix64(np.arange(num_bins, dtype=np.uint64)))
    keys = salted.reshape(num_sketches * num_bands, num_bins // num_bands).sum(axis=1)
    return HashLists(keys, num_bands * np.arange(num_sketches + 1))
