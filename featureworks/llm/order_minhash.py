"""Order MinHash fingerprints: near texts by edit distance share most components.

Every character k-mer is numbered by its occurrence in the text, so repeated ones stay apart.  The
hash of k-mer and number deals it to one of the components; each component keeps its smallest
two, puts them in text order and hashes the tuple.  Moving a passage changes the order and so the
fingerprint, which plain MinHash would not notice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: log2 of the number of components, of the k-mer length, and hex digits per component.
COMPONENTS, LENGTH, DIGITS = 6, 3, 4


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over their whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def fingerprint(text: str | None) -> str:
    """Components as hex digits; those without k-mers are zeros, as all are for an empty text.

    A text shorter than a k-mer is one k-mer.
    """
    grams = np.frombuffer((text or "").encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    for power in range(LENGTH):
        step = 1 << power
        if len(grams) > step:
            grams = mix(grams[:-step] * np.uint64(0xD6E8FEB86659FD93) + grams[step:])
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(grams) else order
    number = np.arange(len(grams)) - np.repeat(new, np.diff(np.append(new, len(grams))))
    hashes = np.empty_like(grams)
    hashes[order] = mix(ranked + mix(number.astype(np.uint64) + np.uint64(7)))

    count = 1 << COMPONENTS
    low = np.argsort(hashes)
    edges = np.searchsorted(hashes[low], np.arange(count, dtype=np.uint64) << np.uint64(64 - COMPONENTS))
    sizes = np.diff(np.append(edges, len(low)))
    found = np.zeros(count, np.uint64)
    one, two = sizes == 1, sizes > 1
    found[one] = mix(hashes[low[edges[one]]])
    a, b = low[edges[two]], low[edges[two] + 1]
    found[two] = mix(mix(hashes[np.minimum(a, b)]) + np.uint64(3) * hashes[np.maximum(a, b)])
    short = (found >> np.uint64(64 - 4 * DIGITS)).astype(">u2")
    short[(sizes > 0) & (short == 0)] = 1
    return short.tobytes().hex()


def order_minhash(text: Column) -> Column:
    """The fingerprint of whole texts; null counts as empty."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)
    return of(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of equal components of two fingerprints, of those filled in either; 1 for two
    empty texts."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        width = DIGITS << COMPONENTS
        a, b = (np.array(side.to_numpy(), f"S{width}").view(f"S{DIGITS}").reshape(len(side), -1)
                for side in (left, right))
        filled = (a != b"0" * DIGITS) | (b != b"0" * DIGITS)
        shared = ((a == b) & filled).sum(axis=1) / np.maximum(1, filled.sum(axis=1))
        return pd.Series(np.where(filled.any(axis=1), shared, 1.0))
    return of(left, right)
