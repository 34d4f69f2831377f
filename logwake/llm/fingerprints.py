"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of compression dictionaries.

Each text is parsed into its set of LZ78 phrases, and the smallest phrase hashes form its fingerprint
(Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance", 2017). Phrases are
sequences of code points, so the method is language-independent and needs no tokenisation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from logwake.llm.batches import ship_library
from logwake.llm.expressions import sanitise_text
from logwake.options import require_at_least

# With this many hashes, the similarity estimate has a standard error of at most 0.044.
SIGNATURE_SIZE = 128


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly taking the shortest unseen prefix of the remaining text."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str | Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 31-bit phrase hashes of the full text, in ascending order.

    The fingerprint depends only on the text, so identical texts and duplicate rows get identical fingerprints. It
    is shorter for a text with fewer than ``size`` phrases, and empty for a null or empty text.
    """
    require_at_least(1, size=size)
    ship_library(SparkSession.active())

    @F.arrow_udf("array<int>")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signature(value.as_py(), size) for value in texts],
            pa.list_(pa.int32()),
        )

    return signatures(sanitise_text(text))


def estimate_jaccard(
    left: str | Column, right: str | Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints of the given ``size``.

    The smallest hashes of the union are a uniform sample of it, and the estimate is the fraction of that sample
    found in both texts. Returns 1 if both fingerprints are empty, and null if either is null.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    mismatch_count = F.array_size(
        F.array_except(sample, F.array_intersect(left, right))
    )
    return 1 - mismatch_count / F.greatest(F.array_size(sample), F.lit(1))


def as_hex(signature: str | Column) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def _compute_signature(text: str, size: int) -> np.ndarray:
    hashes = (
        np.fromiter(
            map(xxh32_intdigest, map(str.encode, lz78_phrases(text))), np.uint32
        )
        >> 1
    )
    hashes.sort()
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].astype(np.int32)
