"""Column expressions for FracMinHash document fingerprints.

A sketch holds every shingle hash that falls in the lowest ``1 / scale`` of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Unlike a fixed-size sketch,
it grows with the text, so a short text can be detected inside a very long one, and the combined sketch of
several texts is the union of their sketches. Only sketches built with the same parameters are comparable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.expressions import evaluate_once, index_range
from tillhouse.llm.words import extract_words

_HASH_BITS = 63
_HEX_DIGITS = 16


def with_sketch(
    docs_df: DataFrame,
    text: str = "text",
    name: str = "sketch",
    shingle_words: int = 5,
    scale: int = 8,
) -> DataFrame:
    """Add the ``scaled_sketch`` of column ``text`` as column ``name``, without a shuffle.

    - Text that is null or has no words gets an empty sketch, and so may text not much longer than ``scale`` words.
      Long texts are not truncated.
    - Identical texts get identical sketches regardless of ``doc_id``. Duplicate rows are preserved.
    - Other columns pass through, but an existing ``name`` column is overwritten. Empty input returns no rows.
    """
    return docs_df.withColumn(
        name, scaled_sketch(F.col(text).cast("string"), shingle_words, scale)
    )


def scaled_sketch(text: Column, shingle_words: int = 5, scale: int = 8) -> Column:
    """Return the sorted, distinct hashes of about ``1 / scale`` of the text's lowercased word shingles.

    Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if min(shingle_words, scale) < 1:
        raise SettingsError("The shingle length and the scale must be positive")

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(num_shingles),
            lambda i: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, i + 1, shingle_words)), 1
            ),
        )

    return F.sort_array(
        F.array_distinct(
            downsample_sketch(
                evaluate_once(extract_words(F.lower(text)), hash_shingles), scale
            )
        )
    )


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to the one that the same text would produce at a larger ``scale``."""
    return F.filter(sketch, lambda value: value <= 2**_HASH_BITS // scale - 1)


def merged(sketch: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(sketch, other))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; null if ``part`` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(sketch: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity. Identical sketches score 1, even if they are empty."""
    return evaluate_once(
        F.size(F.array_intersect(sketch, other)),
        lambda overlap: F.when(sketch == other, 1.0).otherwise(
            overlap / (F.size(sketch) + F.size(other) - overlap)
        ),
    )


def to_fingerprint(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a sketch encoded by ``to_fingerprint``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        hex_hashes, lambda hex_hash: F.conv(hex_hash, 16, 10).cast("long")
    )
