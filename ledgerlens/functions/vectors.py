"""Vector expressions: validity checks, norms and the default text encoder."""

from pyspark.sql import Column, functions as F

DEFAULT_DIMENSIONS = 64
HASH_ENCODER_NAME = "hash-256"
HASH_BUCKETS = 256


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def has_bad_value(vec: Column) -> Column:
    """Some element is NULL, NaN or infinite."""
    return F.exists(vec, lambda x: ~_finite(x))


def is_all_zero(vec: Column) -> Column:
    return F.forall(vec, lambda x: x == F.lit(0.0))


def is_usable(vec: Column, dims: int = DEFAULT_DIMENSIONS) -> Column:
    """Non-NULL, exactly ``dims`` finite elements, not all zero."""
    return F.coalesce(
        vec.isNotNull() & (F.size(vec) == F.lit(dims))
        & ~has_bad_value(vec) & ~is_all_zero(vec),
        F.lit(False))


def l2_norm(vec: Column) -> Column:
    """Euclidean length computed in double."""
    return F.sqrt(F.aggregate(
        vec, F.lit(0.0).cast("double"),
        lambda acc, x: acc + x.cast("double") * x.cast("double")))


def squared_l2(a: Column, b: Column) -> Column:
    """Sum of squared element differences, in double, left to right."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double"))
                   * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"), lambda acc, d: acc + d)


def hash_tokens(text: Column) -> Column:
    """Maximal runs of ``a-z`` and ``0-9`` in the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z0-9]+)"), 1)


def hashed_token_vector(text: Column, buckets: int = HASH_BUCKETS) -> Column:
    """The default offline encoder, as built-in expressions.

    Each token falls in bucket ``int(md5(token)[:8], 16) % buckets``; the
    vector counts tokens per bucket and is scaled to unit length, or stays
    all zero when the text has no token. The same expression embeds
    documents and questions, so both live in one space.

    Written as one ``aggregate`` whose steps only touch lambda variables:
    an outer expression used inside a lambda would be evaluated again for
    every element.
    """
    ids = F.transform(
        hash_tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"),
                         F.lit(buckets)).cast("int"))
    zeros = F.array_repeat(F.lit(0.0).cast("double"), buckets)

    def add(counts, b):
        return F.transform(counts, lambda v, i: F.when(i == b, v + 1.0).otherwise(v))

    def scale(counts):
        return F.aggregate(
            counts, F.lit(0.0).cast("double"), lambda s, x: s + x * x,
            lambda ss: F.transform(
                counts, lambda x: F.when(ss == 0, F.lit(0.0)).otherwise(x / F.sqrt(ss)).cast("float")))

    return F.when(text.isNotNull(), F.aggregate(ids, zeros, add, scale))
