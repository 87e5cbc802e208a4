"""Column functions for embeddings stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.arrays import let


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check that the vector has exactly ``size`` elements and none is null, NaN or infinite. Never returns null."""
    # NaN sorts above infinity. With no match, array_contains returns null instead of false if any element is null.
    is_finite = (F.array_max(vector) < float("inf")) & ~F.array_contains(
        vector, F.lit(float("-inf")).cast("float")
    )
    return F.coalesce((F.size(vector) == size) & is_finite, F.lit(False))


def is_nonzero_vector(vector: Column, size: int) -> Column:
    """Check that the vector is valid and not all zeros, so that cosine similarity is defined."""
    return is_valid_vector(vector, size) & (
        (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
    )


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def normalize_vector(vector: Column) -> Column:
    """Scale the vector to unit length. A zero vector stays zero."""
    return let(
        l2_norm(vector),
        lambda norm: F.transform(
            vector, lambda x: F.when(norm > 0, x / norm).otherwise(0.0)
        ),
    )
