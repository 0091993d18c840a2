"""Integer quantisation of embeddings, so that sums and distances are exact and reproducible across runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import vectors
from curbline.llm.runtime import prepare

_DIGITS = 38


def snap_to_grid(embeddings: DataFrame, scale: int, offset: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component c quantised to ``floor(scale * c) + offset``.

    Shorter vectors are zero-padded first. A vector is dropped if it is null, or if any component is null, non-finite
    or too large to quantise.
    """
    prepare(embeddings.sparkSession)
    dimension = embeddings.agg(F.max(F.array_size("embedding"))).first()[0] or 0

    def quantise(batch: pa.Array) -> pa.Array:
        return vectors.from_matrix(
            np.floor(scale * vectors.to_matrix(batch, dimension)).astype(np.int64)
            + offset
        )

    valid_df = embeddings.filter(vectors.is_finite(limit=2.0**61 / scale))
    return valid_df.select(
        "vec_id", F.arrow_udf(quantise, "array<long>")("embedding").alias("embedding")
    )


def deviation(quantised_df: DataFrame) -> Column:
    """Return each row's squared distance from the mean of all n rows, multiplied by n squared.

    The result is exact, or null if it exceeds 38 digits.
    """
    sums = (
        quantised_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28, 0)")))
    )
    count = max(quantised_df.count(), 1)
    mean_parts = [divmod(int(total), count) for _, total in sorted(sums.collect())]
    means, remainders = np.array(mean_parts, np.int64).reshape(-1, 2).T
    constant_term = sum(remainder**2 for _, remainder in mean_parts)

    def compute_deviation(batch: pa.Array) -> pa.Array:
        centred = batch.flatten().to_numpy().reshape(len(batch), len(means)) - means
        max_abs = int(np.abs(centred).max(initial=0))
        # Scaling by the count happens after summing, so these sums only overflow int64 for very large components.
        if len(means) * max_abs * max(max_abs, count) >= 2**63:
            centred = centred.astype(object)
        squares, cross_terms = (
            term.astype(object)
            for term in ((centred**2).sum(axis=1), centred @ remainders)
        )
        deviations = count**2 * squares - 2 * count * cross_terms + constant_term
        return pa.array(
            [value if value < 10**_DIGITS else None for value in deviations],
            pa.decimal128(_DIGITS, 0),
        )

    return F.arrow_udf(compute_deviation, f"decimal({_DIGITS}, 0)")("embedding")
