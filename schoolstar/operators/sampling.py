"""Reproducible Bernoulli sampling that does not depend on partitioning.

``DataFrame.sample`` draws from a per-partition random stream, so the same
seed can keep different rows when the input arrives in another partition
layout (after a shuffle, or with another number of cores). Here each row's
fate is a hash of the seed and a stable row identity mapped to [0, 1): the
same input and seed always keep the same rows, every row independently with
probability ``fraction``, and no shuffle is needed. Sampling every stratum
with the same fraction this way is stratified sampling with equal rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(2**63)


def unit_hash(seed: int, *identity: Column) -> Column:
    """A pseudo-random value in [0, 1) determined by ``seed`` and ``identity``."""
    h = F.xxhash64(F.lit(seed), *identity)
    return (F.abs(h.cast("double")) / F.lit(_UNIT))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row with probability ``fraction``; ``identity`` must tell rows apart."""
    return df.where(unit_hash(seed, *[F.col(c) for c in identity]) < F.lit(float(fraction)))
