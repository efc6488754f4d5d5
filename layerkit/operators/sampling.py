"""Stratified Bernoulli sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float,
                      fractions: Mapping[str, float] | None = None, seed: int = 0,
                      row_key: Sequence[str] = ()) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` overrides ``fraction`` for named strata. Each row draws one
    number inside its task, so no stratum is gathered anywhere. With
    ``row_key``, columns that identify a row, the number depends on them and
    the seed alone; without it, also on how the rows are split into tasks.
    """
    p = F.lit(float(fraction))
    if fractions:
        pairs = []
        for k, v in fractions.items():
            pairs += [F.lit(k), F.lit(float(v))]
        p = F.coalesce(F.element_at(F.create_map(*pairs), F.col(stratum)), p)
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(1 << 53)) / float(1 << 53) if row_key else F.rand(seed)
    return df.where(draw < p)
