"""Latest-version selection, version histories and late-row detection.

Choosing the latest row per key is one aggregation, ``max`` over a struct of
the ordering columns and the row, not a window: the partial step keeps only
each task's best row per key, so a key repeated across a third of the input
is reduced inside every task before it is shuffled. (Because the struct holds
text, Spark runs it as a sort-based aggregate; a window would also sort, but
would shuffle every row.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.functions.text import parse_timestamp


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the ``columns`` of the row whose ``order`` is greatest.

    ``order`` is compared field by field (null lowest); rows tied on all of it
    are told apart by their ``columns`` in the same way, so the pick never
    depends on input order and reruns give identical results.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    names = df.select(*cols).columns
    ords = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ords)],
                      *[c.alias(f"_p{j}") for j, c in enumerate(cols)])
    return (df.groupBy(*keys)
              .agg(F.max(ranked).alias("_latest"))
              .select(*keys, *[F.col(f"_latest._p{j}").alias(n) for j, n in enumerate(names)]))


def version_rank(updated_at: str = "updated_at", fetched_at: str = "fetched_at",
                 load_id: str = "load_id", page: str = "page") -> list[Column]:
    """Newest-version order of a record: source change time (unparseable is
    oldest), then fetch time, then load, then page."""
    ts = parse_timestamp(updated_at)
    return [ts.isNotNull().alias("_has_ts"), ts.alias("_ts"), F.col(fetched_at), F.col(load_id), F.col(page)]


def version_history(rows: DataFrame, key: str, version: str, content: Sequence[str],
                    tie_break: Sequence[str]) -> DataFrame:
    """One row per ``key`` and moment in ``version``, with ``content`` from its greatest
    ``tie_break`` row, plus ``valid_from``, ``valid_to`` and ``is_current``.

    ``valid_from`` is the version text as a timestamp and ``valid_to`` the next
    version's ``valid_from`` of the same key. Texts of one moment are one version,
    and a key's unparseable texts together are its oldest. The window runs over
    versions only, so repeats and re-fetches of one version add no work to it.
    """
    from pyspark.sql import Window

    versions = latest_by(rows.withColumn("valid_from", parse_timestamp(version)), [key, "valid_from"], list(tie_break),
                         [c for c in content if c != key] + [version, *tie_break])
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    return (versions
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))
