"""Rebuilding dependent tables in lineage order, so that bad data stops where it arises.

Each table is built from the published tables of its parents, written, checked,
and published only if its check finds nothing. A table that fails holds back
everything below it; all held and failed tables keep their last good version.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.writers import publish_checked, read_published

REFRESHED = "asset string, status string, n_failed long, held_by array<string>"


@dataclass(frozen=True)
class Asset:
    """``build`` makes the table from those of ``parents``, in their order; ``check`` returns the rows that are wrong."""

    name: str
    build: Callable[..., DataFrame]
    parents: tuple[str, ...] = ()
    check: Callable[[DataFrame], DataFrame] | None = None


def refresh(spark: SparkSession, assets: Sequence[Asset], path: str) -> DataFrame:
    """Rebuild ``assets``, parents before children, as tables below ``path``, read with ``read_published``.

    Returns a row per asset: ``status`` is ``published``, ``failed`` (with
    ``n_failed`` wrong rows) or ``held``, with the parents that hold it back in
    ``held_by``. A held asset is neither built nor checked.
    """
    status: dict[str, tuple[str, str, int | None, list[str]]] = {}
    for asset in assets:
        if unknown := set(asset.parents) - status.keys():
            raise ValueError(f"{asset.name} comes before its parents {sorted(unknown)}")
        held_by = sorted(p for p in asset.parents if status[p][1] != "published")
        if held_by:
            status[asset.name] = (asset.name, "held", None, held_by)
            continue
        wrong = 0

        def accept(written: DataFrame, check=asset.check) -> bool:
            nonlocal wrong
            wrong = check(written).count() if check else 0
            return wrong == 0

        table = asset.build(*(read_published(spark, posixpath.join(path, p)) for p in asset.parents))
        done = publish_checked(table, posixpath.join(path, asset.name), accept)
        status[asset.name] = (asset.name, "published" if done else "failed", wrong, [])
    return spark.createDataFrame(list(status.values()), REFRESHED)
