"""Tables rebuilt in lineage order, on rows made up for the tests."""

import pytest

from oracle import assert_same
from vigil.operators.refresh import Asset, refresh
from vigil.plans.refresh import GATED_REFRESH_SQL, lineage_gated_refresh
from vigil.sources.writers import published, read_published


def assets(spark, worst):
    """a -> b -> d, and c -> d; ``a`` fails where it has numbers below zero."""
    return [
        Asset("a", lambda: spark.createDataFrame([(worst,), (5,)], "n long"), check=lambda t: t.where("n < 0")),
        Asset("b", lambda a: a.selectExpr("n * 2 AS n"), ("a",)),
        Asset("c", lambda: spark.createDataFrame([(worst + 100,)], "n long")),
        Asset("d", lambda b, c: b.unionByName(c), ("b", "c")),
    ]


def numbers(spark, path):
    return sorted(r["n"] for r in read_published(spark, path).collect())


def test_a_failing_parent_holds_back_its_children(spark, scratch_dir):
    first = {tuple(r)[0]: tuple(r)[1:] for r in refresh(spark, assets(spark, -1), scratch_dir).collect()}
    assert first == {"a": ("failed", 1, []), "b": ("held", None, ["a"]), "c": ("published", 0, []), "d": ("held", None, ["b"])}
    assert not published(spark, f"{scratch_dir}/a") and not published(spark, f"{scratch_dir}/d")
    assert {r["status"] for r in refresh(spark, assets(spark, 1), scratch_dir).collect()} == {"published"}
    assert numbers(spark, f"{scratch_dir}/d") == [2, 10, 101]
    refresh(spark, assets(spark, -7), scratch_dir)
    assert numbers(spark, f"{scratch_dir}/a") == [1, 5] and numbers(spark, f"{scratch_dir}/d") == [2, 10, 101]
    assert numbers(spark, f"{scratch_dir}/c") == [93]
    with pytest.raises(ValueError, match="before its parents"):
        refresh(spark, assets(spark, 1)[::-1], scratch_dir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bank_and_ledger_tables(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(lineage_gated_refresh(spark, root), root, GATED_REFRESH_SQL)
