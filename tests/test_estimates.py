"""Estimating jobs stay within their stated error against exact answers computed with pandas."""

import math
import os

import pyarrow.parquet as pq
import pytest

from vigil.plans import catalog, platform


def events(root):
    m = pq.read_table(os.path.join(root, "materializations.parquet")).to_pandas()
    return m.drop_duplicates("event_id")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lag_quantiles_are_real_delays_of_the_right_rank(spark, request, which):
    root = request.getfixturevalue(which)
    m = events(root)
    m = m[m["updated_at"].notna()]
    delays = ((m["received_at"] - m["updated_at"]).dt.total_seconds()).groupby(m["asset_key"])
    got = {r["asset_key"]: r for r in platform.update_lag_quantiles(spark, root).collect()}
    assert set(got) == set(delays.groups)
    for asset, d in delays:
        values = sorted(d.tolist())
        n = len(values)
        row = got[asset]
        assert row["n_events"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            est = row[col]
            if n < 100:
                want = next(v for v in values if sum(x <= v for x in values) >= q * n)
                assert math.isclose(est, want, rel_tol=1e-9, abs_tol=1e-6), (asset, q)
            else:
                ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, abs_tol=1e-6)]
                assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (asset, q)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_profiles_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(r["table_name"], r["column_name"]): r for r in catalog.table_profiles(spark, root).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in catalog.approx_table_profiles(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert abs(a["n_distinct_est"] - e["n_distinct"]) <= 0.05 * e["n_distinct"], k
        for col in ("data_type", "n_rows", "n_nulls", "n_nan", "min_value", "max_value"):
            assert a[col] == e[col], (k, col)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_profiles_match_arrow(spark, request, which):
    import pyarrow as pa
    import pyarrow.compute as pc

    root = request.getfixturevalue(which)
    got = {(r["table_name"], r["column_name"]): r for r in catalog.table_profiles(spark, root).collect()}
    for table in catalog.PROFILED_TABLES:
        t = pq.read_table(os.path.join(root, f"{table}.parquet"))
        for col in t.column_names:
            arr = t.column(col)
            r = got[(table, col)]
            assert r["n_rows"] == t.num_rows
            nulls = arr.null_count
            is_float = pa.types.is_floating(arr.type)
            nan = int(pc.sum(pc.is_nan(arr)).as_py() or 0) if is_float else 0
            assert (r["n_nulls"], r["n_nan"]) == (nulls, nan), (table, col)
            values = [v for v in arr.to_pylist() if v is not None]
            if is_float:
                distinct = len({v for v in values if not math.isnan(v)}) + (1 if nan else 0)
            else:
                distinct = len(set(map(repr, values)))
            assert r["n_distinct"] == distinct, (table, col)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_daily_runs_estimate_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    m = pq.read_table(os.path.join(root, "materializations.parquet")).to_pandas()
    m = m[m["updated_at"].notna() & m["run_id"].notna()]
    day = m["updated_at"].dt.tz_convert("UTC").dt.date
    exact = m.groupby(day)["run_id"].nunique()
    rows = m.groupby(day).size()
    got = {r["day"]: r for r in catalog.daily_distinct_runs_approx(spark, root).collect()}
    assert set(got) == set(exact.index)
    for d, n in exact.items():
        assert abs(got[d]["n_runs_est"] - n) <= 0.05 * n
        assert got[d]["n_rows"] == rows[d]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_busiest_assets_follow_the_stated_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    m = events(root)
    counts = m.groupby("asset_key").size().sort_values(ascending=False)
    n = len(m)
    got = catalog.busiest_assets_approx(spark, root).collect()
    assert len(got) == min(10, len(counts))
    tenth = counts.iloc[min(10, len(counts)) - 1]
    listed = {r["asset_key"] for r in got}
    for r in got:
        assert abs(r["n_events_est"] - counts[r["asset_key"]]) <= 0.001 * n
        assert counts[r["asset_key"]] >= tenth - 0.002 * n
    for asset, c in counts.items():
        if c > 0.002 * n + tenth:
            assert asset in listed
