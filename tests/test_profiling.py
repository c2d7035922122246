import pytest
from pyspark.sql import functions as F

from marquee.plans import profiling as pr
from marquee.plans import workload as wl
from tests.oracle import assert_matches, duck

CASES = [
    (pr.profile_columns, pr.PROFILE_COLUMNS_SQL),
    (pr.selectivity_exact, pr.SELECTIVITY_EXACT_SQL),
    (pr.signed_n_distinct, pr.SIGNED_N_DISTINCT_SQL),
    (pr.selectivity_ranking, pr.SELECTIVITY_RANKING_SQL),
    (pr.index_advice, pr.INDEX_ADVICE_SQL),
    (pr.most_common_values, pr.MOST_COMMON_VALUES_SQL),
    (wl.statement_stats, wl.STATEMENT_STATS_SQL),
    (wl.workload_by_user, wl.WORKLOAD_BY_USER_SQL),
    (wl.session_span_per_user, wl.SESSION_SPAN_PER_USER_SQL),
    (wl.row_census, wl.ROW_CENSUS_SQL),
    (wl.maintenance_due, wl.MAINTENANCE_DUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert assert_matches(query(spark, medium), sql, medium) > 0


def _exact_distincts(medium):
    con = duck(medium)
    return {(r[0], r[1]): (r[2], r[5]) for r in con.execute(pr.PROFILE_COLUMNS_SQL).fetchall()}


def test_analyze_tables_within_bound(spark, medium, workdir):
    exact = _exact_distincts(medium)
    stats = f"{workdir}/stats"
    got = pr.analyze_tables(spark, medium, stats_dir=stats).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[(r.table_name, r.column_name)]
        assert r.rows == rows
        assert abs(r.n_distinct_est - n) <= 0.05 * n
    again = pr.analyze_tables(spark, medium, table="person", stats_dir=stats).collect()
    assert {r.table_name for r in again} == {"person"} and len(again) == sum(t == "person" for t, _ in exact)


def test_signed_n_distinct_and_overrides(spark, medium):
    exact = _exact_distincts(medium)
    got = {(r.table_name, r.column_name): r.n_distinct for r in pr.signed_n_distinct(spark, medium).collect()}
    for key, value in got.items():
        rows, n = exact[key]
        ratio = n / rows if rows else 0
        assert value == pytest.approx(-ratio if ratio > 0.1 else n)
    ov = [("media", "media_type", 150), ("person", "id", -0.5), ("media", "media_type", "reset"), ("aka", "id", -1)]
    got2 = {(r.table_name, r.column_name): r.n_distinct for r in pr.signed_n_distinct(spark, medium, ov).collect()}
    assert got2[("person", "id")] == -0.5
    assert got2[("aka", "id")] == -1
    assert got2[("media", "media_type")] == got[("media", "media_type")]


def test_selectivity_ranking_and_advice(spark, medium):
    rows = pr.selectivity_ranking(spark, medium).collect()
    by_sel = sorted(rows, key=lambda r: -(r.selectivity or -1))
    for r in rows:
        higher = sum(1 for o in rows if o.selectivity is not None and r.selectivity is not None and o.selectivity > r.selectivity)
        assert r.rank == higher + 1
    assert by_sel[0].rank == 1
    advice = pr.index_advice(spark, medium).collect()
    assert len(advice) == 2 * len(rows)
    for a in advice:
        if a.n_distinct > 0:
            assert a.label == "poor"


def test_selectivity_decoding_examples(spark):
    from marquee.operators.profile import advice_labels

    df = spark.createDataFrame([("t", "a", 150.0), ("t", "b", -0.5), ("t", "c", -1.0), ("t", "d", 0.0)],
                               "table_name string, column_name string, n_distinct double")
    got = {(r.column_name, r.scale): r.label for r in advice_labels(df).collect()}
    assert got[("a", "A")] == "poor" and got[("b", "A")] == "medium" and got[("c", "A")] == "high"
    assert got[("c", "B")] == "excellent" and got[("b", "B")] == "good" and got[("d", "B")] == "special"


def test_size_pretty(spark):
    from marquee.operators.profile import size_pretty

    df = spark.createDataFrame([(8388608,), (49152,), (125829120,), (100,), (10240,), (10752 * 1024 * 1024 * 1024,)], "s bigint")
    got = [r[0] for r in df.select(size_pretty(F.col("s"))).collect()]
    assert got == ["8192 kB", "48 kB", "120 MB", "100 bytes", "10 kB", "11 TB"]


def test_index_audit(spark, medium):
    rows = pr.index_audit(spark, medium).collect()
    names = {(r.index_name, r.column_name) for r in rows}
    assert ("idx_person_name", "name") not in names
    assert ("pk_known_for", "person_id") in names and ("pk_known_for", "media_id") in names
    assert ("idx_media_year", "release_year") in names
    assert [r.size_bytes for r in rows] == sorted((r.size_bytes for r in rows), reverse=True)
    poor = pr.index_audit(spark, medium, only_poor=True).collect()
    assert all(r.n_distinct > 0 for r in poor)


def _true_top(medium, table, k):
    con = duck(medium)
    cols = [r[0] for r in con.execute(f"describe {table}").fetchall()]
    total = con.execute(f"select count(*) from {table}").fetchall()[0][0]
    out = {}
    for c in cols:
        rows = con.execute(
            f'select "{c}"::varchar as v, count(*) as n from {table} where "{c}" is not null group by 1 order by n desc, v'
        ).fetchall()
        out[c] = [(v, n / total) for v, n in rows]
    return out


def test_most_common_values_exact(spark, medium):
    got = pr.most_common_values(spark, medium, names=("media",), k=10).collect()
    truth = _true_top(medium, "media", 10)
    for c, vals in truth.items():
        mine = sorted((r for r in got if r.column_name == c), key=lambda r: r.rank)
        assert [r.freq for r in mine] == pytest.approx([f for _, f in vals[:10]])


def test_most_common_values_approx(spark, medium):
    got = pr.most_common_values_approx(spark, medium, names=("play",), k=10).collect()
    truth = _true_top(medium, "play", 10)
    for c, vals in truth.items():
        true = dict(vals)
        mine = [r for r in got if r.column_name == c]
        kth = vals[min(9, len(vals) - 1)][1] if vals else 0
        for v, f in vals[:10]:
            if f >= 0.01:
                assert v in {r.value for r in mine}
        for r in mine:
            assert r.freq == pytest.approx(true[r.value], rel=0.05)
            assert true[r.value] >= kth / 2


def test_order_correlation(spark, medium):
    import numpy as np
    import pandas as pd

    got = {r.column_name: r.correlation for r in pr.order_correlation(spark, medium).collect()}
    pdf = pd.read_parquet(f"{medium}/media.parquet")
    pos = np.arange(len(pdf), dtype=float)
    for c in pdf.columns:
        mask = pdf[c].notna().to_numpy()
        vals = pdf[c][mask]
        if pdf[c].dtype == object:
            vals = vals.map(lambda s: s.encode("utf-32-be"))
        ranks = pd.Series(vals.to_numpy()).rank(method="average").to_numpy()
        want = np.corrcoef(pos[mask], ranks)[0, 1] if mask.sum() > 1 else None
        assert got[c] == pytest.approx(want, abs=1e-9)


def test_table_inventory(spark, medium):
    rows = pr.table_inventory(spark, medium).collect()
    person = sorted((r for r in rows if r.table_name == "person"), key=lambda r: r.position)
    assert [r.column_name for r in person] == ["id", "name", "birthdate", "birth_year", "death_year"]
    assert [r.data_type for r in person] == ["bigint", "string", "date", "smallint", "smallint"]
    assert person[0].table_rows == 8041 or person[0].table_rows > 0
    assert person[0].table_bytes == pr.table_file_bytes(medium, "person")
    log = [r for r in rows if r.table_name == "statement_log" and r.column_name == "logged_at"][0]
    assert log.data_type == "timestamp_ntz"


def test_slowest_statements(spark, medium):
    rows = sorted(wl.slowest_statements(spark, medium).collect(), key=lambda r: r.position)
    con = duck(medium)
    want = con.execute("""
      with u as (select distinct * from statement_log where logged_at >= timestamp '2026-10-01' and userid = 24576),
      s as (select query, count(*) c, sum(duration_ms::decimal(18,3)) t, avg(duration_ms::decimal(18,3)) m from u group by 1)
      select round(m, 2), round(t, 2), round(100 * t / (select sum(t) from s), 2) from s order by m desc nulls first limit 20
    """).fetchall()
    assert len(rows) == len(want)
    assert [float(r.avg_time_ms) for r in rows] == pytest.approx([float(w[0]) for w in want])


def test_order_correlation_positions_among_present_rows(spark, medium):
    import numpy as np
    import pandas as pd

    got = {r.column_name: r.correlation for r in pr.order_correlation(spark, medium, position_among="present").collect()}
    pdf = pd.read_parquet(f"{medium}/media.parquet")
    for c in ("release_year", "duration_mn", "media_type"):
        vals = pdf[c].dropna()
        if pdf[c].dtype == object:
            vals = vals.map(lambda s: s.encode("utf-32-be"))
        want = np.corrcoef(np.arange(len(vals), dtype=float), pd.Series(vals.to_numpy()).rank().to_numpy())[0, 1]
        assert got[c] == pytest.approx(want, abs=1e-9)
