"""Each job against the SQL that states its result, on the smallest tables."""

import datetime
import math

import duckdb
import pandas as pd
import pytest

from pointstream import catalog
from pointstream.operators import oracle_sql as op_sql
from pointstream.plans import oracle_sql as plan_sql
from pointstream.sources import oracle_sql as src_sql

CASES = {
    "pickup_points": (catalog.pickup_points, src_sql.PICKUP_POINTS_SQL),
    "pickup_rejects": (catalog.pickup_rejects, src_sql.PICKUP_REJECTS_SQL),
    "vector_points": (catalog.vector_points, src_sql.VECTOR_POINTS_SQL),
    "vector_rejects": (catalog.vector_rejects, src_sql.VECTOR_REJECTS_SQL),
    "coord_file_rejects_strict": (catalog.coord_file_rejects_strict,
                                  src_sql.COORD_FILE_REJECTS_STRICT_SQL),
    "coord_file_load": (catalog.coord_file_load, src_sql.COORD_FILE_LOAD_SQL),
    "coord_file_load_strict": (catalog.coord_file_load_strict, src_sql.COORD_FILE_LOAD_STRICT_SQL),
    "coord_file_rejects": (catalog.coord_file_rejects, src_sql.COORD_FILE_REJECTS_SQL),
    "item_ingest": (catalog.item_ingest, src_sql.ITEM_INGEST_SQL),
    "item_line_rejects": (catalog.item_line_rejects, src_sql.ITEM_LINE_REJECTS_SQL),
    "stream_length_by_batch": (catalog.stream_length_by_batch, src_sql.STREAM_LENGTH_BY_BATCH_SQL),
    "item_stream_prefix_batches": (catalog.item_stream_prefix_batches,
                                   src_sql.ITEM_STREAM_PREFIX_BATCHES_SQL),
    "classify_cells": (catalog.classify_cells, op_sql.CLASSIFY_CELLS_SQL),
    "approx_outlier_points": (catalog.approx_outlier_points, op_sql.APPROX_OUTLIER_POINTS_SQL),
    "smallest_cells": (catalog.smallest_cells, op_sql.SMALLEST_CELLS_SQL),
    "radius_pairs": (catalog.radius_pairs, op_sql.RADIUS_PAIRS_SQL),
    "ball_sizes": (catalog.ball_sizes, op_sql.BALL_SIZES_SQL),
    "exact_outliers": (catalog.exact_outliers, op_sql.EXACT_OUTLIERS_SQL),
    "top_outliers": (catalog.top_outliers, op_sql.TOP_OUTLIERS_SQL),
    "grid_precision_audit": (catalog.grid_precision_audit, plan_sql.GRID_PRECISION_AUDIT_SQL),
    "outlier_report_by_day": (catalog.outlier_report_by_day, plan_sql.OUTLIER_REPORT_BY_DAY_SQL),
    "outlier_report_per_file": (catalog.outlier_report_per_file,
                                plan_sql.OUTLIER_REPORT_PER_FILE_SQL),
    "wide_radius_pairs": (catalog.wide_radius_pairs, op_sql.WIDE_RADIUS_PAIRS_SQL),
    "wide_exact_outliers": (catalog.wide_exact_outliers, op_sql.WIDE_EXACT_OUTLIERS_SQL),
    "wide_top_outliers": (catalog.wide_top_outliers, op_sql.WIDE_TOP_OUTLIERS_SQL),
    "farthest_first": (catalog.farthest_first, op_sql.FARTHEST_FIRST_SQL),
    "kcenter_radius_curve": (catalog.kcenter_radius_curve, op_sql.KCENTER_RADIUS_CURVE_SQL),
    "kcenter_coreset": (catalog.kcenter_coreset, op_sql.KCENTER_CORESET_SQL),
    "kcenter_cluster_sizes": (catalog.kcenter_cluster_sizes, op_sql.KCENTER_CLUSTER_SIZES_SQL),
    "kcenter_outlier_report": (catalog.kcenter_outlier_report,
                               plan_sql.KCENTER_OUTLIER_REPORT_SQL),
    "kcenter_radius_per_file": (catalog.kcenter_radius_per_file,
                                plan_sql.KCENTER_RADIUS_PER_FILE_SQL),
    "uploads_far_from_pickups": (catalog.uploads_far_from_pickups, op_sql.UPLOADS_FAR_FROM_PICKUPS_SQL),
    "swapped_pickups": (catalog.swapped_pickups, op_sql.SWAPPED_PICKUPS_SQL),
    "outliers_on_arrival": (catalog.outliers_on_arrival, op_sql.OUTLIERS_ON_ARRIVAL_SQL),
    "frequent_item_spells": (catalog.frequent_item_spells, op_sql.FREQUENT_ITEM_SPELLS_SQL),
    "outlier_report_by_base": (catalog.outlier_report_by_base, plan_sql.OUTLIER_REPORT_BY_BASE_SQL),
    "kcenter_outlier_points": (catalog.kcenter_outlier_points, plan_sql.KCENTER_OUTLIER_POINTS_SQL),
    "kcenter_without_outliers": (catalog.kcenter_without_outliers,
                                 plan_sql.KCENTER_WITHOUT_OUTLIERS_SQL),
    "outlier_report": (catalog.outlier_report, plan_sql.OUTLIER_REPORT_SQL),
    "outlier_job": (catalog.outlier_job, plan_sql.OUTLIER_JOB_SQL),
    "kcenter_outlier_job": (catalog.kcenter_outlier_job, plan_sql.KCENTER_OUTLIER_JOB_SQL),
    "estimator_sizes": (catalog.estimator_sizes, op_sql.ESTIMATOR_SIZES_SQL),
    "frequent_items_job": (catalog.frequent_items_job, plan_sql.FREQUENT_ITEMS_REPORT_SQL),
    "frequent_items": (catalog.frequent_items, op_sql.FREQUENT_ITEMS_SQL),
    "reservoir_items": (catalog.reservoir_items, op_sql.RESERVOIR_ITEMS_SQL),
    "sticky_sample": (catalog.sticky_sample, op_sql.STICKY_SAMPLE_SQL),
    "sticky_table": (catalog.sticky_table, op_sql.STICKY_TABLE_SQL),
    "sticky_table_le": (catalog.sticky_table_le, op_sql.STICKY_TABLE_LE_SQL),
    "flag_by_support": (catalog.flag_by_support, op_sql.FLAG_BY_SUPPORT_SQL),
    "estimator_accuracy": (catalog.estimator_accuracy, op_sql.ESTIMATOR_ACCURACY_SQL),
    "frequent_items_report": (catalog.frequent_items_report, plan_sql.FREQUENT_ITEMS_REPORT_SQL),
    "sticky_stream_job": (catalog.sticky_stream_job, plan_sql.STICKY_STREAM_JOB_SQL),
}


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _norm(df):
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for v in rec:
            if hasattr(v, "tolist"):
                v = tuple(_plain(x) for x in v.tolist())
            elif isinstance(v, list):
                v = tuple(_plain(x) for x in v)
            v = _plain(v) if not isinstance(v, tuple) else v
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            if isinstance(v, datetime.datetime):
                v = v.replace(tzinfo=None) if v.tzinfo is None else \
                    v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            elif isinstance(v, datetime.date):
                v = datetime.datetime(v.year, v.month, v.day)
            if isinstance(v, float) and math.isnan(v):
                v = None
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("pickups", "coord_lines", "item_batches", "vectors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _norm(got) == _norm(want)


ODD_CASES = ["pickup_points", "pickup_rejects", "vector_points", "vector_rejects",
             "coord_file_load", "coord_file_rejects", "item_ingest", "item_line_rejects",
             "stream_length_by_batch", "exact_outliers", "classify_cells", "sticky_table",
             "wide_radius_pairs", "wide_exact_outliers", "wide_top_outliers",
             "uploads_far_from_pickups", "outliers_on_arrival", "frequent_item_spells",
             "outlier_report_by_base", "swapped_pickups"]


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("pickups", "coord_lines", "item_batches", "vectors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_dirty_tables(spark, odd_tables, name):
    folder, con = odd_tables
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert _norm(got) == _norm(want)


def test_outlier_report_writes_its_listings(spark, tables, scratch):
    folder, con = tables
    catalog.outlier_report(spark, folder, out_dir=f"{scratch}/out")
    for name, sql in (("top_outliers", op_sql.TOP_OUTLIERS_SQL), ("smallest_cells", op_sql.SMALLEST_CELLS_SQL)):
        assert _norm(spark.read.parquet(f"{scratch}/out/{name}").toPandas()) == _norm(con.execute(sql).df())


def test_outliers_in_text_files(spark, scratch):
    """Points by file and line; a file with a bad line counts nowhere."""
    files = {"a.csv": "\ufeff1,1\n1.005,1\r\n9,9\r1,1,P1\n", "b.csv": "1,1\n9,9\nx\n", "c.csv": "9, 9"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(text)
    found = catalog.text_points_job(spark, [f"{scratch}/{name}" for name in files], max_neighbors=2,
                                    out_dir=f"{scratch}/out")
    assert sorted((r.file_name.rsplit("/", 1)[1], *r[1:]) for r in found.collect()) == [
        ("a.csv", 3, 9.0, 9.0, 2), ("c.csv", 1, 9.0, 9.0, 2)]
    rejected = spark.read.parquet(f"{scratch}/out/rejected_files").collect()
    assert [(r.first_bad_line, r.first_bad_text) for r in rejected] == [(3, "x")]
    assert spark.read.parquet(f"{scratch}/out/totals").first().n_points == 5
