"""DuckDB SQL stating what the report jobs return, used to test them."""

from __future__ import annotations

from pointstream.operators.oracle_sql import (
    EPS,
    K_CENTERS,
    M,
    PHI,
    RADIUS,
    S,
    SAMPLE_CTE,
    _NEAREST,
    balls_cte,
    grid_ctes,
    grouped_traversal_ctes,
    sticky_table_ctes,
)
from pointstream.sources.oracle_sql import (
    ITEMS_CTE,
    PICKUP_POINTS_CTE,
    coord_lines_cte,
    dbl,
)

_TOTALS = f"""
SELECT (SELECT count(*) FROM points)::BIGINT AS n_points,
       (SELECT count(*) FROM balls WHERE ball_size <= {M})::BIGINT AS n_outliers,
       coalesce((SELECT sum(size) FROM classified WHERE status = 'sure'), 0)::BIGINT AS n_sure,
       coalesce((SELECT sum(size) FROM classified WHERE status = 'uncertain'), 0)::BIGINT
         AS n_uncertain"""

OUTLIER_REPORT_SQL = f"WITH {PICKUP_POINTS_CTE}, {balls_cte(RADIUS)}, {grid_ctes(S, M)}{_TOTALS}"

GRID_PRECISION_AUDIT_SQL = f"""WITH {PICKUP_POINTS_CTE}, {balls_cte(RADIUS)}, {grid_ctes(S, M)},
st AS (SELECT l.id, c.status FROM located l JOIN classified c USING (i, j))
SELECT s.status, count(st.id)::BIGINT AS n_points,
       count(CASE WHEN b.ball_size <= {M} THEN 1 END)::BIGINT AS n_outliers
FROM (VALUES ('sure'), ('uncertain'), ('inlier')) s(status)
LEFT JOIN st ON st.status = s.status LEFT JOIN balls b ON b.id = st.id
GROUP BY s.status"""


def _grouped_totals(points_cte: str, group: str) -> str:
    return f"""WITH {points_cte}, {balls_cte(RADIUS, 'gpoints', group)},
{grid_ctes(S, M, 'gpoints', group)}
SELECT p.{group}, p.n_points,
       coalesce(o.n_outliers, 0)::BIGINT AS n_outliers,
       coalesce(c.n_sure, 0)::BIGINT AS n_sure, coalesce(c.n_uncertain, 0)::BIGINT AS n_uncertain
FROM (SELECT {group}, count(*)::BIGINT AS n_points FROM gpoints GROUP BY {group}) p
LEFT JOIN (SELECT g.{group}, count(*) AS n_outliers FROM balls b JOIN gpoints g USING (id)
           WHERE b.ball_size <= {M} GROUP BY g.{group}) o USING ({group})
LEFT JOIN (SELECT {group},
                  sum(CASE WHEN status = 'sure' THEN size ELSE 0 END) AS n_sure,
                  sum(CASE WHEN status = 'uncertain' THEN size ELSE 0 END) AS n_uncertain
           FROM classified GROUP BY {group}) c USING ({group})"""


OUTLIER_REPORT_BY_DAY_SQL = _grouped_totals(
    f"""{PICKUP_POINTS_CTE},
gpoints AS (SELECT id, x, y, CAST(timezone('UTC', picked_at) AS DATE) AS day FROM points)""",
    "day")

_BY_BASE = _grouped_totals(
    f"""{PICKUP_POINTS_CTE},
gpoints AS (SELECT id, x, y, coalesce('b' || base_code, '') AS base FROM points)""", "base")
OUTLIER_REPORT_BY_BASE_SQL = f"""
SELECT CASE WHEN base <> '' THEN substr(base, 2) END AS base_code, n_points, n_outliers, n_sure, n_uncertain
FROM ({_BY_BASE})"""

OUTLIER_REPORT_PER_FILE_SQL = _grouped_totals(
    f"""{coord_lines_cte(False)},
gpoints AS (SELECT id, x, y, file_name FROM points)""", "file_name")

OUTLIER_JOB_SQL = f"""WITH {coord_lines_cte(False)}, {balls_cte(RADIUS)}, {grid_ctes(S, M)}
SELECT n_points, CASE WHEN n_points < 200000 THEN n_outliers END AS n_outliers,
       n_sure, n_uncertain
FROM ({_TOTALS})"""

KCENTER_RADIUS_PER_FILE_SQL = f"""WITH {coord_lines_cte(False)},
{grouped_traversal_ctes(K_CENTERS + 1, 'points', 'file_name', 'line_no', 'f', 'fcenters')}
SELECT p.file_name, p.n_points,
       CAST(count(c.rank) FILTER (WHERE c.rank <= {K_CENTERS}) AS INTEGER) AS n_centers,
       coalesce(max(c.gap) FILTER (WHERE c.rank = {K_CENTERS + 1}), 0.0) AS radius
FROM (SELECT file_name, count(*)::BIGINT AS n_points FROM points GROUP BY file_name) p
JOIN fcenters c USING (file_name)
GROUP BY p.file_name, p.n_points"""


def _kcenter_outliers(points_cte: str) -> str:
    side = (f"(CASE WHEN (SELECT radius FROM rad) > 0 THEN (SELECT radius FROM rad) "
            f"ELSE CAST(1.0 AS DOUBLE) END / pow(CAST(2.0 AS DOUBLE), CAST(1.5 AS DOUBLE)))")
    nearest = _NEAREST.split(f"{PICKUP_POINTS_CTE}, ", 1)[1]
    return f"""WITH {points_cte}, {nearest},
rad AS (SELECT max(dist) AS radius FROM nearest),
{grid_ctes(side, M)}
SELECT (SELECT count(*) FROM points)::BIGINT AS n_points, (SELECT radius FROM rad) AS radius,
       CASE WHEN (SELECT radius FROM rad) IS NULL THEN 0
            WHEN (SELECT radius FROM rad) = 0 THEN NULL
            ELSE coalesce((SELECT sum(size) FROM classified WHERE status = 'sure'), 0)
       END::BIGINT AS n_sure,
       CASE WHEN (SELECT radius FROM rad) IS NULL THEN 0
            WHEN (SELECT radius FROM rad) = 0 THEN NULL
            ELSE coalesce((SELECT sum(size) FROM classified WHERE status = 'uncertain'), 0)
       END::BIGINT AS n_uncertain"""


KCENTER_OUTLIER_REPORT_SQL = _kcenter_outliers(PICKUP_POINTS_CTE)
KCENTER_OUTLIER_JOB_SQL = _kcenter_outliers(coord_lines_cte(True))

# The centers' steps after the point set, which they read as ``points``.
_CENTER_STEPS = _NEAREST.split(f"{PICKUP_POINTS_CTE}, ", 1)[1]
_SIDE = "((SELECT max(dist) FROM nearest) / pow(CAST(2.0 AS DOUBLE), CAST(1.5 AS DOUBLE)))"
KCENTER_OUTLIER_POINTS_SQL = f"""WITH {PICKUP_POINTS_CTE}, {_CENTER_STEPS}, {grid_ctes(_SIDE, M)}
SELECT l.id, l.x, l.y, l.i, l.j, c.status
FROM located l JOIN classified c USING (i, j) WHERE c.status <> 'inlier'"""

KCENTER_WITHOUT_OUTLIERS_SQL = f"""WITH {PICKUP_POINTS_CTE.replace('points AS', 'everyone AS')},
{balls_cte(RADIUS, 'everyone')},
points AS (SELECT * FROM everyone JOIN balls USING (id) WHERE ball_size > {M}), {_CENTER_STEPS}
SELECT CAST(c.rank AS INTEGER) AS rank, c.id, c.x, c.y, count(*)::BIGINT AS n_points, max(n.dist) AS max_dist
FROM nearest n JOIN centers c ON c.rank = n.center_rank GROUP BY ALL"""

_PREFIX = 5_000_000
_PREFIX_CTE = f"""pitems AS (SELECT * FROM items WHERE seq <= {_PREFIX}),
pcounts AS (SELECT item, count(*)::BIGINT AS cnt FROM pitems GROUP BY item),
ptruth AS (SELECT item FROM pcounts
           WHERE cnt > {dbl(PHI)} * CAST((SELECT count(*) FROM pcounts) AS DOUBLE))"""

FREQUENT_ITEMS_REPORT_SQL = f"""WITH RECURSIVE {ITEMS_CTE}, {_PREFIX_CTE},
{SAMPLE_CTE.replace('FROM items', 'FROM pitems')},
{sticky_table_ctes('lt', items='pitems')}
SELECT 'exact' AS method, item, '+' AS sign FROM ptruth
UNION ALL
SELECT DISTINCT 'reservoir', s.item, CASE WHEN t.item IS NOT NULL THEN '+' ELSE '-' END
FROM sample s LEFT JOIN ptruth t USING (item)
UNION ALL
SELECT 'sticky', s.item, CASE WHEN t.item IS NOT NULL THEN '+' ELSE '-' END
FROM sticky s LEFT JOIN ptruth t USING (item)
WHERE s.cnt > {dbl(EPS)} * CAST((SELECT count(*) FROM pitems) AS DOUBLE)"""

STICKY_STREAM_JOB_SQL = f"""WITH RECURSIVE {ITEMS_CTE}, {_PREFIX_CTE},
{sticky_table_ctes('le', items='pitems')}
SELECT item, cnt,
       CASE WHEN cnt >= {dbl(PHI - EPS)} * CAST((SELECT count(*) FROM pitems) AS DOUBLE)
            THEN '+' ELSE '-' END AS sign
FROM sticky
WHERE cnt > {dbl(EPS)} * CAST((SELECT count(*) FROM pitems) AS DOUBLE)"""
