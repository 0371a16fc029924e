"""DuckDB SQL stating what the operator jobs return, used to test them.

It uses other methods than the Spark code where it can: a band join for the
cell neighbourhoods, a range join over all point pairs for ball sizes,
unrolled steps for farthest-first traversal, and a recursive walk over each
item's buckets for the pruned sticky table.
"""

from __future__ import annotations

import math

from pointstream.sources.oracle_sql import ITEMS_CTE, PICKUP_POINTS_CTE, coord_lines_cte, dbl

RADIUS = 0.02
PAIR_RADIUS = 0.001
M = 10
K_LIST = 5
K_CENTERS = 8
L_GROUPS = 4
PHI, EPS, DELTA, SEED = 0.07, 0.02, 0.1, 42


def side(radius: float) -> float:
    return radius / math.pow(2.0, 1.5)


def _index(col: str, s: str) -> str:
    return (f"CAST(round(({col} - ({col} % {s})) / {s}) - "
            f"CASE WHEN ({col} % {s}) < 0 THEN 1 ELSE 0 END AS BIGINT)")


def grid_ctes(s: str, m: int, src: str = "points", group: str | None = None) -> str:
    """located, cells, nb, classified CTEs over ``src`` (id, x, y[, group])."""
    g = f"{group}, " if group else ""
    gsel = f"a.{group}, " if group else ""
    gjoin = f"a.{group} = b.{group} AND " if group else ""
    return f"""
located AS (
  SELECT {g}id, x, y, {_index('x', s)} AS i, {_index('y', s)} AS j FROM {src}),
cells AS (SELECT {g}i, j, count(*)::BIGINT AS size FROM located GROUP BY ALL),
nb AS (
  SELECT {gsel}a.i, a.j, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END)::BIGINT
           AS n3,
         sum(b.size)::BIGINT AS n7
  FROM cells a JOIN cells b
    ON {gjoin}b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY ALL),
classified AS (
  SELECT *, CASE WHEN n7 <= {m} THEN 'sure' WHEN n3 <= {m} THEN 'uncertain'
                 ELSE 'inlier' END AS status
  FROM nb)"""


def balls_cte(radius: float, src: str = "points", group: str | None = None) -> str:
    """balls(id, ball_size) over all pairs within ``radius`` by a range join."""
    d = dbl(radius)
    d2 = dbl(2 * radius)
    gjoin = f"a.{group} = b.{group} AND " if group else ""
    return f"""
balls AS (
  SELECT a.id, count(*)::BIGINT AS ball_size
  FROM {src} a JOIN {src} b
    ON {gjoin}b.x BETWEEN a.x - {d2} AND a.x + {d2} AND b.y BETWEEN a.y - {d2} AND a.y + {d2}
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {d}
  GROUP BY a.id)"""


S = dbl(side(RADIUS))
_GRID = grid_ctes(S, M)

ASSIGN_CELLS_SQL = f"WITH {PICKUP_POINTS_CTE}, {_GRID}\nSELECT id, i, j FROM located"
CELL_COUNTS_SQL = f"WITH {PICKUP_POINTS_CTE}, {_GRID}\nSELECT i, j, size FROM cells"
CELL_NEIGHBORHOODS_SQL = f"WITH {PICKUP_POINTS_CTE}, {_GRID}\nSELECT i, j, size, n3, n7 FROM nb"
CLASSIFY_CELLS_SQL = (f"WITH {PICKUP_POINTS_CTE}, {_GRID}\n"
                      "SELECT i, j, size, n3, n7, status FROM classified")
APPROX_OUTLIERS_SQL = f"""WITH {PICKUP_POINTS_CTE}, {_GRID}
SELECT coalesce(sum(CASE WHEN status = 'sure' THEN size END), 0)::BIGINT AS n_sure,
       coalesce(sum(CASE WHEN status = 'uncertain' THEN size END), 0)::BIGINT AS n_uncertain
FROM classified"""
APPROX_OUTLIER_POINTS_SQL = f"""WITH {PICKUP_POINTS_CTE}, {_GRID}
SELECT l.id, l.x, l.y, l.i, l.j, c.status
FROM located l JOIN classified c USING (i, j) WHERE c.status <> 'inlier'"""
SMALLEST_CELLS_SQL = f"""WITH {PICKUP_POINTS_CTE}, {_GRID}
SELECT CAST(row_number() OVER (ORDER BY size, i, j) AS INTEGER) AS rank, i, j, size, n3, n7
FROM nb ORDER BY size, i, j LIMIT {K_LIST}"""

RADIUS_PAIRS_SQL = f"""WITH {PICKUP_POINTS_CTE}
SELECT a.id AS id_a, b.id AS id_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM points a JOIN points b
  ON a.id < b.id
 AND b.x BETWEEN a.x - {dbl(2 * PAIR_RADIUS)} AND a.x + {dbl(2 * PAIR_RADIUS)}
 AND b.y BETWEEN a.y - {dbl(2 * PAIR_RADIUS)} AND a.y + {dbl(2 * PAIR_RADIUS)}
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= {dbl(PAIR_RADIUS)}"""

BALL_SIZES_SQL = f"WITH {PICKUP_POINTS_CTE}, {balls_cte(PAIR_RADIUS)}\nSELECT id, ball_size FROM balls"

_OUT = f"WITH {PICKUP_POINTS_CTE}, {balls_cte(RADIUS)}"
EXACT_OUTLIERS_SQL = f"""{_OUT}
SELECT p.id, p.x, p.y, b.ball_size FROM points p JOIN balls b USING (id)
WHERE b.ball_size <= {M}"""
EXACT_OUTLIER_COUNT_SQL = f"""{_OUT}
SELECT count(*)::BIGINT AS n_outliers FROM balls WHERE ball_size <= {M}"""
TOP_OUTLIERS_SQL = f"""{_OUT}
SELECT CAST(row_number() OVER (ORDER BY b.ball_size, p.id) AS INTEGER) AS rank,
       p.id, p.x, p.y, b.ball_size
FROM points p JOIN balls b USING (id) WHERE b.ball_size <= {M}
ORDER BY b.ball_size, p.id LIMIT {K_LIST}"""


def _wide_dist(a: str, b: str, dims: int = 8) -> str:
    terms = " + ".join(f"({a}.coords[{k}] - {b}.coords[{k}]) * ({a}.coords[{k}] - {b}.coords[{k}])"
                       for k in range(1, dims + 1))
    return f"sqrt({terms})"


WIDE_POINTS_CTE = """
wpoints AS (
  SELECT vec_id AS id, coords, coords[1] AS c1 FROM vectors
  WHERE coords IS NOT NULL AND len(coords) = 8
    AND list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v))))"""


def _wide_balls(radius: float) -> str:
    return f"""
wballs AS (
  SELECT a.id, count(*)::BIGINT AS ball_size
  FROM wpoints a JOIN wpoints b
    ON b.c1 BETWEEN a.c1 - {dbl(2 * radius)} AND a.c1 + {dbl(2 * radius)}
  WHERE {_wide_dist('a', 'b')} <= {dbl(radius)}
  GROUP BY a.id)"""


WIDE_RADIUS_PAIRS_SQL = f"""WITH {WIDE_POINTS_CTE}
SELECT a.id AS id_a, b.id AS id_b, {_wide_dist('a', 'b')} AS dist
FROM wpoints a JOIN wpoints b
  ON a.id < b.id AND b.c1 BETWEEN a.c1 - {dbl(2.0)} AND a.c1 + {dbl(2.0)}
WHERE {_wide_dist('a', 'b')} <= {dbl(1.0)}"""
WIDE_EXACT_OUTLIERS_SQL = f"""WITH {WIDE_POINTS_CTE}, {_wide_balls(2.0)}
SELECT id, ball_size FROM wballs WHERE ball_size <= 5"""
WIDE_TOP_OUTLIERS_SQL = f"""WITH {WIDE_POINTS_CTE}, {_wide_balls(2.0)}
SELECT CAST(row_number() OVER (ORDER BY ball_size, id) AS INTEGER) AS rank, id, ball_size
FROM wballs WHERE ball_size <= 5 ORDER BY ball_size, id LIMIT {K_LIST}"""

PARTITION_POINTS_SQL = f"""WITH {PICKUP_POINTS_CTE}
SELECT id, CAST(((id % {L_GROUPS}) + {L_GROUPS}) % {L_GROUPS} AS INTEGER) AS grp FROM points"""


def _dist(a: str, b: str) -> str:
    return f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"


def traversal_ctes(k: int, src: str = "points", prefix: str = "c") -> str:
    """c1..ck: farthest-first centers (rank, id, x, y, gap) over ``src``, unrolled."""
    parts = [f"""{prefix}1 AS MATERIALIZED (SELECT 1 AS rank, id, x, y, CAST(NULL AS DOUBLE) AS gap
  FROM {src} ORDER BY id LIMIT 1)"""]
    for r in range(2, k + 1):
        joins = ", ".join(f"{prefix}{q}" for q in range(1, r))
        dists = ", ".join(_dist("p", f"{prefix}{q}") for q in range(1, r))
        d = dists if r == 2 else f"least({dists})"
        parts.append(f"""{prefix}{r} AS MATERIALIZED (
  SELECT {r} AS rank, id, x, y, d AS gap FROM (
    SELECT p.id, p.x, p.y, {d} AS d FROM {src} p, {joins})
  WHERE d > 0 ORDER BY d DESC, id LIMIT 1)""")
    union = " UNION ALL ".join(f"SELECT * FROM {prefix}{r}" for r in range(1, k + 1))
    parts.append(f"{prefix}all AS ({union})")
    return ",\n".join(parts)


FARTHEST_FIRST_SQL = f"""WITH {PICKUP_POINTS_CTE}, {traversal_ctes(K_CENTERS)}
SELECT CAST(rank AS INTEGER) AS rank, id, x, y, gap FROM call"""

KCENTER_RADIUS_CURVE_SQL = f"""WITH {PICKUP_POINTS_CTE}, {traversal_ctes(K_CENTERS + 1)},
ks AS (SELECT range AS k FROM range(1, {K_CENTERS + 1}))
SELECT CAST(ks.k AS INTEGER) AS k, coalesce(c.gap, 0.0) AS radius
FROM ks LEFT JOIN call c ON c.rank = ks.k + 1"""


def grouped_traversal_ctes(k: int, src: str, group: str, order: str, prefix: str,
                           name: str) -> str:
    """<prefix>1..<prefix>k: farthest-first inside each group of ``src``
    (group, rank, order, id, x, y, gap), unrolled; ``name`` unions them."""
    parts = [f"""{prefix}1 AS MATERIALIZED (
  SELECT {group}, 1 AS rank, min({order}) AS {order}, arg_min(id, {order}) AS id,
         arg_min(x, {order}) AS x, arg_min(y, {order}) AS y, CAST(NULL AS DOUBLE) AS gap
  FROM {src} GROUP BY {group})"""]
    for r in range(2, k + 1):
        joins = " ".join(f"JOIN {prefix}{q} ON {prefix}{q}.{group} = p.{group}" for q in range(1, r))
        dists = ", ".join(_dist("p", f"{prefix}{q}") for q in range(1, r))
        d = dists if r == 2 else f"least({dists})"
        parts.append(f"""{prefix}{r} AS MATERIALIZED (
  SELECT {group}, {r} AS rank, {order}, id, x, y, d AS gap FROM (
    SELECT p.{group}, p.{order}, p.id, p.x, p.y, {d} AS d,
           row_number() OVER (PARTITION BY p.{group} ORDER BY {d} DESC, p.{order}) AS rn
    FROM {src} p {joins})
  WHERE rn = 1 AND d > 0)""")
    union = " UNION ALL ".join(f"SELECT * FROM {prefix}{r}" for r in range(1, k + 1))
    parts.append(f"{name} AS ({union})")
    return ",\n".join(parts)


def coreset_ctes(k: int, groups: int, src: str = "points") -> str:
    """The coreset (grp, rank, id, x, y, ...): farthest-first per id group."""
    gp = f"""gp AS (SELECT *, id AS oid,
  CAST(((id % {groups}) + {groups}) % {groups} AS INTEGER) AS grp FROM {src})"""
    return gp + ",\n" + grouped_traversal_ctes(k, "gp", "grp", "oid", "g", "coreset")


def centers_ctes(k: int) -> str:
    """r1..rk over the coreset in (grp, rank) order, then ``centers``."""
    parts = ["""cs AS (SELECT row_number() OVER (ORDER BY grp, rank) AS ord, id, x, y FROM coreset)""",
             """r1 AS MATERIALIZED (SELECT 1 AS rank, ord, id, x, y FROM cs ORDER BY ord LIMIT 1)"""]
    for r in range(2, k + 1):
        joins = ", ".join(f"r{q}" for q in range(1, r))
        dists = ", ".join(_dist("p", f"r{q}") for q in range(1, r))
        d = dists if r == 2 else f"least({dists})"
        parts.append(f"""r{r} AS MATERIALIZED (
  SELECT {r} AS rank, ord, id, x, y FROM (
    SELECT p.ord, p.id, p.x, p.y, {d} AS d FROM cs p, {joins})
  WHERE d > 0 ORDER BY d DESC, ord LIMIT 1)""")
    union = " UNION ALL ".join(f"SELECT rank, id, x, y FROM r{r}" for r in range(1, k + 1))
    parts.append(f"centers AS ({union})")
    return ",\n".join(parts)


_KC = f"WITH {PICKUP_POINTS_CTE}, {coreset_ctes(K_CENTERS, L_GROUPS)}, {centers_ctes(K_CENTERS)}"
KCENTER_CORESET_SQL = f"""{_KC}
SELECT grp, CAST(rank AS INTEGER) AS rank, id, x, y FROM coreset"""
KCENTER_CENTERS_SQL = f"""{_KC}
SELECT CAST(rank AS INTEGER) AS rank, id, x, y FROM centers"""
_NEAREST = f"""{_KC},
nearest AS (
  SELECT p.id, arg_min(c.rank, ({_dist('p', 'c')}, c.rank)) AS center_rank,
         min({_dist('p', 'c')}) AS dist
  FROM points p, centers c GROUP BY p.id)"""
NEAREST_CENTER_SQL = f"""{_NEAREST}
SELECT id, CAST(center_rank AS INTEGER) AS center_rank, dist FROM nearest"""
KCENTER_RADIUS_SQL = f"""{_NEAREST}
SELECT max(dist) AS radius FROM nearest"""
KCENTER_CLUSTER_SIZES_SQL = f"""{_NEAREST}
SELECT CAST(n.center_rank AS INTEGER) AS center_rank, c.id AS center_id,
       count(*)::BIGINT AS n_points, max(n.dist) AS max_dist
FROM nearest n JOIN centers c ON c.rank = n.center_rank
GROUP BY n.center_rank, c.id"""


def _u(col: str, seed: int) -> str:
    return (f"(CAST(CAST('0x' || substr(md5('{seed}:' || CAST({col} AS VARCHAR)), 1, 13) AS BIGINT)"
            f" AS DOUBLE) / {dbl(2.0 ** 52)})")


_R = math.log(1.0 / (DELTA * PHI)) / EPS
_W = int(1.0 / EPS)
_M_SAMPLE = int(math.ceil(1.0 / PHI))

ITEM_COUNTS_SQL = f"WITH {ITEMS_CTE}\nSELECT item, count(*)::BIGINT AS cnt FROM items GROUP BY item"
_COUNTS = f"WITH {ITEMS_CTE}, counts AS (SELECT item, count(*)::BIGINT AS cnt FROM items GROUP BY item)"
TRUTH_CTE = (f"truth AS (SELECT item, cnt FROM counts "
             f"WHERE cnt > {dbl(PHI)} * CAST((SELECT count(*) FROM counts) AS DOUBLE))")
FREQUENT_ITEMS_SQL = f"{_COUNTS}, {TRUTH_CTE}\nSELECT item, cnt FROM truth"
FREQUENT_ITEMS_LENGTH_SQL = f"""{_COUNTS}
SELECT item, cnt FROM counts
WHERE cnt >= {dbl(PHI)} * CAST((SELECT count(*) FROM items) AS DOUBLE)"""

SAMPLE_CTE = f"""sample AS (
  SELECT seq, item, {_u('seq', SEED)} AS priority FROM items
  ORDER BY priority, seq LIMIT {_M_SAMPLE})"""
RESERVOIR_SAMPLE_SQL = f"WITH {ITEMS_CTE}, {SAMPLE_CTE}\nSELECT seq, item, priority FROM sample"
RESERVOIR_ITEMS_SQL = f"""WITH {ITEMS_CTE}, {SAMPLE_CTE}
SELECT item, count(*)::BIGINT AS n_sampled FROM sample GROUP BY item"""

STICKY_SAMPLE_CTE = f"""admitted AS (
  SELECT item, min(seq) AS first_seq FROM items
  WHERE {_u('seq', SEED)} < {dbl(_R)} / CAST(seq AS DOUBLE) GROUP BY item),
sticky_sample AS (
  SELECT i.item, a.first_seq, count(*)::BIGINT AS cnt
  FROM items i JOIN admitted a ON a.item = i.item AND i.seq >= a.first_seq
  GROUP BY i.item, a.first_seq)"""
STICKY_SAMPLE_SQL = f"WITH {ITEMS_CTE}, {STICKY_SAMPLE_CTE}\nSELECT item, first_seq, cnt FROM sticky_sample"


def sticky_table_ctes(drop: str = "lt", items: str = "items", name: str = "sticky") -> str:
    """The pruned count table by walking each item's buckets in order.

    A walk carries the count since the item's current start; before a row it
    applies the last prune since the previous row, restarting the count when
    that prune drops the item.
    """
    pe = dbl(PHI - EPS)
    op = ">=" if drop == "lt" else ">"

    def keep(cnt: str, e: str) -> str:
        return f"{cnt} {op} {pe} * CAST({e} * {_W} AS DOUBLE)"

    return f"""
nn AS (SELECT count(*) AS n FROM {items}),
per AS (
  SELECT item, CAST((seq - 1) // {_W} + 1 AS BIGINT) AS bucket, count(*) AS c
  FROM {items} GROUP BY ALL),
rows_ AS (
  SELECT item, bucket, c,
         row_number() OVER (PARTITION BY item ORDER BY bucket) AS rn,
         least(coalesce(lead(bucket) OVER (PARTITION BY item ORDER BY bucket) - 1,
                        (SELECT n FROM nn) // {_W}),
               (SELECT n FROM nn) // {_W}) AS e_after,
         bucket <= (SELECT n FROM nn) // {_W} AS pruned_after
  FROM per),
walk AS (
  SELECT item, rn, c AS cnt, e_after, pruned_after FROM rows_ WHERE rn = 1
  UNION ALL
  SELECT r.item, r.rn,
         CASE WHEN NOT w.pruned_after OR {keep('w.cnt', 'w.e_after')}
              THEN w.cnt + r.c ELSE r.c END,
         r.e_after, r.pruned_after
  FROM walk w JOIN rows_ r ON r.item = w.item AND r.rn = w.rn + 1),
last_ AS (
  SELECT item, arg_max(cnt, rn) AS cnt, arg_max(e_after, rn) AS e,
         arg_max(pruned_after, rn) AS pruned_after
  FROM walk GROUP BY item),
{name} AS (
  SELECT item, cnt::BIGINT AS cnt FROM last_ WHERE NOT pruned_after OR {keep('cnt', 'e')})"""


STICKY_TABLE_SQL = f"WITH {ITEMS_CTE}, {sticky_table_ctes('lt')}\nSELECT item, cnt FROM sticky"
STICKY_TABLE_LE_SQL = f"WITH {ITEMS_CTE}, {sticky_table_ctes('le')}\nSELECT item, cnt FROM sticky"
STICKY_FREQUENT_CTE = (f"sticky_frequent AS (SELECT item, cnt FROM sticky "
                       f"WHERE cnt > {dbl(EPS)} * CAST((SELECT n FROM nn) AS DOUBLE))")
STICKY_FREQUENT_ITEMS_SQL = (f"WITH {ITEMS_CTE}, {sticky_table_ctes('lt')}, {STICKY_FREQUENT_CTE}\n"
                             "SELECT item, cnt FROM sticky_frequent")
STICKY_FREQUENT_ITEMS_PAPER_SQL = f"""WITH {ITEMS_CTE}, {STICKY_SAMPLE_CTE}
SELECT item, cnt FROM sticky_sample
WHERE cnt >= {dbl(PHI - EPS)} * CAST((SELECT count(*) FROM items) AS DOUBLE)"""
FLAG_BY_SUPPORT_SQL = f"""WITH {ITEMS_CTE}, {sticky_table_ctes('lt')}, {STICKY_FREQUENT_CTE}
SELECT item, cnt,
       CASE WHEN cnt >= {dbl(PHI - EPS)} * CAST((SELECT n FROM nn) AS DOUBLE) THEN '+' ELSE '-' END
         AS sign
FROM sticky_frequent"""
LABEL_ESTIMATES_SQL = f"""{_COUNTS}, {TRUTH_CTE}, {sticky_table_ctes('lt')}, {STICKY_FREQUENT_CTE}
SELECT s.item, CASE WHEN t.item IS NOT NULL THEN '+' ELSE '-' END AS sign
FROM sticky_frequent s LEFT JOIN truth t USING (item)"""
ESTIMATOR_SIZES_SQL = f"""{_COUNTS}, {TRUTH_CTE}, {SAMPLE_CTE}, {sticky_table_ctes('lt')},
{STICKY_FREQUENT_CTE}
SELECT 'exact' AS method, (SELECT count(*) FROM counts)::BIGINT AS structure_size,
       (SELECT count(*) FROM truth)::BIGINT AS n_reported
UNION ALL
SELECT 'reservoir', {_M_SAMPLE}::BIGINT, (SELECT count(DISTINCT item) FROM sample)::BIGINT
UNION ALL
SELECT 'sticky', (SELECT count(*) FROM sticky)::BIGINT,
       (SELECT count(*) FROM sticky_frequent)::BIGINT"""
ESTIMATOR_ACCURACY_SQL = f"""{_COUNTS}, {TRUTH_CTE}, {SAMPLE_CTE}, {sticky_table_ctes('lt')},
{STICKY_FREQUENT_CTE},
reported AS (
  SELECT DISTINCT 'reservoir' AS method, item FROM sample
  UNION ALL SELECT 'sticky', item FROM sticky_frequent),
scored AS (
  SELECT m.method, count(r.item)::BIGINT AS n_reported, count(t.item)::BIGINT AS n_correct
  FROM (VALUES ('reservoir'), ('sticky')) m(method)
  LEFT JOIN reported r ON r.method = m.method LEFT JOIN truth t ON t.item = r.item
  GROUP BY m.method)
SELECT method, n_reported, n_correct, n_reported - n_correct AS n_wrong,
       (SELECT count(*) FROM truth)::BIGINT - n_correct AS n_missed
FROM scored"""


def _recursive(sql: str) -> str:
    return sql.replace("WITH ", "WITH RECURSIVE ", 1)


STICKY_TABLE_SQL = _recursive(STICKY_TABLE_SQL)
STICKY_TABLE_LE_SQL = _recursive(STICKY_TABLE_LE_SQL)
STICKY_FREQUENT_ITEMS_SQL = _recursive(STICKY_FREQUENT_ITEMS_SQL)
FLAG_BY_SUPPORT_SQL = _recursive(FLAG_BY_SUPPORT_SQL)
LABEL_ESTIMATES_SQL = _recursive(LABEL_ESTIMATES_SQL)
ESTIMATOR_SIZES_SQL = _recursive(ESTIMATOR_SIZES_SQL)
ESTIMATOR_ACCURACY_SQL = _recursive(ESTIMATOR_ACCURACY_SQL)

UPLOADS_FAR_FROM_PICKUPS_SQL = f"""WITH {PICKUP_POINTS_CTE},
{coord_lines_cte(False).replace('points AS', 'uploads AS')}
SELECT u.id, u.file_name, u.line_no, u.x, u.y, count(p.id)::BIGINT AS n_near
FROM uploads u LEFT JOIN points p
  ON p.x BETWEEN u.x - {dbl(2 * RADIUS)} AND u.x + {dbl(2 * RADIUS)} AND {_dist('u', 'p')} <= {dbl(RADIUS)}
GROUP BY ALL HAVING count(p.id) <= {M}"""


def _count_near(x: str, y: str) -> str:
    """Points near the place (x, y) of p."""
    return (f"(SELECT count(*) FROM points q WHERE q.x BETWEEN {x} - {dbl(2 * RADIUS)} AND {x} + {dbl(2 * RADIUS)} "
            f"AND sqrt((q.x - {x}) * (q.x - {x}) + (q.y - {y}) * (q.y - {y})) <= {dbl(RADIUS)})")


SWAPPED_PICKUPS_SQL = f"""WITH {PICKUP_POINTS_CTE},
counted AS (
  SELECT id, x, y, {_count_near('p.x', 'p.y')}::BIGINT AS ball_size,
         {_count_near('p.y', 'p.x')}::BIGINT AS n_swapped
  FROM points p)
SELECT * FROM counted WHERE n_swapped > 10 * ball_size"""

OUTLIERS_ON_ARRIVAL_SQL = f"""WITH
loaded AS (
  SELECT DISTINCT pickup_id AS id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, lat AS x, lon AS y
  FROM pickups WHERE isfinite(lat) AND isfinite(lon)),
near AS (
  SELECT a.id, b.load_day, count(*) AS c FROM loaded a JOIN loaded b
    ON b.x BETWEEN a.x - {dbl(2 * RADIUS)} AND a.x + {dbl(2 * RADIUS)}
   AND b.y BETWEEN a.y - {dbl(2 * RADIUS)} AND a.y + {dbl(2 * RADIUS)}
  WHERE {_dist('a', 'b')} <= {dbl(RADIUS)} GROUP BY ALL),
balls AS (SELECT id, load_day, sum(c) OVER (PARTITION BY id ORDER BY load_day)::BIGINT AS ball_size FROM near),
cleared AS (SELECT id, min(load_day) AS cleared_on FROM balls WHERE ball_size > {M} GROUP BY id)
SELECT id, load_day, l.x, l.y, b.ball_size, c.cleared_on
FROM loaded l JOIN balls b USING (id, load_day) LEFT JOIN cleared c USING (id)
WHERE b.ball_size <= {M}"""

FREQUENT_ITEM_SPELLS_SQL = f"""WITH {ITEMS_CTE},
hourly AS (
  SELECT epoch_us(b.batch_time) // 3600000000 AS hour, i.item, count(*) AS cnt
  FROM items i JOIN (SELECT DISTINCT batch_id, batch_time FROM item_batches) b USING (batch_id)
  GROUP BY ALL),
frequent AS (
  SELECT * FROM hourly
  JOIN (SELECT hour, count(*) AS u FROM hourly GROUP BY hour) USING (hour)
  WHERE cnt > {dbl(PHI)} * CAST(u AS DOUBLE)),
runs AS (SELECT *, hour - row_number() OVER (PARTITION BY item ORDER BY hour) AS run FROM frequent)
SELECT item, to_timestamp(min(hour) * 3600) AS started_at, count(*)::BIGINT AS n_hours,
       sum(cnt)::BIGINT AS cnt
FROM runs GROUP BY item, run"""
