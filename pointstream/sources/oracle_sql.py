"""DuckDB SQL stating what the source jobs return, used to test them.

Each constant is a complete query over views named after the input tables
(``pickups``, ``coord_lines``, ``item_batches``, ``vectors``).  The CTE
fragments are shared with the operator and report SQL.
"""

from __future__ import annotations

from pointstream.functions.numbers import WHITESPACE_CODE_POINTS, unicode_digit_map


def dbl(v: float) -> str:
    """A DOUBLE literal that parses to exactly ``v`` (a bare 0.07 is DECIMAL)."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _ws_class() -> str:
    return "[" + "".join(f"\\x{{{cp:X}}}" for cp in WHITESPACE_CODE_POINTS) + "]"


def normalized(expr: str) -> str:
    """Stripped text with every Unicode decimal digit in ASCII."""
    ws = _ws_class()
    src, dst = unicode_digit_map()
    stripped = f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"
    return f"translate({stripped}, '{src}', '{dst}')"


_DIGITS = "[0-9]+(_[0-9]+)*"
_DECIMAL_RE = rf"[+-]?({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?"
_INTEGER_RE = rf"[+-]?{_DIGITS}"


def decimal_value(expr: str) -> str:
    t = normalized(expr)
    v = f"TRY_CAST(replace({t}, '_', '') AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_RE}') AND isfinite({v}) "
            f"THEN {v} END)")


def integer_value(expr: str) -> str:
    t = normalized(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '{_INTEGER_RE}') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS BIGINT) END)")


PICKUP_POINTS_CTE = """
points AS (
  SELECT pickup_id AS id, any_value(lat) AS x, any_value(lon) AS y,
         any_value(picked_at) AS picked_at, any_value(base_code) AS base_code
  FROM pickups
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  GROUP BY pickup_id)"""

PICKUP_POINTS_SQL = f"WITH {PICKUP_POINTS_CTE}\nSELECT id, x, y, picked_at, base_code FROM points"

PICKUP_REJECTS_SQL = """
SELECT pickup_id, any_value(lat) AS lat, any_value(lon) AS lon,
       CASE WHEN bool_or(lat IS NULL OR lon IS NULL) THEN 'missing' ELSE 'not_finite' END
         AS reason
FROM pickups
WHERE lat IS NULL OR lon IS NULL OR NOT isfinite(lat) OR NOT isfinite(lon)
GROUP BY pickup_id"""


def coord_lines_cte(strict: bool) -> str:
    fields = f"string_split({normalized('line')}, ',')"
    shape = f"len({fields}) = 2" if strict else f"len({fields}) >= 2"
    x = decimal_value(f"{fields}[1]")
    y = decimal_value(f"{fields}[2]")
    return f"""
parsed AS (
  SELECT file_name, line_no, line, x, y,
         ({shape} AND x IS NOT NULL AND y IS NOT NULL) AS ok
  FROM (SELECT file_name, line_no, line,
               CASE WHEN len({fields}) >= 1 THEN {x} END AS x,
               CASE WHEN len({fields}) >= 2 THEN {y} END AS y
        FROM coord_lines)),
accepted AS (
  SELECT file_name FROM parsed GROUP BY file_name HAVING bool_and(ok)),
points AS (
  SELECT row_number() OVER (ORDER BY p.file_name, p.line_no) - 1 AS id,
         p.file_name, p.line_no, p.x, p.y
  FROM parsed p JOIN accepted USING (file_name))"""


COORD_FILE_LOAD_SQL = f"WITH {coord_lines_cte(False)}\nSELECT id, file_name, line_no, x, y FROM points"
COORD_FILE_LOAD_STRICT_SQL = (f"WITH {coord_lines_cte(True)}\n"
                              "SELECT id, file_name, line_no, x, y FROM points")
COORD_FILE_REJECTS_SQL = f"""WITH {coord_lines_cte(False)}
SELECT file_name, count(*)::BIGINT AS n_lines,
       sum(CASE WHEN ok THEN 0 ELSE 1 END)::BIGINT AS n_bad,
       min(CASE WHEN NOT ok THEN line_no END) AS first_bad_line,
       arg_min(CASE WHEN NOT ok THEN line END, CASE WHEN NOT ok THEN line_no END)
         AS first_bad_text
FROM parsed GROUP BY file_name HAVING bool_or(NOT ok)"""

COORD_FILE_REJECTS_STRICT_SQL = COORD_FILE_REJECTS_SQL.replace(
    coord_lines_cte(False), coord_lines_cte(True))

VECTOR_POINTS_SQL = """
SELECT vec_id AS id, coords FROM vectors
WHERE coords IS NOT NULL AND len(coords) = 8
  AND list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v)))"""

VECTOR_REJECTS_SQL = """
SELECT vec_id, coords,
       CASE WHEN coords IS NULL THEN 'missing'
            WHEN len(coords) <> 8 THEN 'wrong_length'
            ELSE 'not_finite' END AS reason
FROM vectors
WHERE coords IS NULL OR len(coords) <> 8
   OR NOT list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v)))"""

ITEMS_CTE = f"""
first_arrival AS (
  SELECT batch_id, min(arrived_at) AS first_arrived_at FROM item_batches GROUP BY batch_id),
delivered AS (
  SELECT DISTINCT b.batch_id, b.pos, b.line, f.first_arrived_at
  FROM item_batches b JOIN first_arrival f
    ON b.batch_id = f.batch_id AND b.arrived_at = f.first_arrived_at),
parsed_items AS (
  SELECT batch_id, pos, line, first_arrived_at, {integer_value('line')} AS item
  FROM delivered),
items AS (
  SELECT row_number() OVER (ORDER BY first_arrived_at, batch_id, pos) AS seq,
         item, batch_id, pos
  FROM parsed_items WHERE item IS NOT NULL)"""

ITEM_INGEST_SQL = f"WITH {ITEMS_CTE}\nSELECT seq, item, batch_id, pos FROM items"

ITEM_LINE_REJECTS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, pos, line FROM parsed_items WHERE item IS NULL"""

STREAM_LENGTH_BY_BATCH_SQL = f"""WITH {ITEMS_CTE},
per AS (
  SELECT batch_id, any_value(first_arrived_at) AS first_arrived_at,
         count(item)::BIGINT AS n_items,
         sum(CASE WHEN item IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_bad
  FROM parsed_items GROUP BY batch_id)
SELECT batch_id, first_arrived_at, n_items, n_bad,
       sum(n_items) OVER (ORDER BY first_arrived_at, batch_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS stream_length
FROM per"""


def item_stream_prefix_sql(n: int) -> str:
    return f"WITH {ITEMS_CTE}\nSELECT seq, item, batch_id FROM items WHERE seq <= {int(n)}"


def item_stream_prefix_batches_sql(n: int) -> str:
    return f"""WITH {ITEMS_CTE}
SELECT seq, item, batch_id FROM items
WHERE batch_id IN (SELECT batch_id FROM items GROUP BY batch_id HAVING min(seq) <= {int(n)})"""


ITEM_STREAM_PREFIX_SQL = item_stream_prefix_sql(5_000_000)
ITEM_STREAM_PREFIX_BATCHES_SQL = item_stream_prefix_batches_sql(5_000_000)
