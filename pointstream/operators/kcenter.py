"""k-center clustering by farthest-first traversal, in one and two rounds.

Farthest-first traversal starts at the first point (smallest order key) and
then repeatedly adds the point farthest from its nearest chosen center, ties
to the smallest order key, stopping early when that distance is 0.  The
radius of its first k centers is within twice the optimal k-center radius.

Each round of the traversal is one distributed pass over the points: every
point computes its distance to the nearest chosen center and a partial
aggregate keeps the farthest point per group, so only one row per group
reaches the driver and no group is ever gathered into one task.

* With few groups the chosen centers are written into the pass as literals.
  After every few centers the distance so far is written beside each point, and
  the next passes measure only the centers chosen since.
* With many groups (one point set per file, say) the centers of a round are
  a table joined to the points on the group key, and the running distance is
  written after each round to cut lineage.

Two-round k-center (coreset) runs the traversal inside each of L id groups,
then over the at most K*L coreset rows; its radius is within four times the
optimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointstream.functions.geometry import euclidean
from pointstream.session import materialize

# Up to this many groups, and this many center terms in one expression, the
# centers go into the pass as literals.
MAX_LITERAL_GROUPS = 64
MAX_LITERAL_TERMS = 64
# The distance to the centers so far is written after this many terms.
TERMS_A_WRITE = 32
# A table of new centers up to this many rows is broadcast to the points.
MAX_BROADCAST_CENTERS = 200_000


def partition_points(points: DataFrame, parts: int, id_col: str = "id") -> DataFrame:
    """Add grp: the non-negative remainder of the id by ``parts``.  Group
    membership depends on the id only, never on the physical layout."""
    return points.withColumn("grp", F.pmod(F.col(id_col), F.lit(parts)).cast("int"))


def _reverse(col: Column) -> Column:
    # bitwise NOT reverses the order of integers without overflow.
    return F.bitwise_not(col)


def _argmax_struct(order: Sequence[str], coords: Sequence[str], payload: Sequence[str]) -> Column:
    """Struct whose maximum is the farthest point, ties to the smallest order."""
    return F.struct(F.col("_d").alias("_d"),
                    *[_reverse(F.col(o)).alias(f"_r{k}") for k, o in enumerate(order)],
                    *[F.col(c) for c in (*order, *coords, *payload)])


def _result_schema(points: DataFrame, group, order, coords, payload) -> T.StructType:
    fields = {f.name: f for f in points.schema.fields}
    out = [T.StructField(g, fields[g].dataType) for g in group]
    out.append(T.StructField("rank", T.IntegerType()))
    out += [T.StructField(c, fields[c].dataType) for c in (*order, *coords, *payload)]
    out.append(T.StructField("gap", T.DoubleType()))
    return T.StructType(out)


class Traversal:
    """Result of a farthest-first traversal.

    ``centers``: group..., rank, order..., coords..., payload..., gap (null
    for rank 1).  ``radius``: group..., radius, the largest distance of a
    point to its nearest chosen center (0 when all points are covered).
    """

    def __init__(self, centers: DataFrame, radius: DataFrame):
        self.centers = centers
        self.radius = radius


def farthest_first(points: DataFrame, k: int, coords: Sequence[str] = ("x", "y"),
                   order: Sequence[str] = ("id",), group: Sequence[str] = (),
                   payload: Sequence[str] = (),
                   max_literal_groups: int = MAX_LITERAL_GROUPS) -> Traversal:
    """Farthest-first traversal of up to ``k`` centers per group.

    ``order`` columns must be integral and unique within a group; they pick
    the first center and break ties.
    """
    group, order, coords, payload = list(group), list(order), list(coords), list(payload)
    state = points.select(*group, *order, *coords, *payload)
    first = F.min(F.struct(*[F.col(c) for c in (*order, *coords, *payload)])).alias("c")
    starts = (state.groupBy(*group) if group else state).agg(first)
    if not group:
        starts = starts.where(F.col("c").isNotNull())
    sample = starts.limit(max_literal_groups + 1).collect()
    if len(sample) <= max_literal_groups and len(sample) * k <= max(MAX_LITERAL_TERMS, k):
        return _literal_traversal(state, sample, k, coords, order, group, payload)
    return _joined_traversal(state, starts, k, coords, order, group, payload)


def _literal_traversal(state, starts, k, coords, order, group, payload) -> Traversal:
    spark = state.sparkSession
    schema = _result_schema(state, group, order, coords, payload)
    cols = [*order, *coords, *payload]
    centers: list[dict] = []
    active = {}
    for row in starts:
        key = tuple(row[g] for g in group)
        c = row["c"]
        rec = {g: v for g, v in zip(group, key)}
        rec.update({"rank": 1, **{n: c[n] for n in cols}, "gap": None})
        centers.append(rec)
        active[key] = rec
    state = state.withColumn("_near", F.lit(None).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    measured = 0

    def nearest(cs) -> Column:
        terms = [F.col("_near")]
        for c in cs:
            d = euclidean([F.col(x) for x in coords], [F.lit(float(c[x])) for x in coords])
            if group:
                cond = None
                for g in group:
                    e = F.col(g) == F.lit(c[g])
                    cond = e if cond is None else cond & e
                d = F.when(cond, d)
            terms.append(d)
        return terms[0] if len(terms) == 1 else F.least(*terms)

    try:
        for rank in range(2, k + 1):
            if not active:
                break
            if len(centers) - measured > TERMS_A_WRITE:
                nearer = materialize(state.withColumn("_near", nearest(centers[measured:])), "traversal")
                state.unpersist()
                state, measured = nearer, len(centers)
            scored = state.withColumn("_d", nearest(centers[measured:])).where(F.col("_d") > 0)
            best = F.max(_argmax_struct(order, coords, payload)).alias("b")
            rows = (scored.groupBy(*group) if group else scored).agg(best).collect()
            nxt = {}
            for row in rows:
                b = row["b"]
                if b is None:
                    continue
                key = tuple(row[g] for g in group)
                if key not in active:
                    continue
                rec = {g: v for g, v in zip(group, key)}
                rec.update({"rank": rank, **{n: b[n] for n in cols}, "gap": float(b["_d"])})
                centers.append(rec)
                nxt[key] = rec
            active = nxt
    finally:
        state.unpersist()
    ordered = sorted(centers, key=lambda c: (tuple(str(c[g]) for g in group), c["rank"]))
    centers_df = spark.createDataFrame([tuple(c[f.name] for f in schema.fields) for c in ordered],
                                       schema)
    far = state.withColumn("_d", nearest(centers[measured:]))
    radius = (far.groupBy(*group) if group else far).agg(F.max("_d").alias("radius"))
    return Traversal(centers_df, radius)


def _joined_traversal(state, starts, k, coords, order, group, payload) -> Traversal:
    cols = [*order, *coords, *payload]
    new = materialize(starts.select(*group, F.lit(1).alias("rank"),
                                    *[F.col(f"c.{n}").alias(n) for n in cols],
                                    F.lit(None).cast("double").alias("gap")), "centers")
    chosen = [new]
    cur = state.withColumn("_mind", F.lit(None).cast("double"))
    for rank in range(1, k + 1):
        n_new = new.count()
        if n_new == 0:
            break
        side = new.select(*group, *[F.col(c).alias(f"_c_{c}") for c in coords])
        if n_new <= MAX_BROADCAST_CENTERS:
            side = F.broadcast(side)
        d = euclidean([F.col(c) for c in coords], [F.col(f"_c_{c}") for c in coords])
        cur = materialize(cur.join(side, group, "left")
                          .withColumn("_mind", F.least(F.col("_mind"), d))
                          .drop(*[f"_c_{c}" for c in coords]), "traversal")
        if rank == k:
            break
        scored = cur.withColumn("_d", F.col("_mind")).where(F.col("_d") > 0)
        best = scored.groupBy(*group).agg(F.max(_argmax_struct(order, coords, payload)).alias("b"))
        new = materialize(best.select(*group, F.lit(rank + 1).alias("rank"),
                                      *[F.col(f"b.{n}").alias(n) for n in cols],
                                      F.col("b._d").alias("gap")), "centers")
        chosen.append(new)
    centers = chosen[0]
    for extra in chosen[1:]:
        centers = centers.unionByName(extra)
    radius = cur.groupBy(*group).agg(F.max("_mind").alias("radius"))
    return Traversal(centers, radius)


def kcenter_coreset(points: DataFrame, k: int, parts: int, coords: Sequence[str] = ("x", "y"),
                    id_col: str = "id") -> DataFrame:
    """Round 1: grp, rank, id, coords... -- farthest-first inside each of
    ``parts`` id groups, at most k rows per group, groups never mixed."""
    t = farthest_first(partition_points(points, parts, id_col), k, coords,
                       order=[id_col], group=["grp"])
    return t.centers.select("grp", "rank", id_col, *coords)


def kcenter_centers(points: DataFrame, k: int, parts: int, coords: Sequence[str] = ("x", "y"),
                    id_col: str = "id") -> DataFrame:
    """Round 2: rank, id, coords... -- farthest-first over the coreset from
    the smallest (grp, rank), ties to the smallest (grp, rank)."""
    coreset = kcenter_coreset(points, k, parts, coords, id_col) \
        .withColumnRenamed("rank", "grp_rank")
    t = farthest_first(coreset, k, coords, order=["grp", "grp_rank"], payload=[id_col])
    return t.centers.select("rank", id_col, *coords)


def collect_centers(centers: DataFrame, coords: Sequence[str] = ("x", "y"),
                    id_col: str = "id") -> list[dict]:
    """The k centers as a list (a bounded table: at most k rows)."""
    rows = centers.select("rank", id_col, *coords).orderBy("rank").collect()
    return [r.asDict() for r in rows]


def nearest_center(points: DataFrame, centers: list[dict], coords: Sequence[str] = ("x", "y"),
                   id_col: str = "id") -> DataFrame:
    """id, center_rank, dist: each point's nearest center, ties to the lowest
    rank.  The centers are literals in the expression, so points are never
    shuffled."""
    if not centers:
        return points.select(id_col, F.lit(None).cast("int").alias("center_rank"),
                             F.lit(None).cast("double").alias("dist")).where(F.lit(False))
    terms = [F.struct(euclidean([F.col(c) for c in coords],
                                [F.lit(float(ctr[c])) for c in coords]).alias("d"),
                      F.lit(int(ctr["rank"])).alias("r"))
             for ctr in centers]
    best = terms[0] if len(terms) == 1 else F.least(*terms)
    return points.select(id_col, best.alias("_b")).select(
        id_col, F.col("_b.r").cast("int").alias("center_rank"), F.col("_b.d").alias("dist"))


def kcenter_radius(points: DataFrame, centers: list[dict], coords: Sequence[str] = ("x", "y"),
                   id_col: str = "id") -> DataFrame:
    """radius: the largest nearest-center distance (null for no points)."""
    return nearest_center(points, centers, coords, id_col).agg(F.max("dist").alias("radius"))


def kcenter_cluster_sizes(points: DataFrame, centers: list[dict],
                          coords: Sequence[str] = ("x", "y"), id_col: str = "id") -> DataFrame:
    """center_rank, center_id, n_points, max_dist per center."""
    spark = points.sparkSession
    ids = spark.createDataFrame([(int(c["rank"]), int(c[id_col])) for c in centers],
                                "center_rank INT, center_id BIGINT")
    sizes = (nearest_center(points, centers, coords, id_col).groupBy("center_rank")
             .agg(F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist")))
    # At most k centers: a bounded table.
    return sizes.join(F.broadcast(ids), "center_rank").select(
        "center_rank", "center_id", "n_points", "max_dist")


def radius_curve(points: DataFrame, k: int, coords: Sequence[str] = ("x", "y"),
                 order: Sequence[str] = ("id",)) -> DataFrame:
    """k, radius for every k from 1 to ``k``: the radius of the first k
    farthest-first centers.  radius(k) is the gap of center k + 1, or 0 when
    the traversal stopped before it."""
    spark = points.sparkSession
    t = farthest_first(points, k, coords, order)
    gaps = {r["rank"]: r["gap"] for r in t.centers.select("rank", "gap").collect()}
    last = t.radius.collect()
    final = last[0]["radius"] if last else None
    rows = []
    for kk in range(1, k + 1):
        if not gaps:
            rows.append((kk, None))
        elif kk < k:
            rows.append((kk, gaps.get(kk + 1, 0.0)))
        else:
            rows.append((kk, final if final is not None else 0.0))
    return spark.createDataFrame(rows, "k INT, radius DOUBLE")
