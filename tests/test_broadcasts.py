"""Tables that are repeated for neighbouring cells are never broadcast."""

import pytest
from pyspark.sql import functions as F

from pointstream.llm.simhash import link_fingerprints
from pointstream.operators import arrivals, grid, pairs


def broadcasts(df):
    """The plan below each broadcast, as a list of its nodes."""
    found, above = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if above is not None and depth <= above:
            above = None
        if above is not None:
            found[-1].append(line.strip(" :+-"))
        elif "BroadcastExchange" in line:
            above = depth
            found.append([])
    return found


@pytest.fixture()
def points(spark, scratch):
    spark.range(200).select("id", *[(F.col("id") * k % 7 / 10).alias(c) for k, c in enumerate("xyz", 1)]) \
        .write.parquet(f"{scratch}/points")
    return spark.read.parquet(f"{scratch}/points")


@pytest.mark.parametrize("job", [
    lambda p: pairs.radius_pairs(p, 0.1),
    lambda p: pairs.ball_sizes(p, 0.1),
    lambda p: pairs.exact_outliers(p, 0.1, 3, ["x", "y", "z"]),
    lambda p: pairs.top_outliers(p, 0.1, 3, 5, ["x", "y", "z"]),
    lambda p: pairs.exact_outliers(p, 0.1, 3),
    lambda p: grid.approx_outliers(p, 0.1, 3),
    lambda p: arrivals.far_from_known(p, p, 0.1, 3),
    lambda p: link_fingerprints(p.select(F.col("id").alias("print"))),
])
def test_repeated_rows_are_not_broadcast(points, job):
    # What a join has thinned out since may be broadcast: Spark doesn't take it for small.
    assert not [nodes for nodes in map(" ".join, broadcasts(job(points)))
                if "Generate" in nodes.partition("Join")[0]]


def test_wide_outliers_broadcast_nothing(points):
    """All tables of this job grow with the points."""
    assert not broadcasts(pairs.top_outliers(points, 0.1, 3, 5, ["x", "y", "z"]))
