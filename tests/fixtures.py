"""Small inputs with known answers."""

# The 15 points of the small point file, in file order (id = line number - 1).
SMALL_POINTS = [
    (0, 0.4, 0.9), (1, 0.5, 4.1), (2, 0.8, 0.91), (3, 0.81, 1.1), (4, 1.1, 5.0),
    (5, 1.11, 5.1), (6, 1.5, 1.1), (7, 1.52, 1.11), (8, 1.53, 1.12), (9, 1.54, 1.13),
    (10, 1.51, 3.2), (11, 1.52, 3.6), (12, 3.21, 4.6), (13, 4.11, 4.11), (14, 4.32, 4.3),
]
# With D = 1, M = 3: ball_size, cell (i, j), cell size, n3, n7, status per id.
SMALL_EXPECTED = {
    0: (3, 1, 2, 1, 3, 7, "uncertain"), 1: (1, 1, 11, 1, 1, 5, "uncertain"),
    2: (7, 2, 2, 1, 3, 7, "uncertain"), 3: (7, 2, 3, 1, 3, 7, "uncertain"),
    4: (2, 3, 14, 2, 2, 3, "sure"), 5: (2, 3, 14, 2, 2, 3, "sure"),
    6: (6, 4, 3, 4, 4, 7, "inlier"), 7: (6, 4, 3, 4, 4, 7, "inlier"),
    8: (6, 4, 3, 4, 4, 7, "inlier"), 9: (6, 4, 3, 4, 4, 7, "inlier"),
    10: (2, 4, 9, 1, 2, 3, "sure"), 11: (2, 4, 10, 1, 2, 3, "sure"),
    12: (1, 9, 13, 1, 1, 3, "sure"), 13: (2, 11, 11, 1, 2, 3, "sure"),
    14: (2, 12, 12, 1, 2, 3, "sure"),
}

# A stream of four micro-batches.
SMALL_BATCHES = [[1, 1, 2, 3], [1, 2, 1, 4], [1, 1, 3, 3], [2, 1]]


def small_points(spark):
    return spark.createDataFrame(SMALL_POINTS, "id long, x double, y double")


def small_items(spark, upto=None):
    flat = [item for batch in SMALL_BATCHES for item in batch]
    if upto is not None:
        flat = flat[:upto]
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(flat)], "seq long, item long")
