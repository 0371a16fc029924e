"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input
tables (``pickups``, ``coord_lines``, ``item_batches``, ``vectors``, each a
parquet table named ``<table>.parquet``), and returns the result DataFrame.
Parameters default to the service's standard settings and can be changed
by keyword.  Jobs that write side outputs (listings, quarantine tables) put
them under ``out_dir`` or, when it is not given, under a fresh folder below
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.operators import frequent as fq
from pointstream.operators import areas, arrivals, exchanged, grid, kcenter, pairs
from pointstream.plans import frequent as fplans
from pointstream.plans import kcenter as kplans
from pointstream.plans import outliers as oplans
from pointstream.session import materialize as write_once
from pointstream.session import scratch_path
from pointstream.sources import coord_files, items as item_src, pickups, vectors
from pointstream.sources.sinks import published, write_table
from pointstream.streaming import centers as center_stream
from pointstream.streaming import estimators, ingest

# Standard settings of the service.
PAIR_RADIUS = 0.001
OUTLIER_RADIUS = 0.02
MAX_NEIGHBORS = 10
LISTING_K = 5
CENTERS_K = 8
CORESET_GROUPS = 4
WIDE_PAIR_RADIUS = 1.0
WIDE_OUTLIER_RADIUS = 2.0
WIDE_MAX_NEIGHBORS = 5
WIDE_DIMS = 8
PHI = 0.07
EPSILON = 0.02
DELTA = 0.1
SEED = 42
PREFIX_N = 5_000_000
# Size of the log files that a stream takes at once if it can stop early: some five
# million items.
PREFIX_BYTES = 16_000_000


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- inputs

def pickup_point_table(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    pts = pickups.pickup_points(pickups.read_pickups(spark, _table(tables_dir, "pickups")))
    if materialize:
        pts = write_once(pts, "pickup_points")
    return pts


def item_table(spark: SparkSession, tables_dir: str, materialize: bool = True) -> DataFrame:
    """The numbered item stream; checkpointed by default because every item
    job reads it more than once (N, U and the estimators)."""
    batches = item_src.read_item_batches(spark, _table(tables_dir, "item_batches"))
    items = item_src.ingest_items(batches)
    if materialize:
        items = write_once(items, "items")
    return items


def _coord_lines(spark, tables_dir):
    return coord_files.read_coord_lines(spark, _table(tables_dir, "coord_lines"))


def _wide_points(spark, tables_dir, dims=WIDE_DIMS):
    pts = vectors.vector_points(vectors.read_vectors(spark, _table(tables_dir, "vectors")), dims)
    return vectors.expand_coords(pts, dims)


# ---------------------------------------------------------------- sources

def pickup_points(spark, tables_dir, out_dir=None):
    """Clean pickup points; the quarantine and the point table are written."""
    out_dir = out_dir or scratch_path(spark, "pickup_points")
    raw = pickups.read_pickups(spark, _table(tables_dir, "pickups"))
    write_table(pickups.pickup_rejects(raw), f"{out_dir}/rejects")
    return published(pickups.pickup_points(raw), f"{out_dir}/points")


def pickup_rejects(spark, tables_dir, out_dir=None):
    """Pickups with missing or non-finite coordinates, written as a quarantine table."""
    out_dir = out_dir or scratch_path(spark, "pickup_rejects")
    raw = pickups.read_pickups(spark, _table(tables_dir, "pickups"))
    return published(pickups.pickup_rejects(raw), f"{out_dir}/rejects")


def vector_points(spark, tables_dir, dims=WIDE_DIMS, out_dir=None):
    """Valid vectors; invalid ones are written to a quarantine table."""
    out_dir = out_dir or scratch_path(spark, "vector_points")
    raw = vectors.read_vectors(spark, _table(tables_dir, "vectors"))
    write_table(vectors.vector_rejects(raw, dims), f"{out_dir}/rejects")
    return published(vectors.vector_points(raw, dims), f"{out_dir}/points")


def vector_rejects(spark, tables_dir, dims=WIDE_DIMS):
    return vectors.vector_rejects(vectors.read_vectors(spark, _table(tables_dir, "vectors")), dims)


def _coord_job(spark, tables_dir, strict, name, out_dir):
    out_dir = out_dir or scratch_path(spark, name)
    lines = _coord_lines(spark, tables_dir)
    write_table(coord_files.coord_file_rejects(lines, strict), f"{out_dir}/rejected_files")
    return published(coord_files.coord_file_load(lines, strict), f"{out_dir}/points")


def coord_file_load(spark, tables_dir, out_dir=None):
    """Points of accepted files; rejected files are written beside them."""
    return _coord_job(spark, tables_dir, False, "coord_file_load", out_dir)


def coord_file_load_strict(spark, tables_dir, out_dir=None):
    """Points of files accepted by the strict two-field parser."""
    return _coord_job(spark, tables_dir, True, "coord_file_load_strict", out_dir)


def coord_file_rejects(spark, tables_dir, out_dir=None):
    out_dir = out_dir or scratch_path(spark, "coord_file_rejects")
    return published(coord_files.coord_file_rejects(_coord_lines(spark, tables_dir)),
                      f"{out_dir}/rejected_files")


def coord_file_rejects_strict(spark, tables_dir):
    return coord_files.coord_file_rejects(_coord_lines(spark, tables_dir), strict=True)


def item_ingest(spark, tables_dir):
    """The numbered items by the batch rule (the streaming job is
    ``item_ingest_stream``)."""
    return item_table(spark, tables_dir, materialize=False)


def item_line_rejects(spark, tables_dir):
    """The quarantine table written by the streaming ingest."""
    _, paths = _ingested(spark, tables_dir, "item_line_rejects")
    return ingest.ingested_rejects(spark, paths)


def stream_length_by_batch(spark, tables_dir):
    """The batch registry written by the streaming ingest: per batch its
    first arrival, valid and bad lines and the stream length after it."""
    _, paths = _ingested(spark, tables_dir, "stream_length_by_batch")
    return ingest.ingested_registry(spark, paths)


def item_stream_prefix(spark, tables_dir, n=PREFIX_N):
    """The first n items; the ingest stream stops once it has them."""
    _, paths = _ingested(spark, tables_dir, "item_stream_prefix", stop_after=n)
    return item_src.stream_prefix(ingest.ingested_items(spark, paths), n) \
        .select("seq", "item", "batch_id")


def item_stream_prefix_batches(spark, tables_dir, n=PREFIX_N):
    """The first n items rounded up to whole micro-batches."""
    _, paths = _ingested(spark, tables_dir, "item_stream_prefix_batches", stop_after=n)
    return item_src.stream_prefix(ingest.ingested_items(spark, paths), n, whole_batches=True) \
        .select("seq", "item", "batch_id")


# ---------------------------------------------------------------- grid outliers

def assign_cells(spark, tables_dir, radius=OUTLIER_RADIUS):
    return grid.assign_cells(pickup_point_table(spark, tables_dir), radius).select("id", "i", "j")


def cell_counts(spark, tables_dir, radius=OUTLIER_RADIUS):
    return grid.cell_counts(pickup_point_table(spark, tables_dir), radius)


def cell_neighborhoods(spark, tables_dir, radius=OUTLIER_RADIUS):
    return grid.cell_neighborhoods(grid.cell_counts(pickup_point_table(spark, tables_dir), radius))


def classify_cells(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return grid.classified_cells(pickup_point_table(spark, tables_dir), radius, max_neighbors) \
        .select("i", "j", "size", "n3", "n7", "status")


def approx_outliers(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return grid.approx_outliers(pickup_point_table(spark, tables_dir), radius, max_neighbors)


def approx_outlier_points(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return grid.approx_outlier_points(pickup_point_table(spark, tables_dir), radius,
                                      max_neighbors).select("id", "x", "y", "i", "j", "status")


def smallest_cells(spark, tables_dir, radius=OUTLIER_RADIUS, k=LISTING_K):
    return grid.smallest_cells(pickup_point_table(spark, tables_dir), radius, k)


# ---------------------------------------------------------------- exact outliers

def radius_pairs(spark, tables_dir, radius=PAIR_RADIUS):
    return pairs.radius_pairs(pickup_point_table(spark, tables_dir), radius)


def ball_sizes(spark, tables_dir, radius=PAIR_RADIUS):
    return pairs.ball_sizes(pickup_point_table(spark, tables_dir), radius) \
        .select("id", "ball_size")


def exact_outliers(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return pairs.exact_outliers(pickup_point_table(spark, tables_dir), radius, max_neighbors) \
        .select("id", "x", "y", "ball_size")


def exact_outlier_count(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return pairs.exact_outlier_count(pickup_point_table(spark, tables_dir), radius, max_neighbors)


def top_outliers(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS,
                 k=LISTING_K):
    return pairs.top_outliers(pickup_point_table(spark, tables_dir), radius, max_neighbors, k)


def outlier_report(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS,
                   k=LISTING_K, out_dir=None):
    pts = pickup_point_table(spark, tables_dir, materialize=True)
    out_dir = out_dir or scratch_path(spark, "outlier_report")
    return oplans.outlier_report(pts, radius, max_neighbors, k, out_dir)


def grid_precision_audit(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return oplans.grid_precision_audit(pickup_point_table(spark, tables_dir), radius,
                                       max_neighbors)


def outlier_report_by_day(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return oplans.outlier_report_by_day(pickup_point_table(spark, tables_dir, materialize=True),
                                        radius, max_neighbors)


def outlier_report_by_base(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    return oplans.outlier_report_by_base(pickup_point_table(spark, tables_dir, materialize=True),
                                         radius, max_neighbors)


def outliers_on_arrival(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    """Pickups that were outliers on the day they were loaded, and the day on
    which later loads cleared them."""
    points = pickups.loaded_points(pickups.read_pickups(spark, _table(tables_dir, "pickups")))
    return arrivals.outliers_on_arrival(write_once(points, "loaded_points"), radius, max_neighbors) \
        .select("id", "load_day", "x", "y", "ball_size", "cleared_on")


def uploads_far_from_pickups(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS):
    """Uploaded points with few known pickups around them: wrong or new places."""
    uploads = write_once(coord_files.coord_file_load(_coord_lines(spark, tables_dir)), "uploads")
    return arrivals.far_from_known(uploads, pickup_point_table(spark, tables_dir), radius, max_neighbors) \
        .select("id", "file_name", "line_no", "x", "y", "n_near")


def busy_areas(spark, tables_dir, radius=PAIR_RADIUS, max_neighbors=MAX_NEIGHBORS, out_dir=None):
    """Busy pickup areas of any shape; each dense pickup is written with its area."""
    out_dir = out_dir or scratch_path(spark, "busy_areas")
    points = pickup_point_table(spark, tables_dir, materialize=True)
    return areas.area_summary(published(areas.area_members(points, radius, max_neighbors), f"{out_dir}/members"))


def swapped_pickups(spark, tables_dir, radius=OUTLIER_RADIUS, factor=10):
    """Pickups whose latitude and longitude were probably exchanged."""
    return exchanged.exchanged_points(pickup_point_table(spark, tables_dir, materialize=True), radius, factor) \
        .select("id", "x", "y", "ball_size", "n_swapped")


def outlier_report_per_file(spark, tables_dir, radius=OUTLIER_RADIUS,
                            max_neighbors=MAX_NEIGHBORS):
    return oplans.outlier_report_per_file(_coord_lines(spark, tables_dir), radius, max_neighbors)


def outlier_job(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS,
                k=LISTING_K, out_dir=None):
    out_dir = out_dir or scratch_path(spark, "outlier_job")
    return oplans.outlier_job(_coord_lines(spark, tables_dir), radius, max_neighbors, k, out_dir)


def text_points_job(spark, paths, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS, k=LISTING_K,
                    out_dir=None):
    """The outlier program over plain coordinate text files at ``paths``."""
    return oplans.text_points_report(spark, paths, radius, max_neighbors, k,
                                     out_dir or scratch_path(spark, "text_points_job"))


def wide_radius_pairs(spark, tables_dir, radius=WIDE_PAIR_RADIUS):
    pts, names = _wide_points(spark, tables_dir)
    return pairs.radius_pairs(pts, radius, names)


def wide_exact_outliers(spark, tables_dir, radius=WIDE_OUTLIER_RADIUS,
                        max_neighbors=WIDE_MAX_NEIGHBORS):
    pts, names = _wide_points(spark, tables_dir)
    return pairs.exact_outliers(pts, radius, max_neighbors, names).select("id", "ball_size")


def wide_top_outliers(spark, tables_dir, radius=WIDE_OUTLIER_RADIUS,
                      max_neighbors=WIDE_MAX_NEIGHBORS, k=LISTING_K):
    pts, names = _wide_points(spark, tables_dir)
    return pairs.top_outliers(pts, radius, max_neighbors, k, names, columns=["id"])


# ---------------------------------------------------------------- k-center

def partition_points(spark, tables_dir, parts=CORESET_GROUPS):
    return kcenter.partition_points(pickup_point_table(spark, tables_dir), parts) \
        .select("id", "grp")


def farthest_first(spark, tables_dir, k=CENTERS_K):
    t = kcenter.farthest_first(pickup_point_table(spark, tables_dir), k)
    return t.centers.select("rank", "id", "x", "y", "gap")


def kcenter_radius_curve(spark, tables_dir, k=CENTERS_K):
    return kcenter.radius_curve(pickup_point_table(spark, tables_dir), k)


def kcenter_coreset(spark, tables_dir, k=CENTERS_K, parts=CORESET_GROUPS):
    return kcenter.kcenter_coreset(pickup_point_table(spark, tables_dir), k, parts)


def kcenter_centers(spark, tables_dir, k=CENTERS_K, parts=CORESET_GROUPS):
    return kcenter.kcenter_centers(pickup_point_table(spark, tables_dir), k, parts)


def _two_round_centers(spark, tables_dir, k, parts):
    pts = pickup_point_table(spark, tables_dir)
    return pts, kcenter.collect_centers(kcenter.kcenter_centers(pts, k, parts))


def nearest_center(spark, tables_dir, k=CENTERS_K, parts=CORESET_GROUPS):
    pts, centers = _two_round_centers(spark, tables_dir, k, parts)
    return kcenter.nearest_center(pts, centers)


def kcenter_radius(spark, tables_dir, k=CENTERS_K, parts=CORESET_GROUPS):
    pts, centers = _two_round_centers(spark, tables_dir, k, parts)
    return kcenter.kcenter_radius(pts, centers)


def kcenter_cluster_sizes(spark, tables_dir, k=CENTERS_K, parts=CORESET_GROUPS):
    pts, centers = _two_round_centers(spark, tables_dir, k, parts)
    return kcenter.kcenter_cluster_sizes(pts, centers)


def kcenter_outlier_report(spark, tables_dir, max_neighbors=MAX_NEIGHBORS, k=CENTERS_K,
                           parts=CORESET_GROUPS, out_dir=None):
    out_dir = out_dir or scratch_path(spark, "kcenter_outlier_report")
    pts = pickup_point_table(spark, tables_dir, materialize=True)
    return kplans.kcenter_outlier_report(pts, max_neighbors, k, parts,
                                         centers_out=f"{out_dir}/centers")


def kcenter_outlier_points(spark, tables_dir, max_neighbors=MAX_NEIGHBORS, k=CENTERS_K,
                           parts=CORESET_GROUPS):
    return kplans.kcenter_outlier_points(pickup_point_table(spark, tables_dir, materialize=True),
                                         max_neighbors, k, parts)


def kcenter_without_outliers(spark, tables_dir, radius=OUTLIER_RADIUS, max_neighbors=MAX_NEIGHBORS,
                             k=CENTERS_K, parts=CORESET_GROUPS, out_dir=None):
    """Centers for the pickups that are no outliers; the outliers are written."""
    out_dir = out_dir or scratch_path(spark, "kcenter_without_outliers")
    return kplans.kcenter_without_outliers(pickup_point_table(spark, tables_dir, materialize=True),
                                           radius, max_neighbors, k, parts, out_dir)


def kcenter_stream_job(spark, tables_dir, k=CENTERS_K, out_dir=None, max_files_per_trigger=None):
    """Centers kept while pickups load, and a reach that covers every pickup so far.
    Called again with the same ``out_dir``, it goes on with what has loaded since."""
    return center_stream.run_centers(spark, f"{tables_dir.rstrip('/')}/pickups*.parquet",
                                     out_dir or scratch_path(spark, "kcenter_stream_job"), k,
                                     max_files_per_trigger)


def kcenter_radius_per_file(spark, tables_dir, k=CENTERS_K):
    return kplans.kcenter_radius_per_file(_coord_lines(spark, tables_dir), k)


def kcenter_outlier_job(spark, tables_dir, max_neighbors=MAX_NEIGHBORS, k=CENTERS_K,
                        parts=CORESET_GROUPS, out_dir=None):
    out_dir = out_dir or scratch_path(spark, "kcenter_outlier_job")
    return kplans.kcenter_outlier_job(_coord_lines(spark, tables_dir), max_neighbors, k, parts,
                                      out_dir)


# ---------------------------------------------------------------- frequent items

def item_counts(spark, tables_dir):
    return fq.item_counts(item_table(spark, tables_dir, False))


def frequent_items(spark, tables_dir, phi=PHI):
    return fq.frequent_items(fq.item_counts(item_table(spark, tables_dir)), phi)


def frequent_items_length(spark, tables_dir, phi=PHI):
    return fq.frequent_items(fq.item_counts(item_table(spark, tables_dir)), phi, basis="length")


def reservoir_sample(spark, tables_dir, phi=PHI, seed=SEED):
    return fq.reservoir_sample(item_table(spark, tables_dir, False), fq.sample_size(phi), seed)


def reservoir_items(spark, tables_dir, phi=PHI, seed=SEED):
    return fq.reservoir_items(reservoir_sample(spark, tables_dir, phi, seed))


def reservoir_by_batch(spark, tables_dir, phi=PHI, seed=SEED):
    """The reservoir as a batch-at-a-time consumer keeps it: replacement odds
    use the stream length at the end of each micro-batch."""
    batches = item_src.read_item_batches(spark, _table(tables_dir, "item_batches"))
    items = item_table(spark, tables_dir)
    lengths = item_src.stream_length_by_batch(batches)
    return fq.reservoir_by_batch(items, lengths, fq.sample_size(phi), seed)


def sticky_sample(spark, tables_dir, phi=PHI, epsilon=EPSILON, delta=DELTA, seed=SEED):
    return fq.sticky_sample(item_table(spark, tables_dir), phi, epsilon, delta, seed)


def sticky_table(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    return fq.sticky_table(item_table(spark, tables_dir), phi, epsilon, "lt")


def sticky_table_le(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    return fq.sticky_table(item_table(spark, tables_dir), phi, epsilon, "le")


def sticky_table_by_day(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    """The pruned count table of each UTC day, each day its own stream."""
    batches = item_src.read_item_batches(spark, _table(tables_dir, "item_batches"))
    return fq.sticky_table(write_once(item_src.items_by_day(batches), "items_by_day"), phi, epsilon,
                           group=["day"])


def frequent_item_spells(spark, tables_dir, phi=PHI):
    """When items are frequent: their runs of consecutive frequent hours."""
    batches = item_src.read_item_batches(spark, _table(tables_dir, "item_batches"))
    return fq.frequent_spells(item_src.items_by_hour(batches), phi)


def sticky_frequent_items(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    items = item_table(spark, tables_dir)
    return fq.sticky_frequent_items(fq.sticky_table(items, phi, epsilon), items, epsilon)


def sticky_frequent_items_paper(spark, tables_dir, phi=PHI, epsilon=EPSILON, delta=DELTA,
                                seed=SEED):
    items = item_table(spark, tables_dir)
    sample = fq.sticky_sample(items, phi, epsilon, delta, seed)
    return fq.sticky_frequent_items_paper(sample, items, phi, epsilon)


def sticky_heavy_items(spark, tables_dir, phi=PHI, epsilon=EPSILON, delta=DELTA, seed=SEED):
    """Heavy items by the coin-admitted sticky sample and the published
    threshold: with probability 1 - delta every item of count >= phi*N is
    reported, none below (phi - eps)*N, and each estimate undercounts by
    less than eps*N."""
    return sticky_frequent_items_paper(spark, tables_dir, phi, epsilon, delta, seed) \
        .select("item", F.col("cnt").alias("est"))


def flag_by_support(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    items = item_table(spark, tables_dir)
    est = fq.sticky_frequent_items(fq.sticky_table(items, phi, epsilon), items, epsilon)
    return fq.flag_by_support(est, fq.stream_length(items), phi, epsilon) \
        .select("item", "cnt", "sign")


def label_estimates(spark, tables_dir, phi=PHI, epsilon=EPSILON):
    items = item_table(spark, tables_dir)
    est = fq.sticky_frequent_items(fq.sticky_table(items, phi, epsilon), items, epsilon)
    truth = fq.frequent_items(fq.item_counts(items), phi)
    return fq.label_estimates(est, truth)


def estimator_sizes(spark, tables_dir, phi=PHI, epsilon=EPSILON, seed=SEED):
    return fplans.estimator_sizes(item_table(spark, tables_dir), phi, epsilon, seed)


def estimator_accuracy(spark, tables_dir, phi=PHI, epsilon=EPSILON, seed=SEED):
    return fplans.estimator_accuracy(item_table(spark, tables_dir), phi, epsilon, seed)


def _first_items(items, n):
    """The first n items, or all of them without n."""
    return items if n is None else item_src.stream_prefix(items, n)


def frequent_items_report(spark, tables_dir, n=None, phi=PHI, epsilon=EPSILON, seed=SEED):
    """All three estimators over the whole stream, or over its first n items."""
    return fplans.frequent_items_report(_first_items(item_table(spark, tables_dir), n),
                                        phi, epsilon, seed)



# ---------------------------------------------------------------- streams

def _item_log(tables_dir: str) -> str:
    """Files of the item log read as a stream: the table itself and any files
    appended next to it as ``item_batches*.parquet``."""
    return f"{tables_dir.rstrip('/')}/item_batches*.parquet"


def _stream_paths(spark, name, out_dir):
    return ingest.IngestPaths(out_dir or scratch_path(spark, name))


def item_ingest_stream(spark, tables_dir, out_dir=None, max_files_per_trigger=None):
    """The numbered items, ingested as a stream from the item log (rejects and
    the batch registry are written beside them)."""
    paths = ingest.run_item_ingest(spark, _item_log(tables_dir),
                                   _stream_paths(spark, "item_ingest", out_dir).root,
                                   max_files_per_trigger)
    return ingest.ingested_items(spark, paths)


def _ingested(spark, tables_dir, name, stop_after=None, out_dir=None):
    root = out_dir or scratch_path(spark, name)
    # Only between micro-batches can the stream stop, so these take a part of the log each.
    paths = ingest.run_item_ingest(spark, _item_log(tables_dir), f"{root}/ingest",
                                   max_bytes_per_trigger=None if stop_after is None else PREFIX_BYTES,
                                   stop_after=stop_after)
    return root, paths


# Called again with the same ``out_dir``, these jobs go on with what has arrived since.

def item_counts_stream(spark, tables_dir, out_dir=None):
    root, paths = _ingested(spark, tables_dir, "item_counts_stream", out_dir=out_dir)
    return estimators.run_item_counts(spark, paths.items, f"{root}/counts")


def reservoir_stream(spark, tables_dir, phi=PHI, seed=SEED, out_dir=None):
    root, paths = _ingested(spark, tables_dir, "reservoir_stream", out_dir=out_dir)
    return estimators.run_reservoir(spark, paths.items, f"{root}/reservoir", fq.sample_size(phi), seed)


def sticky_table_stream(spark, tables_dir, phi=PHI, epsilon=EPSILON, out_dir=None):
    root, paths = _ingested(spark, tables_dir, "sticky_table_stream", out_dir=out_dir)
    return estimators.run_sticky_table(spark, paths.items, f"{root}/sticky", phi, epsilon, "lt")


def sticky_sample_stream(spark, tables_dir, phi=PHI, epsilon=EPSILON, delta=DELTA, seed=SEED,
                         out_dir=None):
    root, paths = _ingested(spark, tables_dir, "sticky_sample_stream", out_dir=out_dir)
    return estimators.run_sticky_sample(spark, paths.items, f"{root}/sample", phi, epsilon, delta, seed)


def frequent_items_job(spark, tables_dir, n=None, phi=PHI, epsilon=EPSILON, seed=SEED,
                       out_dir=None):
    """The frequent-items program: stream the whole log, or until n items
    are taken, then label the exact, reservoir and sticky estimates.
    Writes the labelled report and the summary sizes under ``out_dir``."""
    root, paths = _ingested(spark, tables_dir, "frequent_items_job", n, out_dir)
    prefix = _first_items(ingest.ingested_items(spark, paths), n)
    estimates = fplans.Estimates(prefix, phi, epsilon, seed)
    write_table(fplans.sizes(estimates), f"{root}/sizes")
    return published(fplans.labelled(estimates), f"{root}/report")


def sticky_stream_job(spark, tables_dir, n=None, phi=PHI, epsilon=EPSILON, out_dir=None):
    """The stand-alone sticky-sampling program: stream all items, or the first n, into
    a pruned count table (drop at or below (phi - eps) * t), report the items
    above eps * N marked by support, and write the table size beside them."""
    root, paths = _ingested(spark, tables_dir, "sticky_stream_job", n, out_dir)
    table = estimators.run_sticky_table(spark, paths.items, f"{root}/sticky", phi, epsilon, "le",
                                        max_seq=n)
    table = published(table, f"{root}/table")
    prefix = _first_items(ingest.ingested_items(spark, paths), n)
    big_n = fq.stream_length(prefix)
    est = table.where(F.col("cnt") > F.lit(float(epsilon)) * big_n.cast("double"))
    report = fq.flag_by_support(est, big_n, phi, epsilon).select("item", "cnt", "sign")
    write_table(table.select(F.count(F.lit(1)).alias("table_size")), f"{root}/table_size")
    return published(report, f"{root}/report")


def text_stream_job(spark, source, phi=PHI, epsilon=EPSILON, seed=SEED, out_dir=None):
    """The frequent-items program over text files with one integer a line, found
    anywhere below the folder ``source``."""
    return fplans.text_stream_report(spark, source, phi, epsilon, seed,
                                     out_dir or scratch_path(spark, "text_stream_job"))
