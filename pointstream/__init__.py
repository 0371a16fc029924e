"""Distance outliers, k-center clustering and frequent items as Spark jobs.

Every operator is a function from DataFrames to a DataFrame.  Nothing is
collected to the driver except scalars and the K centers of a traversal.

Subpackages:

* ``functions`` -- Column expressions: number grammars, grid cells,
  distances, seeded hashing, distributed row numbering.
* ``sources``   -- turn raw tables (pickups, uploaded coordinate files,
  vectors, the item micro-batch log) into clean point and item sets,
  with quarantine tables for what is rejected.
* ``operators`` -- grid and exact outliers, k-center, frequent items.
* ``plans``     -- reports and end-to-end jobs built from the operators.
* ``streaming`` -- Structured Streaming forms of the item jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
