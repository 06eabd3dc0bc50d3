"""panelforge: Spark-native preparation and analysis of panel data.

A panel table holds one row per entity per period, here one row per customer per
calendar month of a credit-score extract.  The package offers:

* ``functions``  - scalar Column expressions: text scrubbing, number parsing,
  half-to-even rounding, duration and month parsing, label codes.
* ``operators``  - table operators: per-entity mode/median imputation, forward,
  backward and table-wide fills, linear interpolation, latest-row selection,
  domain splits, profiling aggregates, connected components.  Every per-entity
  operator splits an entity's rows into bounded arrival blocks, so one huge
  entity never lands in a single task.
* ``sources``    - raw extract readers, layer writers/readers and publishing.
* ``plans``      - the credit-panel jobs composed from the operators.
* ``streaming``  - Structured Streaming jobs over the correction feed and
  landing extract files.
"""

__version__ = "0.1.0"
