"""ratecraft: rating analytics and rating prediction as Spark DataFrame jobs.

The package loads rating dumps, raw rating files and item catalogues, cleans
and enriches them, draws reproducible stratified holdouts, profiles the data
and fits regularised additive-effects models whose shrinkage penalty is tuned
in one pass over a grid.

Layout:

* ``sources``   - readers and writers for Parquet tables and ``::`` text files.
* ``functions`` - column expressions (validity rules, release year, week
  rounding, Student-t quantiles, histogram bins).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - whole jobs: read the tables of a folder, run, write results.
* ``streaming`` - Structured Streaming jobs over the rating feed and
  arriving rating files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
