"""mediaspend: weekly advertising spend and paid-search reporting on Spark.

The package turns ad-server delivery, third-party verification counts and
media plans into weekly spend per supplier, prices every plan line by its
cost method, and reports paid-search cost per click by tactic and account.
Every job is a composition of DataFrame operations, so one run serves all
advertisers and all weeks and scales with the cluster.

Layout:

* ``functions``  column expressions: weeks, date parsing, codes, exact sums
* ``sources``    table loading, raw report files, CSV and workbook I/O
* ``operators``  reusable DataFrame steps: delivery rollups, plan lines,
                 pricing, supplier spend, search rollups, top-k
* ``plans``      end-to-end queries, one function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming and incremental upkeep jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
