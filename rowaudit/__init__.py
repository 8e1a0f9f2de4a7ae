"""rowaudit: profile, clean and audit tables with Spark DataFrames.

The package is organised by what each part does:

* ``sources``   - declared schemas of the seven referral tables, loaders, CSV sinks.
* ``functions`` - Column-level helpers (null tokens, flag parsing, title case, time zones).
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, rollup, lookups, rules,
  gap-free numbering, profiling, graph iterations, bursts, upserts).
* ``plans``     - the jobs built from them: the referral audit, profiling, data-quality
  checks, reporting and network analysis.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
