"""trialworks: controlled-experiment analytics as Spark DataFrame jobs.

The package turns unit-level experiment records into readouts: it loads and
cleans a lender's loan file, assigns units to control and treatment with a
reproducible stratified split, stages and enriches the experiment table,
checks data quality and reports lift, a pooled two-proportion z-test, an
interval, a guardrail and a ship decision, overall or per segment.

Layout:

* ``functions``  column expressions (number parsing, tiers, hashing, normal tail)
* ``sources``    readers and writers (tables, gzip CSV, committed layers)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      the jobs that chain operators over the input tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
