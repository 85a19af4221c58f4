"""funnelkit: ad-funnel reporting, traffic audits, identity matching and log streaming on Spark.

Every job is a composition of DataFrame, Spark SQL and Structured Streaming operations:

* ``sources``   readers and writers for the ad logs and the delimited exports
* ``functions`` column expressions shared by the jobs (time, splitting, hashing, validation)
* ``operators`` DataFrame-to-DataFrame building blocks (dedup, funnel joins, reports, audits, identities)
* ``plans``     end-to-end jobs that read tables, run operators and write results
* ``streaming`` Structured Streaming jobs over message logs

``python -m funnelkit <job>`` (or ``spark-submit funnelkit/__main__.py <job>``) runs the main jobs from the
command line.
"""

__version__ = "0.1.0"
