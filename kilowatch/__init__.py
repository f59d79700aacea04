"""kilowatch: meter-tampering analytics for utility billing data on Spark.

The package turns raw client and invoice extracts into per-client behavioural
features, fits and applies a gradient-boosted fraud classifier, and reports on
data quality, model quality and inspection priorities.  Every job is a
composition of DataFrame operations so that Catalyst plans it and the work
runs on the executors; only small fitted statistics reach the driver.

Layout:
  sources/    reading raw tables with their declared schemas, writing outputs
  functions/  column expressions: parsing, row measures, safe arithmetic
  operators/  DataFrame -> DataFrame building blocks (features, quantiles, ...)
  plans/      end-to-end jobs over a folder of input tables
  streaming/  incremental and Structured Streaming versions of the jobs
  jobs.py     every runnable job by name (``python -m kilowatch JOB DATA_DIR``)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
