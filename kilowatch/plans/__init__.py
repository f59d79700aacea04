"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
input tables and returns a DataFrame; jobs that persist results write them
below the shared work folder (``kilowatch.session.job_dir``)."""
