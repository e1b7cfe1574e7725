"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``. Rerunning a job with the same directory overwrites or resumes
the existing output.
"""
