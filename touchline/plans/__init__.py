"""Jobs and reports, grouped by domain.

Each entry point takes ``(spark, sf_dir)``, reads the tables in ``sf_dir`` and returns its result. Jobs that write
output also have a companion function that takes the inputs and the output folder as arguments.
"""
