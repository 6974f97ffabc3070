"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the input tables
under ``data_dir`` and returns its result as a DataFrame; jobs that persist
results write them below the session's shared folder (see ``tessera.session``).
"""
