"""Whole jobs over one folder of tables.

Every public function here takes ``(spark, data_dir)``, where ``data_dir``
holds the feeds as ``<name>.parquet`` tables, and returns a DataFrame. Jobs
that persist tables write them under the session's shared workspace (see
:mod:`cohort_engine.storage`) and return what they wrote.
"""
