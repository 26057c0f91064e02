"""Cohort analytics on clinical event feeds, built on Spark DataFrames.

The package turns raw encounter, diagnosis, lab and medication feeds into
typed event tables, labels every patient as a type 2 diabetes case, control
or other by configurable rules, builds per-patient feature vectors, clusters
them with Spark ML and scores the clusters against the labels.

Layout:

* ``functions``  column expressions (name normalisation, number and time parsing)
* ``sources``    raw feed readers, criteria presets, allow-lists, delimited files
* ``operators``  DataFrame-to-DataFrame building blocks (events, phenotype,
  features, vectors, metrics, clustering, data quality)
* ``plans``      whole jobs over a folder of tables, one function per query
* ``streaming``  Structured Streaming versions of the load and refresh jobs
"""

__version__ = "0.1.0"
