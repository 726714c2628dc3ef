"""fairlake: measure and correct the effect of an under-represented group on a classifier, in Spark.

A labelled table moves through three layers (bronze: raw and deduplicated, silver: cleaned, gold: numeric),
is profiled for group and label imbalance, resampled into biased and rebalanced variants, used to tune and
train MLlib random forests, and the scored rows are evaluated group by group. Every step is a DataFrame
transformation, so rows stay on the executors; only counts, fitted models and scores reach the driver.

Sub-packages:

* ``sources``    declared schemas for the raw deliveries and the layer catalog (namespaces, staged table swaps)
* ``functions``  column expressions: label repair and normalisation, exact flags, stable row hashes
* ``operators``  reusable table operators: cleaning, encoding, profiling, sampling, evaluation, training
* ``plans``      the census jobs built from the operators, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs that keep bronze and the monitors current as files arrive
"""

__version__ = "0.1.0"
