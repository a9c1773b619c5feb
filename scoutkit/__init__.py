"""scoutkit: feature engineering, resampling and model evaluation on Spark DataFrames.

Three workloads sit on a shared set of DataFrame operators:

* matchups   - box scores -> team profiles -> pairwise features -> win probabilities
* sensors    - motion readings -> per-series features -> surface class
* water      - profile, repair and round-trip a wide numeric table

Every public job is a plain function of ``(spark, data_dir)`` that returns a
DataFrame; operators are ``DataFrame -> DataFrame`` or ``Column -> Column``.
"""

__version__ = "0.1.0"
