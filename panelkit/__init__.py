"""panelkit: DataFrame operators and Spark ML stages for entity x time panels.

The library ingests raw panel feeds and dimension tables, repairs and joins
them, derives features and labels, validates models by group, fits linear,
boosted-tree and support-vector regressors, and evaluates and explains them.
Everything runs as Spark DataFrame plans; only statistics and model parameters
ever reach the Spark driver.
"""

__version__ = "0.1.0"
