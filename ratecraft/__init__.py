"""ratecraft: rating analytics on Spark DataFrames.

Loads rating logs and movie catalogues (typed tables, raw text exports or zip
archives), validates and enriches them, makes repeatable warm stratified
train / test / validation folds, fits explainable additive effect models and
compares them by RMSE.  Every step is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
