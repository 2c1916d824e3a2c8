"""casaflow: a Spark-native house-price pipeline.

Collect paginated listing pages, land and clean sold listings, derive
modelling features, split, impute, drop outliers, scale, fit and tune
regressors, score them and keep a champion model. Every step is a
DataFrame job or a Spark ML stage; only model-sized state (statistics,
histograms, weights, trial scores) ever reaches the driver.
"""

__version__ = "0.1.0"
