"""Feature preparation and regression models.

Models are trained on statistics that Spark aggregates map-side: means and co-moments for linear models, and
histograms for boosted trees. This lets any number of folds, periods, penalties or trials share the same scans.
"""
