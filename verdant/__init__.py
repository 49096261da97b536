"""verdant: a Spark-native evergreen web-page classifier.

The library turns raw judged and crawled web pages into validated, one-hot
encoded and standardised feature vectors, splits them repeatably, fits a
binary logistic regression by mini-batch gradient descent, tunes it on a
parameter grid, evaluates it by area under the ROC curve and scores crawled
pages in bulk or as a stream.  Every step is a DataFrame operator, so the
work is planned by Catalyst and runs on the cluster; only model parameters
(the category dictionary, the feature statistics and the weights) ever
reach the Spark driver.
"""

from verdant.schema import FEATURES, GRID_FRACTIONS, GRID_ITERATIONS, GRID_STEPS

__all__ = ["FEATURES", "GRID_ITERATIONS", "GRID_STEPS", "GRID_FRACTIONS"]
