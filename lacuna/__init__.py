"""lacuna: learning from incomplete and noisy clinical tables on Spark.

The package assembles and cleans entity tables from relational sources,
prepares them for learning (flags, imputation, scaling, encoding, splits),
degrades them reproducibly with missing values or noise, fits and scores
networks whose weights adapt to each row's data quality next to MLlib
baselines, and measures how well each model holds up with exact ROC and
precision-recall metrics and bootstrap replicates.

Every operator is a function from DataFrames to a DataFrame; nothing but
small statistics, vocabularies and model weights reaches the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
