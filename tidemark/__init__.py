"""tidemark: Spark-native preparation, forecasting and evaluation of irregular time series.

Irregular multivariate series (ICU charts, body sensors, climate stations) are kept in a long
``observations`` layout, one row per observed (entity, time, variable) cell, so that every step
is an ordinary DataFrame job: parsing and merging raw exports, splitting entities, fitting and
applying scalers, cutting sliding samples and time patches, summarising chart tables, scoring
forecasts and classifiers, and training models whose heavy lifting runs on executors.
"""

__all__ = ["session"]
