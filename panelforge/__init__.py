"""panelforge: DataFrame operators and pyspark.ml stages for entity histories.

An entity history is a table with one row per entity and date (customer
statements, orders, events).  panelforge cleans noisy columns, summarises each
history into one wide feature row, fits encoders, clusters and projections,
selects features, cross-validates classifiers, scores them with a weighted
ranking metric, blends predictions and profiles the data, all as Spark jobs.
"""

__version__ = "0.1.0"
