"""Text operators that turn a raw document collection into training data.

Every operator takes DataFrames and column names, works on whole texts of the whole table, and keeps
only bounded state outside Spark: vocabulary files, fitted models and histograms of fixed size.
"""
