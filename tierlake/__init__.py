"""tierlake: a Spark-native zone pipeline for a neighbourhood panel.

Raw income CSV files, a density JSON array and a nested price JSON Lines feed are landed,
cleaned into year-partitioned tables, joined into a labelled panel (price tier per
neighbourhood and year), checked against a data contract, and used to tune, compare, save and
reload Spark ML classifiers.  Every step is a function from DataFrames to a DataFrame; the
composite jobs live in :mod:`tierlake.plans`.
"""

__version__ = "0.1.0"
