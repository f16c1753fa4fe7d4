"""rillet: batch and streaming event analytics on Spark DataFrames.

Every operator is a plain function from DataFrame to DataFrame, usable with
``df.transform``.  Jobs in :mod:`rillet.plans` read the source tables and
compose those operators; :mod:`rillet.streaming` runs the continuous forms.
"""

__version__ = "0.1.0"
