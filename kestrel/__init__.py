"""kestrel: batch and streaming analytics on Spark DataFrames.

The library covers item-to-item film recommendations, rating statistics,
badge-log attendance reports, staff and customer reports, word
frequencies, graph degree and reachability, and reproducible train/test
splits.  Every operator is a function from DataFrames to a lazy
DataFrame built from Spark's built-in expressions; readers and writers
live in :mod:`kestrel.sources`, column helpers in :mod:`kestrel.functions`,
the operators in :mod:`kestrel.operators`, runnable end-to-end queries over
a folder of tables in :mod:`kestrel.plans` and the incremental versions in
:mod:`kestrel.streaming`.
"""

__version__ = "0.1.0"
