"""Graph operators: lazy functions from DataFrames to DataFrames.

Every operator takes ``by``, the scope columns that identify a graph (``()`` for
one graph, ``("path",)`` or ``("graph_id",)`` for many graphs in one job), and
keeps those columns in every join and grouping key, so graphs stay apart even
when they share labels.
"""
