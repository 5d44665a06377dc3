"""Triangle analytics on large undirected graphs, written as lazy Spark DataFrame jobs.

Graphs arrive as edge-list text (one ``src,dst`` per line) or as any DataFrame of
edges.  The library cleans them into simple undirected graphs, builds adjacency,
wedges and degree statistics, and lists or counts triangles for one graph, for a
graph spread over many files, or for many independent graphs in one job.

Subpackages:

* ``functions`` - column expressions (line stripping, edge parsing, label looks).
* ``sources``   - table and text readers, argument resolution, snapshot tables.
* ``operators`` - DataFrame-to-DataFrame graph operators (edges, adjacency,
  triangles, metrics, truss, components, link prediction, estimates).
* ``plans``     - end-to-end jobs over the edge-list corpus, submitted runs and
  the edge feed.
* ``streaming`` - Structured Streaming jobs over the edge feed and arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
