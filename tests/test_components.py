"""Connected components over several rounds."""

from trianglekit.operators import components


def test_components_shrink_in_every_round(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW", 1000)
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 3000)] + [(-5, -7), (9000, 9000)], "x long, y long")
    once = components._contracted(links, components._merged_nodes(links, 0))
    assert once.count() < 0.8 * 3000
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 3001)} | {-5: -7, -7: -7}
