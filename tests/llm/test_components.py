"""Connected components of made-up graphs, also when their links lie in many partitions."""

import numpy as np

from regatta.llm.components import connected_components


def test_components_equal_a_direct_search(spark):
    draw = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 900, (500, 2))] + [(i, i + 1) for i in range(2000, 2300)] + [(5000, 5000)]
    label = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in range(400):
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    for parts in (1, 40):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(parts == 1).lower())
        frame = spark.createDataFrame(links, "a long, b long").repartition(parts)
        found = {r.id: r.component for r in connected_components(frame).collect()}
        assert found == {x: c for x, c in label.items() if x != c}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
