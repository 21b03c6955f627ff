from tillroll.llm.components import connected_components


def test_chains_rings_and_odd_links_get_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(10, 14)]
    ring = [(50, 43), (43, 47), (47, 50), (47, 43)]
    odd = [(7, 7), (None, 3), (5, None), (2, 1), (1, 2)]
    links = spark.createDataFrame(chain + ring + odd, "a long, b long")
    found = sorted(tuple(row) for row in connected_components(links).collect())
    assert found == [(2, 1), *[(i, 10) for i in range(11, 15)], (47, 43), (50, 43)]


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
