"""Connected components of chains, stars and repeated links, and the work of finding them."""

import random

from salescope.llm import components as C


def made_up_links():
    """A chain in order, one in random order, a star, and a pair given twice with a link to itself."""
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    links = [(i, i + 1) for i in range(299)] + list(zip(shuffled, shuffled[1:])) + [(2500, i) for i in range(2000, 2300)]
    return links + [(-7, -9), (-9, -7), (-7, -7), (5000, 5000)]


def expected():
    found = {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1300)} | {i: 2000 for i in range(2000, 2300)}
    return found | {2500: 2000, -7: -9, -9: -9}


def test_components(spark):
    rows = C.components(spark.createDataFrame(made_up_links(), "a long, b long")).collect()
    assert len(rows) == len(expected()) and {r.node: r.component for r in rows} == expected()


def test_no_links(spark):
    assert C.components(spark.createDataFrame([(4, 4)], "a long, b long")).collect() == []


def test_rounds_get_smaller(spark, monkeypatch):
    links, stored = made_up_links(), []

    def counted(df, name, store=C.stored_table):
        table, folder = store(df, name)
        stored.append(table.count())
        return table, folder

    monkeypatch.setattr(C, "stored_table", counted)
    C.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sum(stored) < 7 * len(links)
