import pytest

#: Odd rows, made up for the tests: null, empty and blank texts, a null id, a repeated row, a very
#: long text and words beside unusual white space.
PLAIN = " ".join(f"word{i} the of and plain" for i in range(40))
ROWS = [
    (1, PLAIN, "a", 7), (2, PLAIN, "a", 7), (3, PLAIN.replace("word7 ", "other "), "b", 7), (4, None, "b", 7),
    (5, "", None, 7), (6, " \n\t ", "b", 7), (None, "a text without an id", None, 7), (7, "x  y  z <|endoftext|>\n\n  end ", "c", 7),
    (8, "long " * 30_000, "c", 7), (9, "some other words stand here", "a", 7), (9, "some other words stand here", "a", 7),
]


@pytest.fixture(scope="session")
def odd(spark):
    """The rows above, with a column whose name the operators use themselves."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, score long")


@pytest.fixture(scope="session")
def nothing(spark, odd):
    return spark.createDataFrame([], odd.schema)
