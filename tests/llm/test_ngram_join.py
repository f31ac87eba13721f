"""How sets of n-grams meet before they are compared."""

from feedmart.llm import ngram_join


def test_sets_meet_once_for_a_common_passage(spark):
    held = {1: range(100, 150), 2: range(100, 160), 3: range(140, 160), 4: range(200, 230)}
    tokens = spark.createDataFrame([(node, len(t), 0, token) for node, t in held.items() for token in t], "node long, n long, typical long, token long")
    met = {(r.token, r.node) for r in ngram_join.meeting_tokens(tokens).collect()}
    assert met == {(100, 1), (100, 2), (140, 1), (140, 2), (140, 3), (150, 2), (150, 3)}
