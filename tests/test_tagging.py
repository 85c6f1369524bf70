import itertools
import math
import random
from collections import Counter

from topicgraph.operators import dictionary as D
from topicgraph.operators import segment as SG
from topicgraph.operators import tagging as G


def plain(steps, tags):
    """The best tags by trying all."""
    value = lambda path: sum(steps.worth(a, b) for a, b in zip(path, path[1:]))
    return list(min(itertools.product(*tags), key=lambda p: (-value(p), p)))


def test_best_tags_equal_a_search_over_all():
    rng = random.Random(2)
    for _ in range(60):
        steps = G.TagSteps({(a, b): rng.randrange(3) for a in "nvxa" for b in "nvx" if rng.random() < 0.6}, 5)
        tags = [sorted(rng.sample("nvxa", rng.choice([1, 1, 2, 3]))) for _ in range(rng.randint(1, 6))]
        assert steps.best(tags) == plain(steps, tags)
    assert G.TagSteps({("n", "v"): 3}, 4).worth("n", "v") == round(1e6 * math.log(4 / 7))


def test_a_word_with_two_tags_gets_the_fitting_one(spark):
    lines = [("研究", "v", 9), ("研究", "n", 9), ("我们", "r", 9), ("他们", "r", 9), ("喜欢", "v", 9), ("的", "u", 9), ("历史", "n", 9), ("词", "", 1), ("词", "userDefine", 1)]
    parsed = spark.createDataFrame([("d", 0, i, "", *x, None) for i, x in enumerate(lines)], "dict_name string, layer int, line_no long, line string, word string, tag string, freq long, reason string")
    merged = D.merge_dictionaries(parsed)
    texts = ["我们喜欢历史", "他们喜欢历史", "我们喜欢的历史", "他们的历史", "我们研究历史", "他们的研究", "词", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = SG.segment(docs, merged, "precise")
    rows = G.tags_by_context(G.with_possible_tags(tokens, merged, parsed)).collect()
    got = {(r.doc_id, r.word): r.tag for r in rows}
    assert got[4, "研究"] == "v" and got[5, "研究"] == "n"
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in tokens.collect())
    assert got[6, "词"] in ("", "userDefine")
