import random

from topicgraph.operators.trie import Trie, characters


def test_all_words_are_found():
    rng = random.Random(7)
    words = sorted({"".join(rng.choice("天地玄𠀀") for _ in range(rng.choice([1, 2, 3, 5]))) for _ in range(60)})
    text = "".join(rng.choice("天地玄𠀀x") for _ in range(500))
    found = Trie(words).find(characters(text))
    want = [(i, len(w), k) for i in range(len(text)) for k, w in enumerate(words) if text.startswith(w, i)]
    assert sorted(want, key=lambda x: x[:2]) == list(zip(*(x.tolist() for x in found), strict=True))
    assert [len(x) for x in Trie([]).find(characters("天"))] == [len(x) for x in Trie(["天"]).find(characters(""))] == [0, 0, 0]


def test_a_long_word_has_one_node_a_character():
    trie = Trie(["天" * 50_000, "天地"])
    assert len(trie.edges) == 50_001
    assert [x.tolist() for x in trie.find(characters("天天地"))] == [[1], [2], [1]]
