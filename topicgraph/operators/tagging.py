"""Part-of-speech tags by context, for words that the dictionaries list with several tags.

How often one tag follows another is counted where both words have a single possible tag. Each document then
gets the tags with the highest sum, over neighbouring tokens, of the logarithm of that frequency.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.functions.text import java_trim
from topicgraph.operators.dictionary import USER_DEFINE_TAG
from topicgraph.operators.segment import token_tags
from topicgraph.session import cut_lineage


def possible_tags(parsed: DataFrame) -> DataFrame:
    """word, tags: all tags that any usable line of ``parsed`` gives a word, replaced lines included, in order.

    An empty tag and the one of lines without a tag count only for words that have no other.
    """
    tags = parsed.where("reason is null").groupBy("word").agg(F.sort_array(F.collect_set(java_trim("tag"))).alias("all"))
    real = F.filter("all", lambda t: ~t.isin("", USER_DEFINE_TAG))
    return tags.select("word", F.when(F.size(real) > 0, real).otherwise(F.col("all")).alias("tags"))


def with_possible_tags(tokens: DataFrame, dictionary: DataFrame, parsed: DataFrame) -> DataFrame:
    """doc_id, tokens: for each document its (pos, word, tags) in order.

    A word of ``tokens`` that no line of ``parsed`` has gets the tag of ``dictionary`` or of its kind.
    """
    plain = token_tags(tokens.select("word", "kind").distinct().select(F.lit(0).alias("doc_id"), F.lit(0).alias("pos"), "word", "kind"), dictionary)
    known = possible_tags(parsed)
    tags = plain.join(known, "word", "left").select("word", F.coalesce("tags", F.array("tag")).alias("tags"))
    joined = tokens.select("doc_id", "pos", "word").join(tags, "word", "left")
    token = F.struct("pos", "word", F.coalesce("tags", F.array(F.lit("w"))).alias("tags"))
    return cut_lineage(joined.groupBy("doc_id").agg(F.sort_array(F.collect_list(token)).alias("tokens")))


class TagSteps:
    """The worth of one tag after another, in millionths."""

    def __init__(self, counts: dict[tuple[str, str], int], tags: int):
        total: dict[str, int] = {}
        for (a, _), n in counts.items():
            total[a] = total.get(a, 0) + n
        worth = lambda n, a: round(1_000_000 * round(math.log((n + 1) / (total.get(a, 0) + tags)), 6))
        self.known = {(a, b): worth(n, a) for (a, b), n in counts.items()}
        self.other = {a: worth(0, a) for a in total}
        self.never = round(1_000_000 * round(-math.log(max(tags, 1)), 6))

    def worth(self, a: str, b: str) -> int:
        found = self.known.get((a, b))
        return self.other.get(a, self.never) if found is None else found

    def best(self, tags: Sequence[Sequence[str]]) -> list[str]:
        """One tag for each token; of equal sums, the one whose first differing tag comes first."""
        out: list[str] = []
        at = 0
        while at < len(tags):
            if len(tags[at]) == 1:
                out.append(tags[at][0])
                at += 1
                continue
            # Words with one tag cut the document into stretches that don't affect each other.
            end = at
            while end < len(tags) and len(tags[end]) > 1:
                end += 1
            after = {tags[end][0]: 0} if end < len(tags) else None
            rest = []
            for k in range(end - 1, at - 1, -1):
                after = {t: max(self.worth(t, u) + v for u, v in after.items()) if after else 0 for t in tags[k]}
                rest.append(after)
            for after in reversed(rest):
                sums = {t: v + (self.worth(out[-1], t) if out else 0) for t, v in after.items()}
                most = max(sums.values())
                out.append(min(t for t, v in sums.items() if v == most))
            at = end
        return out


def count_steps(tagged: DataFrame) -> TagSteps:
    """How often tags follow each other in ``tagged``, the result of :func:`with_possible_tags`; a row for each pair of tags reaches the driver."""
    tags = F.transform("tokens", lambda t: F.when(F.size(t["tags"]) == 1, F.element_at(t["tags"], 1)))
    size = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = tagged.select(tags.alias("t")).select(F.explode(F.arrays_zip(F.slice("t", 1, size).alias("a"), F.slice("t", 2, size).alias("b"))).alias("p"))
    counts = pairs.select("p.*").where("a is not null and b is not null").groupBy("a", "b").count().collect()
    tag = tagged.select(F.explode(F.flatten(F.transform("tokens", lambda t: t["tags"]))).alias("tag"))
    return TagSteps({(r["a"], r["b"]): r["count"] for r in counts}, tag.distinct().count())


def tags_by_context(tagged: DataFrame) -> DataFrame:
    """doc_id, pos, word, tag from the result of :func:`with_possible_tags`."""
    shared = tagged.sparkSession.sparkContext.broadcast(count_steps(tagged))

    @F.pandas_udf("array<string>")
    def choose(tags: pd.Series) -> pd.Series:
        return tags.map(shared.value.best)

    chosen = choose.asNondeterministic()(F.transform("tokens", lambda t: t["tags"]))
    rows = tagged.select("doc_id", "tokens", chosen.alias("chosen")).select("doc_id", F.explode(F.arrays_zip("tokens", "chosen")).alias("x"))
    return rows.select("doc_id", "x.tokens.pos", "x.tokens.word", F.col("x.chosen").alias("tag"))
