"""Stories: the topics of a day that belong together because their words are close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators.neighbours import nearest_words
from topicgraph.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to the least node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    links = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component: the least node that can be reached from each node of ``links`` (a, b), over any number of links.

    Alternates between the large and small stars of Kiveris and others (2014), so the number of rounds grows
    with the logarithm of the longest path. A component's least node itself has no row.
    """
    a, b = F.col("a"), F.col("b")
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        checksum = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == state:
            return links.select(a.alias("node"), b.alias("component"))
        state, links = checksum, cut_lineage(_stars(links))


def daily_stories(seeds: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """day, word, weight, story, story_weight for each of ``seeds`` (day, word, weight).

    Two seeds of a day are linked if one is among the other's ``k`` nearest words, and a story has all seeds that links connect.
    It is named after its word with the highest weight; of equal ones, the first.
    """
    seeds = cut_lineage(seeds.select("day", "word", "weight"))
    near = nearest_words(seeds, vectors, k).select("word", "neighbour")
    other = seeds.select("day", F.col("word").alias("neighbour"))
    links = seeds.join(near, "word").join(other, ["day", "neighbour"], "left_semi").select(
        F.struct("day", "word").alias("a"), F.struct("day", F.col("neighbour").alias("word")).alias("b")
    )
    found = components(links).select("node.day", "node.word", F.col("component.word").alias("part"))
    parted = seeds.join(found, ["day", "word"], "left").withColumn("part", F.coalesce("part", "word"))
    heaviest = F.min(F.struct((-F.col("weight")).alias("order"), "word"))["word"]
    stories = parted.groupBy("day", "part").agg(heaviest.alias("story"), F.sum("weight").alias("story_weight"))
    return parted.join(stories, ["day", "part"]).select("day", "word", "weight", "story", "story_weight")
