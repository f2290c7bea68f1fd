"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, class) for every id in the links (a, b); the class is the smallest id that can be reached.

    Every node takes the smallest class among its neighbours' and then the class of
    its class, so that long chains shorten by half in each round.
    """
    links = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    classes = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("class")).withColumnRenamed("a", "id"))
    while True:
        beside = (links.join(classes, links["b"] == classes["id"]).groupBy("a").agg(F.min("class").alias("beside")))
        near = (classes.join(beside, classes["id"] == beside["a"])
                .select("id", F.col("class").alias("was"), F.least("class", "beside").alias("class")))
        of_class = classes.select(F.col("id").alias("class"), F.col("class").alias("further"))
        moved = materialize(near.join(of_class, "class", "left")
                            .select("id", "was", F.least("class", "further").alias("class")))
        classes = moved.select("id", "class")
        if moved.where("class != was").isEmpty():
            return classes
