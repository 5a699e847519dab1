"""Frequent itemset mining over the method codes of each incident.

Itemsets grow one code at a time, and only frequent ones are extended (Apriori; Agrawal and Srikant,
1994). This avoids enumerating millions of subsets for an incident with a hundred codes. MLlib's FP-growth has
no limit on itemset size and would not finish if that incident's codes were a frequent itemset.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, checkpoint, store
from blotter.sources import tables


def find_frequent_code_sets(
    incidents: DataFrame, max_size: int = 4, support_denominator: int = 200
) -> DataFrame:
    """Find sets of up to ``max_size`` codes with support >= 1 / ``support_denominator`` among incidents with codes."""
    mocodes_counts = (
        incidents.filter(F.trim("mocodes") != "")
        .groupBy("mocodes")
        .agg(F.count("*").alias("weight"))
    )
    basket = F.array_distinct(F.array_remove(F.split("mocodes", " "), "")).alias(
        "basket"
    )
    baskets = store(mocodes_counts.select(basket, "weight"), incidents=F.sum("weight"))
    total_incidents = baskets.totals["incidents"] or 0

    def count_frequent_itemsets(candidates: DataFrame) -> Stored:
        counts = candidates.groupBy("codes").agg(F.sum("weight").alias("crime_count"))
        return store(
            counts.filter(F.col("crime_count") * support_denominator >= total_incidents)
        )

    levels = [
        count_frequent_itemsets(
            baskets.frame.select(F.explode("basket").alias("codes"), "weight")
        )
    ]
    # Each row is a candidate itemset from one basket. It can be extended with the basket's codes after ``index``.
    candidates = _drop_infrequent_codes(baskets.frame, levels[0].frame).selectExpr(
        "*", "posexplode(basket) AS (index, codes)"
    )
    while len(levels) < max_size and levels[-1].rows:
        candidates = _extend_itemsets(
            lookup_join(candidates, levels[-1], ["codes"], "left_semi")
        )
        levels.append(count_frequent_itemsets(candidates))

    itemsets = reduce(DataFrame.union, (level.frame for level in levels))
    support = F.try_divide("crime_count", F.lit(total_incidents)).alias("support")
    return itemsets.select(
        "codes", F.size(F.split("codes", " ")).alias("set_size"), "crime_count", support
    )


def frequent_method_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Report combinations of up to four method codes found in at least 0.5% of the incidents with codes."""
    return find_frequent_code_sets(tables.incidents(spark, folder))


def _drop_infrequent_codes(baskets: DataFrame, frequent_codes: DataFrame) -> DataFrame:
    """Drop infrequent codes, sort each basket and merge duplicate baskets by summing their weights.

    At most ``support_denominator`` times the mean basket size codes are collected, regardless of the incident count.
    """
    frequent_code_list = [row.codes for row in frequent_codes.collect()]
    basket = F.sort_array(
        F.filter("basket", lambda code: code.isin(frequent_code_list))
    ).alias("basket")
    return checkpoint(baskets.groupBy(basket).agg(F.sum("weight").alias("weight")))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate the next level of candidates by extending each itemset with each later code in its basket."""
    return (
        itemsets.filter("index < size(basket) - 1")
        .withColumn("index", F.expr("explode(sequence(index + 1, size(basket) - 1))"))
        .withColumn("codes", F.expr("concat(codes, ' ', basket[index])"))
    )
