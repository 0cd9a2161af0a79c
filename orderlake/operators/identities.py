"""Customer accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components


def _near_names(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect names (``node``, ``country``, ``name``) one character apart.

    Each name is filed under itself and under what is left without each of its
    characters.  Names that lack the same character place to be equal differ by
    a replacement; a name filed under another whole name differs by an insertion.  So
    every link is right without a comparison, and each file has a star of links, not all pairs.
    Names are different from each other, which bounds the size of a file.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.char_length("name")),
        lambda at: F.struct(at.alias("at"), F.concat(F.substr("name", F.lit(1), at - 1), F.substr("name", at + 1)).alias("text")),
    )
    whole = F.struct(F.lit(0).alias("at"), F.col("name").alias("text"))
    filed = names.select("node", "country", F.explode(F.concat(F.array(whole), without)).alias("f")).select("node", "country", "f.at", "f.text")
    files = filed.groupBy("country", "text", "at").agg(F.collect_list("node").alias("nodes"))
    files = files.groupBy("country", "text").agg(
        F.collect_list(F.when(F.col("at") > 0, F.col("nodes"))).alias("replaced"),
        F.flatten(F.collect_list("nodes")).alias("all"),
        F.min(F.when(F.col("at") == 0, F.col("nodes")[0])).alias("whole"),
    )

    def star(nodes):
        return F.transform(nodes, lambda n: F.struct(F.array_min(nodes).alias("a"), n.alias("b")))

    to_whole = F.transform("all", lambda n: F.struct(F.col("whole").alias("a"), n.alias("b")))
    links = F.when(F.col("whole").isNotNull(), to_whole).otherwise(F.flatten(F.transform("replaced", star)))
    return files.where(F.size("all") > 1).select(F.explode(links).alias("l")).select("l.a", "l.b").where("a <> b")


def customer_identities(accounts: DataFrame) -> DataFrame:
    """``account_id, identity, customer_name, country`` of accounts that share an identity with another one.

    Accounts (``account_id``, ``customer_name``, ``country``) are linked within a country if
    their names, in lower case and without spaces, are equal or one inserted, removed or replaced
    character apart.  Linked accounts form an identity, named after the least account id.
    Accounts without a name link to nothing.
    """
    named = accounts.withColumn("_name", F.lower(F.replace("customer_name", F.lit(" "), F.lit("")))).where("_name <> ''")
    # Accounts with equal names are one node, so a very common name costs no more than a rare one.
    names = named.groupBy(F.col("country"), F.col("_name").alias("name")).agg(F.min("account_id").alias("node"), F.count(F.lit(1)).alias("accounts"))
    roots = connected_components(_near_names(names)).withColumnRenamed("root", "_root")
    found = names.join(roots, "node", "left").withColumn("identity", F.coalesce("_root", "node")).where("_root is not null or accounts > 1")
    return named.join(found.select(F.col("country").alias("_c"), F.col("name").alias("_n"), "identity"), (F.col("country") == F.col("_c")) & (F.col("_name") == F.col("_n"))).select(
        "account_id", "identity", "customer_name", "country")
