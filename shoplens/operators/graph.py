"""Connected components over links of any length, and the customers they group.

Components come from alternating *large-star* and *small-star* steps: each node
re-links its larger neighbours, then its smaller ones, to the smallest node it
knows.  Chains shrink geometrically, so a chain of a thousand links settles in a
few rounds, and there is no limit on rounds.  A step is an aggregate with
map-side combine and a join that Spark can split where a node has very many
links.  Each round's links are written to the shared checkpoint folder:
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.keys import name_key, phone_key
from shoplens.functions.money import from_cents
from shoplens.operators.customers import customer_order_totals
from shoplens.operators.dedup import distinct_customers
from shoplens.session import written_table


def splittable(lookup: DataFrame) -> DataFrame:
    """``lookup``, an aggregate about to be joined on its own key, so that hot keys of the join can be split.

    Spark splits a hot key only where both sides are shuffled for the join.  An aggregate already
    lies by its key and is not; dealing its few rows out by all their columns brings the shuffle back.
    """
    return lookup.repartition(F.xxhash64(*lookup.columns))


def _relink(pairs: DataFrame) -> DataFrame:
    """``(node, other)`` pairs, each other being linked to the smallest node seen from ``node``."""
    lowest = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
    return pairs.join(splittable(lowest), "node")


def linked_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(node, component)``, the component being its smallest node.

    Links may repeat, point either way or join a node to itself; links with a
    NULL end say nothing and are left out.  Every other node appears once.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = written_table(
        spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.select(F.inline(F.expr("array(struct(a AS node, b AS other), struct(b AS node, a AS other))")))
        down = _relink(both).where("other > node AND other <> root").select(F.col("other").alias("node"), F.col("root").alias("other"))
        small = _relink(down.distinct())
        small = small.select(F.inline(F.expr("array(struct(other AS a, root AS b), struct(node AS a, root AS b))")))
        edges = written_table(spark, small.where("a <> b").distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """``(node, key)`` memberships to ``(node, component)``: nodes sharing a key belong together.

    Every member of a key is linked to the key's smallest node, so a key shared by
    a huge group adds one link per member, never a quadratic number of pairs.
    """
    rows = memberships.select("node", "key")
    lowest = rows.groupBy("key").agg(F.min("node").alias("b"))
    return linked_components(rows.join(lowest, "key").select(F.col("node").alias("a"), "b"))


def customer_link_keys(customers: DataFrame) -> DataFrame:
    """``(node, key)``: each customer's name-and-city key and phone key, when present."""
    c = distinct_customers(customers.select("customerNumber", "customerName", "city", "phone"))
    nk = name_key(F.col("customerName"))
    by_name = c.where(nk.isNotNull() & F.col("city").isNotNull()).select(
        F.col("customerNumber").alias("node"), F.concat(F.lit("name:"), nk, F.lit("\u0001"), F.col("city")).alias("key")
    )
    pk = phone_key(F.col("phone"))
    by_phone = c.where(pk.isNotNull()).select(
        F.col("customerNumber").alias("node"), F.concat(F.lit("phone:"), pk).alias("key")
    )
    return by_name.unionByName(by_phone)


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Customers registered more than once: ``customerNumber, group_id, group_size``.

    Two customers are linked by an equal normalised name in the same city or by
    an equal phone key; groups are connected components of two or more.
    """
    components = connected_components(customer_link_keys(customers))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes.where("group_size >= 2"), "component").select(
        F.col("node").alias("customerNumber"), F.col("component").alias("group_id"), "group_size"
    )


def master_numbers(customers: DataFrame) -> DataFrame:
    """``customerNumber, master``: the smallest number of the firm behind each customer number."""
    groups = connected_components(customer_link_keys(customers))
    numbers = customers.select("customerNumber").distinct()
    return numbers.join(groups.withColumnRenamed("node", "customerNumber"), "customerNumber", "left").select(
        "customerNumber", F.coalesce("component", "customerNumber").alias("master")
    )


def customer_master(customers: DataFrame, shop_orders: DataFrame, masters: DataFrame) -> DataFrame:
    """One record per firm, with the current orders of all its customer numbers.

    Each detail comes from the firm's smallest number that has it.
    """
    details = ["customerName", "phone", "country", "customerSegment"]
    totals = customer_order_totals(shop_orders).select("customerNumber", "order_count", "spend_cents")
    known = distinct_customers(customers, *details).join(masters, "customerNumber").join(totals, "customerNumber", "left")
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("customerNumber", c)))[c].alias(c) for c in details]
    firms = known.groupBy("master").agg(
        F.count(F.lit(1)).alias("registrations"), *first, F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"), F.sum("spend_cents").alias("_cents")
    )
    return firms.select(F.col("master").alias("customerNumber"), "registrations", *details, "order_count", from_cents("_cents").alias("total_spend"))
