"""Instrument identity resolution: connected components of identifier links.

A position links its symbol to its instrument id (ISIN or SEDOL).  Chains of
such links define one instrument identity.  Components are found by
iterative minimum-label propagation over the distinct undirected links: each
round is a few joins and a grouped ``min`` (combined map-side), until no label
changes, and the labels are checkpointed to the shared folder so the lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import ensure_checkpoint_dir


def identifier_links(rows: DataFrame) -> DataFrame:
    """Distinct undirected links ``(src, dst)`` between symbol and instrument id."""
    pairs = rows.filter(F.col("symbol").isNotNull() & F.col("inst_id").isNotNull()).select(
        F.col("symbol").alias("a"), F.col("inst_id").alias("b")
    ).filter(F.col("a") != F.col("b")).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct()


def resolve_identities(rows: DataFrame) -> DataFrame:
    """One row per identifier: ``group_id`` (smallest identifier of its
    component in binary order) and ``group_size``."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ids = (
        rows.select(F.col("symbol").alias("identifier"))
        .unionByName(rows.select(F.col("inst_id").alias("identifier")))
        .filter(F.col("identifier").isNotNull())
        .distinct()
    )
    links = identifier_links(rows).checkpoint()
    labels = ids.select("identifier", F.col("identifier").alias("label")).checkpoint()
    changed = True
    while changed:
        # A neighbour's smaller label is offered to the identifier and to the
        # one its own label names, which hands it on to the whole group.
        ends = links.join(labels.withColumnRenamed("identifier", "src"), "src").select("dst", F.col("label").alias("offer"))
        near = ends.join(labels.withColumnRenamed("identifier", "dst"), "dst").filter(F.col("offer") < F.col("label"))
        offers = near.select(F.col("dst").alias("identifier"), "offer").unionByName(
            near.select(F.col("label").alias("identifier"), "offer")
        ).groupBy("identifier").agg(F.min("offer").alias("offer"))
        hooked = labels.join(offers, "identifier", "left").select(
            "identifier", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()
        # Jump to the label's own label, so that rounds grow with the logarithm of a chain.
        further = hooked.select(F.col("identifier").alias("label"), F.col("label").alias("next"))
        updated = hooked.join(further, "label").select(
            "identifier", F.col("next").alias("label"), (F.col("next") < F.col("before")).alias("changed")
        ).checkpoint()
        changed = not updated.filter("changed").isEmpty()
        labels = updated.drop("changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "identifier", F.col("label").alias("group_id"), "group_size"
    )
