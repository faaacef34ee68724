"""Which attorney ids and e-mail spellings are one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.operators.components import connected_components

# Ids and addresses are nodes of one graph.  The marks keep them apart and sort ids first,
# so the smallest node of a person is their least id.
ID, ADDRESS = "0", "1"


def plain_email(email: Column) -> Column:
    """An address as compared between spellings: lower-cased, without spaces at its ends."""
    return F.lower(F.btrim(email, F.lit(" ")))


def attorney_identities(records: DataFrame, events: DataFrame) -> DataFrame:
    """Every spelling of an attorney's e-mail with the person it belongs to.

    Records that share an attorney id or an address are one person, over any
    number of steps.  A person is named by their least id, or by the address
    when no record holds it.  Null and blank addresses link nothing.
    """
    address = F.concat(F.lit(ADDRESS), plain_email(F.col("attorney_email"))).alias("_address")
    filled = F.col("_address") != ADDRESS
    links = records.select(F.concat(F.lit(ID), "attorney_id").alias("a"), address).where(filled)
    people = connected_components(links.withColumnRenamed("_address", "b"))
    spelled = (
        records.select("attorney_email").union(events.select("attorney_email")).distinct()
        .select("attorney_email", address).where(filled)
        .join(people.withColumnRenamed("id", "_address"), "_address", "left")
        .select("attorney_email", F.coalesce("component", "_address").alias("_person"))
    )
    # Counted apart from the rows, as one person may hold many of them.
    counts = spelled.groupBy("_person").agg(F.count("*").alias("spellings"))
    return spelled.join(counts, "_person").select("attorney_email", F.expr("substr(_person, 2)").alias("person"), "spellings")
