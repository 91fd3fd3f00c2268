"""Who is who: user ids connected through shared e-mail addresses, and ids for rows that lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.groups import connected_groups, lookup


def email_key(email: Column | str) -> Column:
    """An address as compared: lower case, without spaces around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def person_key(user_id: Column | str) -> Column:
    """An id as a person's: digits without spaces around them or leading zeros, any other id as read;
    NULL for an id that is missing, empty or only spaces."""
    read = F.col(user_id) if isinstance(user_id, str) else user_id
    text = F.trim(read)
    number = F.when(text.rlike(r"^0+\z"), F.lit("0")).otherwise(F.ltrim(text, F.lit("0")))
    return F.when(text == "", F.lit(None)).when(text.rlike(r"^[0-9]+\z"), number).otherwise(read)


def linked_ids(rows: DataFrame, user_id: str = "id", email: str = "email") -> DataFrame:
    """Groups of ids that are connected through shared addresses, directly or over other ids.

    One row per id of a group of at least two: the id, ``group_id`` (the smallest id of the group by code
    point) and ``n_ids``.  Ids compare as read.  All ids of an address are linked to the smallest one
    only, so an address that very many ids share adds one link an id, not one a pair.
    """
    pairs = rows.select(F.col(user_id).alias("id"), email_key(email).alias("email")).dropna().distinct().checkpoint(eager=True)
    smallest = pairs.groupBy("email").agg(F.min("id").alias("b"))
    groups = connected_groups(lookup(pairs, smallest, "email").select(F.col("id").alias("a"), "b")).withColumnRenamed("first", "group_id")
    named = lookup(groups, groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_ids")), "group_id")
    return named.select(F.col("node").alias(user_id), "group_id", "n_ids")


def ids_by_email(rows: DataFrame, user_id: str = "id", email: str = "email") -> DataFrame:
    """Per address: ``n_candidates``, the number of persons with rows of that address, and
    ``recovered_id``, the person if there is exactly one."""
    persons = rows.select(email_key(email).alias("__email"), person_key(user_id).alias("__person")).dropna().distinct()
    found = persons.groupBy("__email").agg(F.count(F.lit(1)).alias("n_candidates"), F.min("__person").alias("__person"))
    return found.select("__email", "n_candidates", F.when(F.col("n_candidates") == 1, F.col("__person")).alias("recovered_id"))


def recover_ids(rows: DataFrame, user_id: str = "id", email: str = "email") -> DataFrame:
    """The rows without an id, with ``n_candidates`` and ``recovered_id`` of :func:`ids_by_email` (0 and
    NULL if nobody has their address).

    Only addresses of such rows are looked up, and persons are counted once an address before the join.
    """
    missing = rows.where(person_key(user_id).isNull()).withColumn("__email", email_key(email)).checkpoint(eager=True)
    wanted = missing.select("__email").dropna().distinct()
    with_id = rows.where(person_key(user_id).isNotNull()).withColumn("__email", email_key(email)).join(wanted, "__email", "left_semi")
    known = ids_by_email(with_id, user_id, email)
    # Addresses that nobody has, and rows without one, get an entry too, so that no row is lost.
    every = missing.select("__email").distinct().join(known, "__email", "left").select(
        F.coalesce("__email", F.lit("")).alias("__email"), F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), "recovered_id"
    )
    return lookup(missing.withColumn("__email", F.coalesce("__email", F.lit(""))), every, "__email").drop("__email")
