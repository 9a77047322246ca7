"""Accounts that belong together because they were used on the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickweave.operators.graph import connected_components
from clickweave.session import stored


def linked_accounts(events: DataFrame, parts: int = 64) -> DataFrame:
    """The group of every user: users that share a ``client_id``, directly or through others.

    Returns ``user_id``, ``group_id`` (the group's smallest user id), and how many
    distinct users and devices the group has (``n_users``, ``n_clients``). A null device links nobody.

    A device may be shared by very many users. Instead of all pairs, its users are linked with the
    smallest one in each of ``parts`` parts, and those with the smallest of all, so no task needs all users of a device.
    """
    used = stored(events.select("user_id", "client_id").distinct(), "used_devices")
    share = F.pmod(F.xxhash64("user_id"), F.lit(parts)).alias("part")
    shared = used.where("client_id is not null").select("*", share)
    low = shared.groupBy("client_id", "part").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    devices = low.groupBy("client_id").agg(F.min("low").alias("first"))
    links = (shared.join(low.where("low < high"), ["client_id", "part"]).select(F.col("user_id").alias("a"), F.col("low").alias("b"))
             .union(low.join(devices, "client_id").select("low", "first")).where("a <> b"))
    groups = connected_components(links).withColumnRenamed("id", "user_id")
    users = used.select("user_id").distinct().join(groups, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id"))
    clients = (devices.select(F.col("first").alias("user_id")).join(users, "user_id")
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_clients")))
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_users")).join(clients, "group_id", "left")
    return users.join(sizes, "group_id").select(
        "user_id", "group_id", "n_users", F.coalesce("n_clients", F.lit(0).cast("long")).alias("n_clients"))
