"""Alerts on single events: tickets at which a customer's support load surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ticket_surges(tickets: DataFrame, more_than: int = 3, hours: int = 720) -> DataFrame:
    """``(ticket_id, customer_id, alert_at, tickets_30d)`` for each ticket at which its customer passes ``more_than`` tickets in ``hours``.

    A customer's tickets are taken by time, then id.  A ticket alerts if it has
    ``more_than`` others close enough before it and the ticket just before it
    had not; so a surge alerts once, at exactly one ticket more than allowed,
    and looking at the next ``more_than + 1`` earlier tickets is enough.  These
    are carried from day to day, so that a customer with very many tickets is
    worked on one day per task.
    """
    reach, span = more_than + 1, F.expr(f"interval {hours} hours")
    own = tickets.select("ticket_id", "customer_id", "created_at", F.to_date("created_at").alias("day"))
    from_last = Window.partitionBy("customer_id", "day").orderBy(F.desc("created_at"), F.desc("ticket_id"))
    last = own.withColumn("place", F.row_number().over(from_last)).where(F.col("place") <= reach)
    days = last.groupBy("customer_id", "day").agg(F.collect_list(F.struct("created_at", "ticket_id")).alias("last"))
    # A day with tickets has at least one, so as many days back as tickets are enough.
    before = F.flatten(F.collect_list("last").over(Window.partitionBy("customer_id").orderBy("day").rowsBetween(-reach, -1)))
    carried = days.withColumn("before", F.slice(F.sort_array(before, asc=False), 1, reach)).select("customer_id", "day", F.explode("before").alias("t"))
    both = own.withColumn("own", F.lit(True)).unionByName(carried.select("t.ticket_id", "customer_id", "t.created_at", "day", F.lit(False).alias("own")))

    in_order = Window.partitionBy("customer_id", "day").orderBy("created_at", "ticket_id")
    earlier = lambda n: F.lag("created_at", n).over(in_order)
    passed = earlier(more_than) >= F.col("created_at") - span
    already = F.coalesce(earlier(reach) >= earlier(1) - span, F.lit(False))
    found = both.withColumn("alert", passed & ~already).where("own and alert")
    return found.select("ticket_id", "customer_id", F.col("created_at").alias("alert_at"), F.lit(reach).cast("long").alias("tickets_30d"))
