"""Totals over everyone below a person, at every level of a hierarchy.

Each person names at most one manager. Totals are found by doubling: after ``k``
rounds a person's row covers everyone fewer than ``2**k`` steps below, and names the
ancestor ``2**k`` steps above. One aggregate by that ancestor doubles the reach of all
rows at once, so a hierarchy of any depth takes as many rounds as its depth has
binary digits, and pairs of manager and subordinate are never written out.

Managers can form a loop. Its members are found first and then treated as the tops
of their own trees; what the loop holds together is added to each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import cut_lineage


def _follow(pointers: DataFrame) -> DataFrame:
    """``id`` and ``up``, twice as many steps above; without those that go past the top."""
    return pointers.select("id", F.col("up").alias("_at")).join(
        pointers.select(F.col("id").alias("_at"), "up"), "_at").select("id", "up")


def loop_members(edges: DataFrame) -> DataFrame:
    """``id`` and ``up`` of the members of loops, given each person's manager (``id``,
    ``up``; one row per person, all of them on file).

    The people that anyone reaches in ``n`` steps become fewer as ``n`` grows, until
    only the loops are left.
    """
    pointers, reached = cut_lineage(edges, "managers"), None
    while True:
        ends = pointers.select(F.col("up").alias("id")).distinct()
        count = ends.count()
        if count in (0, reached):
            return edges.join(ends, "id", "left_semi")
        reached, pointers = count, cut_lineage(_follow(pointers), "managers")


def subtree_totals(people: DataFrame, edges: DataFrame, amount: str) -> DataFrame:
    """For each ``id`` of ``people``, over the person and everyone below: ``people``
    (their number), ``total`` and ``known`` (sum and number of non-NULL amounts) and
    ``depth`` (steps to the farthest). ``edges`` (``id``, ``up``) must be free of loops."""
    rows = people.join(edges, "id", "left").select(
        "id", "up", F.lit(1).cast("long").alias("people"),
        F.coalesce(F.col(amount), F.lit(0)).cast("decimal(29,4)").alias("total"),
        F.col(amount).isNotNull().cast("long").alias("known"), F.lit(0).alias("depth"))
    rows, step = cut_lineage(rows, "subtrees"), 1
    while not (below := rows.where("up is not null")).isEmpty():
        gained = below.groupBy(F.col("up").alias("id")).agg(
            F.sum("people").alias("_people"), F.sum("total").alias("_total"), F.sum("known").alias("_known"),
            (F.max("depth") + step).alias("_depth"))
        rows = rows.drop("up").join(_follow(below.select("id", "up")), "id", "left").join(gained, "id", "left").select(
            "id", "up", *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(t).alias(c) for c, t in
                          (("people", "long"), ("total", "decimal(29,4)"), ("known", "long"))),
            F.greatest("depth", "_depth").alias("depth"))
        rows, step = cut_lineage(rows, "subtrees"), 2 * step
    return rows.drop("up")


def _loop_totals(loops: DataFrame, totals: DataFrame) -> DataFrame:
    """The totals of loop members, each over the whole loop and all that hangs on it.

    ``least`` is the smallest member within reach, which in the end names the loop.
    ``depth`` keeps the farthest person within reach behind a member; the last reach
    is shortened to one turn of the loop, so that nobody is met twice.
    """
    members = loops.count()
    rows = cut_lineage(loops.withColumn("least", F.col("id")), "loops")
    reach = 1
    while reach < members:
        ahead = rows.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        rows = cut_lineage(rows.join(ahead, "up").select(
            "id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")), "loops")
        reach *= 2
    named = rows.select("id", "least").join(totals, "id")
    sums = named.groupBy("least").agg(*(F.sum(c).alias(c) for c in ("people", "total", "known")),
                                      F.count("*").alias("size"))
    rows = cut_lineage(named.select("id", "least", "depth").join(sums, "least").join(loops, "id"), "loops")
    reach = 1
    while reach < members:
        # A row with ``up`` sees as far back as ``reach``; the one it names sees on from there.
        behind = rows.select(F.col("up").alias("id"), F.col("depth").alias("_depth"))
        ahead = rows.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_ahead"))
        more, last = F.col("size") >= 2 * reach, (F.col("size") > reach) & (F.col("size") < 2 * reach)
        rows = cut_lineage(rows.join(behind, "id").join(ahead, "up").select(
            "id", "least", "people", "total", "known", "size",
            F.when(more, F.greatest("depth", F.col("_depth") + reach))
            .when(last, F.greatest("depth", F.col("_ahead") + F.col("size") - reach)).otherwise(F.col("depth"))
            .cast("int").alias("depth"),
            F.when(more, F.col("_up")).otherwise(F.col("up")).alias("up")), "loops")
        reach *= 2
    return rows.select("id", "people", "total", "known", "depth")


def span_of_control(people: DataFrame, amount: str = "amount") -> DataFrame:
    """For each person with anyone below: ``id``, ``direct`` (people who name them as
    manager), ``all`` (people below at any level), ``total`` (sum of those people's
    non-NULL amounts, NULL if there are none) and ``levels`` (steps to the farthest).

    Reads ``id`` (one row per person), ``manager_id`` and ``amount``. Managers not on
    file are ignored. Nobody is below themselves; members of a loop are below one another.
    """
    people = cut_lineage(people.where("id is not null").select("id", "manager_id", F.col(amount).alias("amount")), "people")
    edges = (people.where("manager_id != id").select("id", F.col("manager_id").alias("up"))
             .join(people.select(F.col("id").alias("up")), "up", "left_semi").select("id", "up"))
    edges = cut_lineage(edges, "managers")
    loops = cut_lineage(loop_members(edges), "loops")
    totals = subtree_totals(people.select("id", "amount"), edges.join(loops, "id", "left_anti"), "amount")
    if not loops.isEmpty():
        totals = totals.join(loops, "id", "left_anti").unionByName(_loop_totals(loops, totals))
    direct = edges.groupBy(F.col("up").alias("id")).agg(F.count("*").alias("direct"))
    own = people.select("id", "amount")
    others = F.col("known") - F.col("amount").isNotNull().cast("long")
    return direct.join(totals, "id").join(own, "id").select(
        "id", "direct", (F.col("people") - 1).alias("all"),
        F.when(others > 0, F.col("total") - F.coalesce("amount", F.lit(0))).cast("decimal(29,4)").alias("total"),
        F.col("depth").alias("levels"))
