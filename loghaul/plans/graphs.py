"""Graph analyses as iterative DataFrame jobs.

Each iteration is a join and an aggregation.  The iterated vector is
persisted and cut from its lineage with a reliable `checkpoint()` into
`spark.checkpoint.dir` every few iterations, so plans stay short and a lost
executor only recomputes from the last checkpoint.  Only scalars (a node count, a convergence measure) reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.functions.text import referrer_host, url_host
from loghaul.plans.components import connected_components
from loghaul.sources.lake import ensure_checkpoint_dir

CHECKPOINT_EVERY = 8

def referral_edges(r: DataFrame) -> DataFrame:
    """Weighted edges referrer host -> requested host (rows with both hosts, different)."""
    return (r.select(referrer_host(F.col("referrer")).alias("src"), url_host(F.col("uri_request")).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u,v) / out(u) + dangling / N)

    Each step references the previous rank vector once (the node list comes
    from a fixed table); the vector is persisted, and one small job per step
    returns two scalars, the L1 change and the next dangling mass.  Lineage is
    cut with a reliable checkpoint every few steps.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
             .select("node", F.col("_has_out").isNull().alias("dangling"))
             .checkpoint(eager=True))
    stats = nodes.agg(F.count(F.lit(1)), F.count_if("dangling")).collect()[0]
    n, n_dangling = stats[0], stats[1]
    if n == 0:
        return nodes.select(F.col("node").alias("host"), F.lit(0.0).alias("rank"))
    links = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint(eager=True))
    return _power_iterations(nodes, links, n, n_dangling, damping, tol, max_iter)


def _power_iterations(nodes: DataFrame, links: DataFrame, n: int, n_dangling: int, damping: float, tol: float,
                      max_iter: int) -> DataFrame:
    from pyspark import StorageLevel

    rank = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    dangling_mass = n_dangling / n
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        contrib = (links.join(rank.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling",
                       (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0))
                                                        + F.lit(dangling_mass / n))).alias("rank")))
        new = new.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        delta, dangling_mass = (new.join(rank.select("node", F.col("rank").alias("_old")), "node")
                                .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))),
                                     F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)))
                                .collect()[0])
        rank.unpersist()
        rank = new
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps; raise max_iter or tol")
    final = rank.checkpoint(eager=True)
    rank.unpersist()
    return final.select(F.col("node").alias("host"), "rank")


def account_ip_components(r: DataFrame) -> DataFrame:
    """Accounts grouped into components linked through shared client addresses.

    Returns every account with an address, the smallest account of its component
    (binary string order) and the component's number of accounts.
    """
    # Accounts sort before addresses, so a component is named after an account.
    links = (r.where(F.col("account_id").isNotNull() & F.col("client_ip").isNotNull())
             .select(F.concat(F.lit("0"), "account_id").alias("a"), F.concat(F.lit("1"), "client_ip").alias("b")))
    accounts = (connected_components(links).where(F.col("node").startswith("0"))
                .select(F.substring("node", 2, 1 << 30).alias("account_id"),
                        F.substring("component", 2, 1 << 30).alias("component_id")))
    sizes = accounts.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return accounts.join(sizes, "component_id").select("account_id", "component_id", "component_size")


def referrer_graph_pagerank(r: DataFrame) -> DataFrame:
    """PageRank of hosts on the graph of referrals from referring to requested hosts."""
    return pagerank(referral_edges(r))
