"""The yearly airport network: weighted PageRank, connected components,
label-propagation communities and most likely travel pathways.

Algorithms iterate DataFrame joins and aggregations over an edge table, so the
network is never gathered on one machine. Every few rounds the current state
is checkpointed to the shared folder, which keeps the plan short and lets a
lost executor resume from the last checkpoint instead of the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.traffic import non_null
from paxflow.session import materialize


def airport_pairs(clean: DataFrame, year: int = 2019) -> DataFrame:
    """Unordered airport pairs ``(a, b, weight)`` with a < b in one year.

    Weight is the passengers between them (nulls ignored); pairs of weight 0
    and a code paired with itself are dropped.
    """
    rows = non_null(clean, ["usg_apt", "fg_apt", "year"]).where(F.col("year") == year)
    pairs = rows.select(F.least("usg_apt", "fg_apt").alias("a"),
                        F.greatest("usg_apt", "fg_apt").alias("b"), "total")
    return (pairs.where(F.col("a") != F.col("b")).groupBy("a", "b")
            .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("weight"))
            .where(F.col("weight") != 0))


def directed(pairs: DataFrame) -> DataFrame:
    """Both directions of each pair: ``(src, dst, weight)``."""
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))


def nodes_of(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("a").alias("airport"))
            .union(pairs.select(F.col("b").alias("airport"))).distinct())


def pagerank(pairs: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7,
             block: int = 10) -> DataFrame:
    """Weighted PageRank over the undirected network.

    ``r(v) = (1 - d) / N + d * sum_u r(u) * w(u, v) / W(u)``, iterated from the
    uniform vector; each round is one join and one aggregation.

    Rounds run in blocks. The slowest error components of this iteration have
    factors exactly ``+d`` or ``-d`` per round (one per connected component,
    and one per two-sided, i.e. bipartite, component, which the US-to-foreign
    route network is). After a block, ``(x[k+2] - d^2 x[k]) / (1 - d^2)``
    removes those components exactly, which roughly halves the rounds needed.
    Each block's result is written to the shared folder, so a lost executor
    costs at most one block. Iteration stops when the L1 change over a block
    is below ``rel_tol`` of the smallest possible rank ``(1 - d) / N``.
    Returns ``(airport, rank, position)``; ranks add to 1.
    """
    pairs = materialize(pairs, "airport-pairs")
    edges = directed(pairs)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    trans = materialize(edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("w_out")).alias("p")), "pagerank-edges")
    nodes = materialize(nodes_of(pairs), "pagerank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("rank"), F.lit(0).alias("position"))
    base = nodes.select("airport", F.lit(0.0).alias("c"))
    tol = rel_tol * (1 - damping) / n
    d2 = damping * damping

    def step(ranks: DataFrame) -> DataFrame:
        flow = (trans.join(ranks, trans["src"] == ranks["airport"])
                .select(F.col("dst").alias("airport"), (F.col("p") * F.col("rank")).alias("c")))
        return (flow.unionByName(base).groupBy("airport")
                .agg(((1 - damping) / n + damping * F.sum("c")).alias("rank")))

    ranks = nodes.select("airport", F.lit(1.0 / n).alias("rank"))
    change = tol
    while change >= tol:
        x = ranks
        for _ in range(block - 2):
            x = step(x)
        xa = materialize(x, "pagerank-ranks")
        xb = step(step(xa))
        nxt = materialize(
            xb.join(xa.withColumnRenamed("rank", "ra"), "airport")
            .select("airport", ((F.col("rank") - d2 * F.col("ra")) / (1 - d2)).alias("rank")),
            "pagerank-ranks")
        change = (nxt.join(ranks.withColumnRenamed("rank", "old"), "airport")
                  .select(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        ranks = nxt
    order = Window.orderBy(F.desc("rank"), F.asc("airport"))
    return ranks.withColumn("position", F.row_number().over(order).cast("int"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of the edges ``(a, b)``; a component is
    named for its smallest node.

    Alternates two steps until the edges stop changing. The large star links
    every node's larger neighbours to its smallest neighbour; the small star does
    so with its smaller neighbours. Together they shorten all paths at once, so
    the steps needed grow with the logarithm of the longest path. The smallest
    neighbours are found by a combining aggregation and written before the join,
    which lets Spark split a node with very many edges over several tasks. An
    edge with a null end or equal ends links nothing.
    """
    def linked(rows: DataFrame, large: bool) -> DataFrame:
        if large:
            rows = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(rows.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest-neighbours")
        joined = rows.join(least, "a")
        if large:
            out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = (joined.where(F.col("b") != F.col("least"))
                   .select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))))
        return materialize(out.distinct(), "stars")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before, now = None, state(stars)
    while now != before and now[0]:
        stars = linked(linked(stars, large=True), large=False)
        before, now = now, state(stars)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(pairs: DataFrame) -> DataFrame:
    """``(airport, component, size)``: component is its smallest member code."""
    labels = materialize(component_labels(pairs.select("a", "b")), "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.withColumnRenamed("node", "airport").join(sizes, "component").select(
        "airport", "component", "size")


def label_communities(pairs: DataFrame) -> DataFrame:
    """Communities of airports that exchange passengers mostly among themselves.

    Every airport starts alone. An airport wants to join the community it
    exchanges most passengers with (ties: smallest label), if that is strictly
    more than with its own. Of two neighbours that want to move, only the one with
    the greater hash does. So each round adds to the traffic inside communities,
    which is bounded, and the rounds end by themselves when nobody gains.
    Returns ``(airport, community, size, internal_share)`` where ``internal_share`` is
    the part of the airport's traffic that stays inside its community.
    """
    pairs = materialize(pairs, "airport-pairs")
    edges = materialize(directed(pairs), "community-edges")
    labels = materialize(nodes_of(pairs).select("airport", F.col("airport").alias("label")), "community-labels")
    turn = 0
    while True:
        own = labels.select("airport", F.col("label").alias("own"))
        tally = (edges.join(labels, edges["src"] == labels["airport"])
                 .groupBy(F.col("dst").alias("airport"), "label").agg(F.sum("weight").alias("w"))
                 .join(own, "airport"))
        pick = tally.groupBy("airport").agg(
            F.min(F.struct((-F.col("w")).alias("nw"), "label")).alias("best"),
            F.coalesce(F.max(F.when(F.col("label") == F.col("own"), F.col("w"))), F.lit(0)).alias("inside"))
        movers = materialize(
            pick.where(-F.col("best.nw") > F.col("inside"))
            .select("airport", F.col("best.label").alias("target"), F.xxhash64("airport", F.lit(turn)).alias("place")),
            "community-moves")
        if movers.isEmpty():
            break
        rivals = (edges.join(movers, edges["src"] == movers["airport"])
                  .groupBy(F.col("dst").alias("airport")).agg(F.max("place").alias("rival")))
        moved = (movers.join(rivals, "airport", "left")
                 .where(F.col("rival").isNull() | (F.col("place") > F.col("rival"))).select("airport", "target"))
        labels = materialize(labels.join(moved, "airport", "left").select(
            "airport", F.coalesce("target", "label").alias("label")), "community-labels")
        turn += 1
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    lab_src = labels.select(F.col("airport").alias("src"), F.col("label").alias("ls"))
    lab_dst = labels.select(F.col("airport").alias("dst"), F.col("label").alias("ld"))
    inside = (edges.join(lab_src, "src").join(lab_dst, "dst")
              .groupBy("src").agg(
                  (F.sum(F.when(F.col("ls") == F.col("ld"), F.col("weight")).otherwise(0))
                   / F.sum("weight")).alias("internal_share")))
    return (labels.join(sizes, "label")
            .join(inside, labels["airport"] == inside["src"], "left")
            .select("airport", F.col("label").alias("community"), "size", "internal_share"))


def best_connected(clean: DataFrame, pairs: DataFrame, year: int) -> str | None:
    """The foreign airport with most neighbours (ties: most passengers, then smallest code)."""
    foreign = non_null(clean, ["usg_apt", "fg_apt", "year"]).where(F.col("year") == year).select(F.col("fg_apt").alias("src")).distinct()
    sizes = directed(pairs).groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    first = sizes.join(foreign, "src", "left_semi").orderBy(F.desc("n"), F.desc("w"), "src").first()
    return first and first["src"]


def likely_pathways(pairs: DataFrame, source: str | None) -> DataFrame:
    """The most likely way from ``source`` to every airport it reaches: ``airport``, ``distance``, ``pathway``.

    A step is the longer, the smaller the share of the passengers of its first airport that take
    it: ``1 - ln(share)``. In each round, the airports whose distance fell offer their neighbours
    a way over themselves. Rounds end when no distance falls, after about as many as the longest
    pathway has steps. Each round is written, so a lost executor costs one round.
    """
    edges = directed(pairs)
    out = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    steps = materialize(edges.join(out, "src").select(
        "src", "dst", (1 - F.log(F.col("weight") / F.col("w_out"))).alias("length")), "pathway-steps")
    start = pairs.sparkSession.range(1 if source is not None else 0).select(
        F.lit(source).cast("string").alias("airport"), F.lit(0.0).alias("distance"))
    reached = news = materialize(start.withColumn("pathway", F.array("airport")), "pathways")
    while not news.isEmpty():
        offers = (steps.join(news, steps["src"] == news["airport"])
                  .groupBy("dst").agg(F.min(F.struct((F.col("distance") + F.col("length")).alias("distance"), "pathway")).alias("best")))
        known = reached.select(F.col("airport").alias("dst"), F.col("distance").alias("known"))
        news = materialize(offers.join(known, "dst", "left").where("known is null or best.distance < known").select(
            F.col("dst").alias("airport"), "best.distance", F.concat("best.pathway", F.array("dst")).alias("pathway")), "pathways")
        reached = materialize(reached.join(news, "airport", "left_anti").unionByName(news), "pathways")
    return reached


def import_pathways(clean: DataFrame, gateways: DataFrame, year: int = 2019, source: str | None = None) -> DataFrame:
    """How an outbreak at ``source`` most likely reaches each country by air, and how near each is.

    Without a ``source``, it is the best connected foreign airport of the year. Returns
    ``iso_country``, the number of its ``airports`` reached, the least ``distance`` to any of them
    and that ``pathway``. An airport whose code has no entry in ``gateways`` only lies on the way.
    """
    pairs = materialize(airport_pairs(clean, year).where("weight > 0"), "airport-pairs")
    ways = likely_pathways(pairs, source or best_connected(clean, pairs, year))
    places = gateways.where("iso_country is not null").select("iso_country", F.col("iata_code").alias("airport")).distinct()
    nearest = F.min(F.struct("distance", "pathway"))
    return (ways.join(places, "airport").groupBy("iso_country")
            .agg(F.count(F.lit(1)).alias("airports"), nearest.alias("nearest"))
            .select("iso_country", "airports", "nearest.distance", "nearest.pathway"))
