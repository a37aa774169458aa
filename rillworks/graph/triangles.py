"""Triangle counting and triangle-based graph metrics.

Every link is oriented from its lower-degree endpoint to the other (Suri and Vassilvitskii, "Counting
Triangles and the Curse of the Last Reducer", 2011). Out-degree is then at most `sqrt(2 * links)`,
and hubs have almost no outgoing links. Each triangle is found exactly once, by intersecting the
adjacency lists of its first link's endpoints; pairs of neighbours are never enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.sampling import deterministic_uniform
from rillworks.graph.edges import (
    to_bidirectional_edges,
    fill_missing_vertices,
    compute_undirected_degrees,
    order_endpoints,
    to_undirected_edges,
)
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    release,
)

MIN_THINNING = 3.0


def _build_forward_adjacency(links: DataFrame) -> DataFrame:
    """Return `id, heads`: each vertex's successors by ascending degree, plus `marks` if the links have a `mark`."""
    degrees = compute_undirected_degrees(links)
    mark_cols = [F.col("mark").alias("marks")] if "mark" in links.columns else []
    for endpoint in ("low", "high"):
        links = splittable_join(
            links, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    is_low_to_high = F.col("low_degree") <= F.col("high_degree")
    src = F.when(is_low_to_high, F.col("low")).otherwise(F.col("high")).alias("id")
    dst = F.when(is_low_to_high, F.col("high")).otherwise(F.col("low")).alias("heads")
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.greatest("low_degree", "high_degree"), dst, *mark_cols)
        )
    )
    adjacency = links.groupBy(src).agg(entries.alias("entries"))
    return adjacency.select("id", "entries.heads", *["entries.marks"] * len(mark_cols))


def _find_closing_vertices(
    adjacency: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Find the vertices (`thirds`) that close a triangle on each forward link `a, b`, optionally filtered by `keep`.

    `b` can only point to vertices that sort after it, so `a_heads` is sliced from `b` onwards before the join.
    """
    sliced_cols = [
        F.slice(name, F.col("place") + 1, F.size(name)).alias(f"a_{name}")
        for name in adjacency.columns[1:]
    ]
    forward_links = (
        adjacency.select("*", F.posexplode("heads").alias("place", "b"))
        .filter(F.col("place") + 1 < F.size("heads"))
        .select(F.col("id").alias("a"), "b", *sliced_cols)
    )
    b_adjacency = adjacency.withColumnsRenamed(
        {"id": "b", "heads": "b_heads", "marks": "b_marks"}
    )
    joined = splittable_join(
        forward_links if keep is None else forward_links.filter(keep), b_adjacency, "b"
    )
    return joined.withColumn("thirds", F.array_intersect("a_heads", "b_heads"))


def list_triangle_edges(links: DataFrame) -> DataFrame:
    """Return one row per triangle. `sides` holds its links in order: low to mid, low to high, mid to high."""

    def build_side(src: str, dst: str) -> Column:
        fields = order_endpoints(src, dst)
        if "mark" in links.columns:
            position = F.array_position(f"{src}_heads", F.col(dst)).cast("int")
            fields.append(F.element_at(f"{src}_marks", position).alias("mark"))
        return F.struct(*fields)

    triangles = _find_closing_vertices(_build_forward_adjacency(links)).withColumn(
        "c", F.explode("thirds")
    )
    return triangles.select(
        F.sort_array(
            F.array(build_side("a", "b"), build_side("a", "c"), build_side("b", "c"))
        ).alias("sides")
    )


def _triangle_vertex_columns() -> list[Column]:
    sides = F.col("sides")
    return [
        sides[0]["low"].alias("low"),
        sides[0]["high"].alias("mid"),
        sides[1]["high"].alias("high"),
    ]


def count_triangles_per_vertex(vertex_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return `id, triangles`: the number of triangles containing each vertex in `vertex_ids`."""
    vertices = F.posexplode(F.concat(F.array("a", "b"), F.col("thirds"))).alias(
        "place", "id"
    )
    contribution = F.when(F.col("place") < 2, F.col("n_thirds")).otherwise(1)
    counts = (
        _find_closing_vertices(_build_forward_adjacency(links))
        .select(F.size("thirds").alias("n_thirds"), "a", "b", "thirds")
        .select("n_thirds", vertices)
        .groupBy("id")
        .agg(F.sum(contribution).alias("triangles"))
    )
    return fill_missing_vertices(vertex_ids, counts)


def join_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `name, triangles` for every row of `names` with a matching id in `counts`."""
    return splittable_join(names.select("id", "name"), counts, "id").select(
        "name", "triangles"
    )


def compute_clustering_coefficients(
    vertex_ids: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `id, degree, triangles` and `coefficient`, the fraction of a vertex's neighbour pairs that are linked."""
    stats = fill_missing_vertices(
        count_triangles_per_vertex(vertex_ids, links), compute_undirected_degrees(links)
    )
    coefficient = F.coalesce(
        F.try_divide("triangles", _neighbor_pair_count()), F.lit(0.0)
    )
    return stats.select("id", "degree", "triangles", coefficient.alias("coefficient"))


def _neighbor_pair_count() -> Column:
    return F.col("degree") * ((F.col("degree") - 1) / 2)


def _aggregate_edge_directions(edges: DataFrame) -> DataFrame:
    """Count `n_edges` per id pair, including self-loops, and flag low-to-high (`up`) and high-to-low (`down`) edges."""
    return edges.groupBy(*order_endpoints()).agg(
        F.count("*").alias("n_edges"),
        F.bool_or(F.col("src") < F.col("dst")).alias("up"),
        F.bool_or(F.col("src") > F.col("dst")).alias("down"),
    )


def list_triangles(edges: DataFrame) -> DataFrame:
    """Return `low, mid, high` for every triangle, with `is_cycle` set if its edges form a directed cycle."""
    links = _aggregate_edge_directions(edges.filter("src <> dst")).select(
        "low", "high", F.struct("up", "down").alias("mark")
    )
    low_mid, low_high, mid_high = (F.col("sides")[i]["mark"] for i in range(3))
    ascending = low_mid["up"] & mid_high["up"] & low_high["down"]
    descending = low_high["up"] & mid_high["down"] & low_mid["down"]
    return list_triangle_edges(checkpoint(links)).select(
        *_triangle_vertex_columns(), (ascending | descending).alias("is_cycle")
    )


def summarize_graph(edges: DataFrame) -> DataFrame:
    """Return a one-row summary of an edge list: size, self-loops, mutual links, maximum degree and transitivity."""
    pairs = checkpoint(_aggregate_edge_directions(edges))
    links = pairs.filter("low < high").select("low", "high")
    edge_stats = pairs.agg(
        F.sum("n_edges").alias("edge_lines"),
        F.sum(F.when(F.col("low") == F.col("high"), F.col("n_edges"))).alias(
            "self_loops"
        ),
        F.count_if(F.col("low") < F.col("high")).alias("n_links"),
        F.count_if(F.col("up") & F.col("down")).alias("mutual_links"),
    )
    vertex_stats = (
        pairs.select(
            F.explode(F.array("low", "high")).alias("id"),
            F.expr("low < high AS is_link"),
        )
        .groupBy("id")
        .agg(F.count_if("is_link").alias("degree"))
        .agg(
            F.count("*").alias("n_users"),
            F.max("degree").alias("max_degree"),
            F.sum(_neighbor_pair_count()).alias("neighbor_pairs"),
        )
    )
    triangle_stats = _find_closing_vertices(_build_forward_adjacency(links)).agg(
        F.sum(F.size("thirds")).alias("triangles")
    )
    count_cols = [
        "edge_lines",
        "self_loops",
        "n_users",
        "n_links",
        "mutual_links",
        "max_degree",
        "triangles",
    ]
    return (
        edge_stats.unionByName(vertex_stats, allowMissingColumns=True)
        .unionByName(triangle_stats, allowMissingColumns=True)
        .agg(
            *[
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in (*count_cols, "neighbor_pairs")
            ]
        )
        .select(
            *count_cols,
            F.try_divide(3 * F.col("triangles"), "neighbor_pairs").alias(
                "transitivity"
            ),
        )
    )


def count_added_triangles(new_links: DataFrame, old_links: DataFrame) -> DataFrame:
    """Return `id, triangles`, counting the triangles created by adding `new_links` to `old_links`.

    Every side of such a triangle shares a vertex with a new link, so only that part of the old graph is searched.
    """
    affected_vertices = compute_undirected_degrees(new_links).select(
        F.col("id").alias("src")
    )
    incident_links = to_undirected_edges(
        splittable_join(to_bidirectional_edges(old_links), affected_vertices, "src")
    )
    links = new_links.withColumn("mark", F.lit(True)).unionByName(
        incident_links.withColumn("mark", F.lit(False))
    )
    new_triangles = list_triangle_edges(checkpoint(links)).filter(
        F.array_contains(F.col("sides.mark"), True)
    )
    vertices = new_triangles.select(
        F.explode(F.array(*_triangle_vertex_columns())).alias("id")
    )
    return vertices.groupBy("id").agg(F.count("*").alias("triangles"))


def compute_truss(links: DataFrame, min_support: int = 2) -> DataFrame:
    """Return `low, high, triangles` for the largest subgraph with every link in at least `min_support` triangles.

    Triangles are enumerated once. Each pass then prunes triangles containing a link with
    insufficient support, until convergence.
    """
    if min_support < 1:
        raise ValueError("a truss needs at least one triangle per link")
    triangles, n_triangles = checkpoint_with_count(
        list_triangle_edges(links).select(*_triangle_vertex_columns())
    )
    while True:
        support = (
            triangles.selectExpr(
                "stack(3, low, mid, high, low, high, mid, mid, high, low) AS (low, high, third)"
            )
            .groupBy("low", "high")
            .agg(
                F.count("*").alias("triangles"),
                F.array(F.min("third"), F.max("third")).alias("thirds"),
            )
        )
        # Prune up to two triangles per low-support link in each pass, to avoid joining back on a skewed key.
        to_prune = (
            support.filter(F.col("triangles") < min_support)
            .selectExpr("low", "high", "explode(array_distinct(thirds)) AS third")
            .selectExpr("sort_array(array(low, high, third)) AS ids")
            .selectExpr("ids[0] AS low", "ids[1] AS mid", "ids[2] AS high")
        )
        remaining, n_remaining = checkpoint_with_count(
            triangles.join(to_prune, triangles.columns, "left_anti")
        )
        if n_remaining == n_triangles:
            release(remaining)
            return support.drop("thirds")
        release(triangles)
        triangles, n_triangles = remaining, n_remaining


def estimate_triangles(
    links: DataFrame, relative_error: float = 0.02, seed: int = 42
) -> DataFrame:
    """Return one row, `n_links, estimate`, with an unbiased estimate of the triangle count T.

    Each forward link is sampled with probability `n / (n + thinning)`, where `n` bounds its triangle count,
    and the sampled links' triangles are counted exactly. The variance is then at most `thinning * T`
    on any graph, even if one link is in every triangle. The sampling rate starts low and increases
    until the standard error is within `relative_error * T`, or at most `sqrt(3 * T)`.
    """
    adjacency, metrics = checkpoint_with_metrics(
        _build_forward_adjacency(links), n_links=F.sum(F.size("heads"))
    )
    n_links = metrics["n_links"] or 0
    thinning = max(MIN_THINNING, n_links * relative_error**2 / 8)
    while True:
        max_triangles = F.size("a_heads") - 1
        probability = max_triangles / (max_triangles + thinning)
        sample = _find_closing_vertices(
            adjacency, keep=deterministic_uniform(["a", "b"], seed) < probability
        )
        # Decimal sums are order-independent, so reruns produce identical results.
        total = F.coalesce(
            F.sum((F.size("thirds") / probability).cast("decimal(28,6)")), F.lit(0)
        )
        estimate = sample.agg(F.round(total).cast("long").alias("estimate"))
        result, metrics = checkpoint_with_metrics(estimate, estimate=F.max("estimate"))
        max_thinning = max(MIN_THINNING, metrics["estimate"] * relative_error**2)
        if thinning <= max_thinning:
            return result.select(
                F.lit(n_links).cast("long").alias("n_links"), "estimate"
            )
        thinning = max(MIN_THINNING, max_thinning / 2)
