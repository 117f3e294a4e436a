"""Exact DBSCAN on planar points, distributed over a grid.

Definitions (Ester et al., KDD 1996): two points are neighbours when dx^2 + dy^2 <= eps^2 (a point is
its own neighbour); a core point has at least ``min_samples`` neighbours; clusters are connected
components of cores linked as neighbours; a non-core point next to a core is a border point of the
smallest adjacent cluster id; the rest is noise (-1). A cluster's id is its smallest core id.

How it scales (the grid idea of Gan and Tao, SIGMOD 2015):

* identical coordinates collapse into one weighted *site* first, so repeated fixes cost nothing;
* sites fall into *cells* of side eps / sqrt(2) (a hair less): any two sites in one cell are
  neighbours. A cell holding ``min_samples`` points is all core and is never expanded into pairs,
  however hot it is;
* each cell is split into 4 x 4 *sub-cells* summarised by weight and bounding box. A site, or a
  sub-cell, compared with a sub-cell box is decided from the box alone when the box lies wholly
  inside or wholly outside eps (floating-point monotonicity makes this exact for the computed
  distances); only boxes straddling the eps boundary are expanded to their sites, and only while the
  answer is still open;
* all cores of a cell are neighbours of each other, so clustering is connected components over
  *cells* that hold cores (see ``tessera.operators.components``).

Every join is an equi-join on cell coordinates against a bounded neighbourhood (5 x 5 cells).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import work_root

SUBDIVISIONS = 4  # sub-cells per cell side, and fine boxes per sub-cell side
_REACH = 2  # cells of side just under eps/sqrt(2): neighbours lie within two cells in each direction


def _box_distances(px: Column, py: Column, box: str) -> tuple[Column, Column]:
    """Smallest and largest squared distance from (px, py) to a bounding box's rectangle."""
    x0, x1, y0, y1 = (F.col(f"{box}.{c}") for c in ("x0", "x1", "y0", "y1"))
    dx_min = F.greatest(F.lit(0.0), x0 - px, px - x1)
    dy_min = F.greatest(F.lit(0.0), y0 - py, py - y1)
    dx_max = F.greatest(F.abs(px - x0), F.abs(px - x1))
    dy_max = F.greatest(F.abs(py - y0), F.abs(py - y1))
    return dx_min * dx_min + dy_min * dy_min, dx_max * dx_max + dy_max * dy_max


def _box_box_distances(a: str, b: str) -> tuple[Column, Column]:
    ax0, ax1, ay0, ay1 = (F.col(f"{a}.{c}") for c in ("x0", "x1", "y0", "y1"))
    bx0, bx1, by0, by1 = (F.col(f"{b}.{c}") for c in ("x0", "x1", "y0", "y1"))
    dx_min = F.greatest(F.lit(0.0), bx0 - ax1, ax0 - bx1)
    dy_min = F.greatest(F.lit(0.0), by0 - ay1, ay0 - by1)
    dx_max = F.greatest(ax1 - bx0, bx1 - ax0)
    dy_max = F.greatest(ay1 - by0, by1 - ay0)
    return dx_min * dx_min + dy_min * dy_min, dx_max * dx_max + dy_max * dy_max


def _neighbour_cells(cx: Column, cy: Column) -> Column:
    """The 5 x 5 block of cell coordinates around (cx, cy), as an array of structs."""
    offsets = [(i, j) for i in range(-_REACH, _REACH + 1) for j in range(-_REACH, _REACH + 1)]
    return F.array(*[F.struct((cx + i).alias("ncx"), (cy + j).alias("ncy")) for i, j in offsets])


def _sites(points: DataFrame, id_col: str, x: str, y: str, eps: float) -> DataFrame:
    """Weighted distinct coordinates with their smallest id, cell, sub-cell and fine box.

    Coordinates are quantised once at the finest level; coarser levels are integer divisions of
    it, so fine boxes nest in sub-cells and sub-cells in cells exactly.
    """
    side = eps / math.sqrt(2.0) * (1 - 1e-7) / (SUBDIVISIONS * SUBDIVISIONS)
    sites = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("w"), F.min(id_col).alias("site_id"))
    fx, fy = F.floor(F.col("x") / side), F.floor(F.col("y") / side)
    sites = sites.withColumns({"fx": fx, "fy": fy})
    sites = sites.withColumns({"sx": F.floor(F.col("fx") / SUBDIVISIONS), "sy": F.floor(F.col("fy") / SUBDIVISIONS)})
    return sites.withColumns({"cx": F.floor(F.col("sx") / SUBDIVISIONS), "cy": F.floor(F.col("sy") / SUBDIVISIONS)})


def _sub_boxes(sites: DataFrame) -> DataFrame:
    """Per sub-cell: its cell, total weight and the bounding box of its sites."""
    return sites.groupBy("cx", "cy", "sx", "sy").agg(
        F.sum("w").alias("sw"),
        F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        .alias("box"))


def _fine_boxes(sites: DataFrame) -> DataFrame:
    """Per fine box: its sub-cell, total weight and the bounding box of its sites."""
    return sites.groupBy("sx", "sy", "fx", "fy").agg(
        F.sum("w").alias("fw"),
        F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        .alias("fbox"))


def _refine(open_pairs: DataFrame, sites: DataFrame, eps2: float) -> tuple[DataFrame, DataFrame]:
    """Split (site, sub-cell) pairs that straddle eps into the sub-cell's fine boxes.

    Returns (sure, open): fine boxes wholly within eps of the site (with their weight), and pairs
    of site and fine box that still straddle eps, to be checked point by point.
    """
    fine = _fine_boxes(sites).withColumnsRenamed({"sx": "bsx", "sy": "bsy"})
    pairs = open_pairs.join(fine, on=["bsx", "bsy"])
    dmin, dmax = _box_distances(F.col("x"), F.col("y"), "fbox")
    pairs = pairs.withColumns({"fsure": dmax <= eps2, "fopen": (dmin <= eps2) & (dmax > eps2)})
    return pairs.where(F.col("fsure")), pairs.where(F.col("fopen"))


def _near_boxes(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each site joined to every box in its 5 x 5 cell neighbourhood."""
    probe = sites.select("*", F.explode(_neighbour_cells(F.col("cx"), F.col("cy"))).alias("n")) \
        .select("*", F.col("n.ncx").alias("ncx"), F.col("n.ncy").alias("ncy")).drop("n")
    b = boxes.withColumnsRenamed({"cx": "ncx", "cy": "ncy", "sx": "bsx", "sy": "bsy"})
    return probe.join(b, on=["ncx", "ncy"], how="inner")


def _around(sites: DataFrame, cells: DataFrame) -> DataFrame:
    """The sites that lie in the 5 x 5 neighbourhood of any of ``cells``."""
    near = cells.select(F.inline(_neighbour_cells(F.col("cx"), F.col("cy")))).distinct()
    return sites.join(near.withColumnsRenamed({"ncx": "cx", "ncy": "cy"}), on=["cx", "cy"], how="left_semi")


def core_sites(sites: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """Sites with ``core``: dense cells are all core; other sites count neighbours via sub-cell boxes."""
    eps2 = eps * eps
    cell_w = sites.groupBy("cx", "cy").agg(F.sum("w").alias("cell_w"))
    s = sites.join(cell_w, on=["cx", "cy"])
    dense = s.where(F.col("cell_w") >= min_samples).withColumn("core", F.lit(True))
    sparse = s.where(F.col("cell_w") < min_samples)
    # A core's neighbours lie in 25 cells, so one of these holds at least a 25th of them; sites far from such cells are no cores.
    crowded = cell_w.where(F.col("cell_w") * (2 * _REACH + 1) ** 2 >= min_samples)
    pairs = _near_boxes(_around(sparse.select("site_id", "x", "y", "cx", "cy"), crowded), _sub_boxes(sites))
    dmin, dmax = _box_distances(F.col("x"), F.col("y"), "box")
    pairs = pairs.withColumns({"full": dmax <= eps2, "open": (dmin <= eps2) & (dmax > eps2)})
    bounds = pairs.groupBy("site_id").agg(
        F.coalesce(F.sum(F.when(F.col("full"), F.col("sw"))), F.lit(0)).alias("sure"),
        F.coalesce(F.sum(F.when(F.col("open"), F.col("sw"))), F.lit(0)).alias("maybe"))
    undecided = bounds.where((F.col("sure") < min_samples) & (F.col("sure") + F.col("maybe") >= min_samples))
    # Undecided sites: refine their straddling sub-cells into fine boxes, then check the sites of
    # the fine boxes that still straddle eps.
    straddling = (pairs.where(F.col("open")).join(undecided.select("site_id"), on="site_id", how="left_semi")
                  .select("site_id", "x", "y", "bsx", "bsy"))
    fine_sure, fine_open = _refine(straddling, sites, eps2)
    others = sites.select(F.col("fx"), F.col("fy"), F.col("x").alias("ox"), F.col("y").alias("oy"),
                          F.col("w").alias("ow"))
    dx, dy = F.col("x") - F.col("ox"), F.col("y") - F.col("oy")
    checked = (fine_open.select("site_id", "x", "y", "fx", "fy").join(others, on=["fx", "fy"])
               .where(dx * dx + dy * dy <= eps2).select("site_id", F.col("ow").alias("extra")))
    extra = fine_sure.select("site_id", F.col("fw").alias("extra")).unionByName(checked) \
        .groupBy("site_id").agg(F.sum("extra").alias("extra"))
    counted = (bounds.join(extra, on="site_id", how="left")
               .select("site_id", ((F.col("sure") + F.coalesce(F.col("extra"), F.lit(0))) >= min_samples).alias("core")))
    sparse = sparse.join(counted, on="site_id", how="left").withColumn("core", F.coalesce(F.col("core"), F.lit(False)))
    cols = ["site_id", "x", "y", "w", "fx", "fy", "sx", "sy", "cx", "cy", "core"]
    return dense.select(*cols).unionByName(sparse.select(*cols))


def _cell_links(cores: DataFrame, eps2: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links between cells holding cores, from sub-cell boxes alone.

    Returns (sure, undecided, cell_id): cell pairs (u, v) certainly linked; sub-cell pairs of other
    cell pairs whose boxes straddle eps; and each cell's node id (its smallest core id).
    """
    cell_id = cores.groupBy("cx", "cy").agg(F.min("site_id").alias("cell_node"))
    boxes = _sub_boxes(cores).join(cell_id, on=["cx", "cy"])
    a = boxes.select(F.col("cx"), F.col("cy"), F.col("sx").alias("asx"), F.col("sy").alias("asy"),
                     F.col("box").alias("a"), F.col("cell_node").alias("u"))
    a = a.select("*", F.explode(_neighbour_cells(F.col("cx"), F.col("cy"))).alias("n")) \
        .select("*", F.col("n.ncx").alias("ncx"), F.col("n.ncy").alias("ncy")).drop("n")
    b = boxes.select(F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("sx").alias("bsx"),
                     F.col("sy").alias("bsy"), F.col("box").alias("b"), F.col("cell_node").alias("v"))
    pairs = a.join(b, on=["ncx", "ncy"]).where(F.col("u") < F.col("v"))
    dmin, dmax = _box_box_distances("a", "b")
    pairs = pairs.withColumns({"sure": dmax <= eps2, "open": (dmin <= eps2) & (dmax > eps2)})
    sure = pairs.where(F.col("sure")).select("u", "v").distinct()
    undecided = pairs.where(F.col("open")).join(sure, on=["u", "v"], how="left_anti") \
        .select("u", "v", "asx", "asy", "bsx", "bsy")
    return sure, undecided, cell_id


def _split(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``points`` of the given boxes, with each box cut in four at the middle of its bounds."""
    right = (F.col("x") > (F.col("bounds.x0") + F.col("bounds.x1")) / 2).cast("int")
    upper = (F.col("y") > (F.col("bounds.y0") + F.col("bounds.y1")) / 2).cast("int")
    return points.join(boxes.select("box", "bounds"), "box").select(F.concat("box", (2 * right + upper).cast("string")).alias("box"), "x", "y")


def _checked_links(undecided: DataFrame, cores: DataFrame, eps2: float, most_pairs: int = 16) -> DataFrame:
    """Cell pairs among ``undecided`` that hold a pair of cores within eps.

    Boxes that may hold such a pair are cut in four, again and again, and box pairs are decided by their bounds. Points are
    paired once that makes at most ``most_pairs`` pairs per core, so two dense groups about eps apart cost little
    more than their size: only boxes along the border between near and far stay open.
    """
    box = lambda x, y: F.concat_ws(",", F.col(x).cast("string"), F.col(y).cast("string"), F.lit(""))
    pairs = undecided.select("u", "v", box("asx", "asy").alias("abox"), box("bsx", "bsy").alias("bbox")).checkpoint()
    points = cores.select(box("sx", "sy").alias("box"), "x", "y")
    found, n_cores = undecided.select("u", "v").limit(0), None
    while not pairs.isEmpty():
        n_cores = n_cores or cores.count()
        boxes = points.groupBy("box").agg(F.count(F.lit(1)).alias("n"), F.struct(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).alias("bounds"))
        side = lambda s: boxes.select(F.col("box").alias(f"{s}box"), F.col("n").alias(f"{s}n"), F.col("bounds").alias(s))
        dmin, dmax = _box_box_distances("a", "b")
        measured = (pairs.join(side("a"), "abox").join(side("b"), "bbox").where(dmin <= eps2)
                    .select("u", "v", "abox", "bbox", "an", "bn", (dmax <= eps2).alias("sure")).checkpoint())
        sure = measured.where("sure").select("u", "v").distinct()
        found = found.unionByName(sure)
        pairs = measured.where("not sure").join(sure, ["u", "v"], "left_anti")
        work = pairs.agg(F.sum(F.col("an") * F.col("bn"))).first()[0] or 0
        if work <= most_pairs * n_cores:
            pa, pb = (points.select(F.col("box").alias(f"{s}box"), F.col("x").alias(f"{s}x"), F.col("y").alias(f"{s}y")) for s in "ab")
            dx, dy = F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")
            near = pairs.join(pa, "abox").join(pb, "bbox").where(dx * dx + dy * dy <= eps2).select("u", "v")
            return found.unionByName(near).distinct()
        open_boxes = pairs.select(F.col("abox").alias("box")).union(pairs.select("bbox")).distinct()
        points = _split(points, boxes.join(open_boxes, "box", "left_semi")).checkpoint()
        quarter = lambda c: F.explode(F.transform(F.array(*map(F.lit, "0123")), lambda q: F.concat(F.col(c), q))).alias(c)
        pairs = pairs.select("u", "v", quarter("abox"), "bbox").select("u", "v", "abox", quarter("bbox")).checkpoint()
    return found.distinct()


def _cell_clusters(cores: DataFrame, eps2: float) -> DataFrame:
    """(cx, cy, cluster) for every cell holding cores.

    Components are first found over the links that boxes alone prove. Only undecided cell pairs
    that still lie in different components are then checked point by point, and the components
    they join are merged. Cells inside one hot spot are linked by their boxes, so their points are
    never paired.
    """
    sure, undecided, cell_id = _cell_links(cores, eps2)
    nodes = cell_id.select(F.col("cell_node").alias("node"))
    first = connected_components(nodes, sure).checkpoint()
    cu = first.select(F.col("node").alias("u"), F.col("component").alias("cu"))
    cv = first.select(F.col("node").alias("v"), F.col("component").alias("cv"))
    pending = undecided.join(cu, on="u").join(cv, on="v").where(F.col("cu") != F.col("cv"))
    links = _checked_links(pending, cores, eps2).join(cu, on="u").join(cv, on="v") \
        .select(F.col("cu").alias("u"), F.col("cv").alias("v"))
    merged = connected_components(first.select(F.col("component").alias("node")).distinct(), links)
    final = first.join(merged.select(F.col("node").alias("component"), F.col("component").alias("cluster")),
                       on="component")
    return cell_id.join(final.withColumnRenamed("node", "cell_node"), on="cell_node").select("cx", "cy", "cluster")


def _border_clusters(sites: DataFrame, cores: DataFrame, eps2: float) -> DataFrame:
    """(site_id, cluster) for non-core sites next to a core: the smallest adjacent cluster id."""
    boxes = _sub_boxes(cores.select("cx", "cy", "sx", "sy", "w", "x", "y")).join(
        cores.select("sx", "sy", "cluster").distinct(), on=["sx", "sy"])
    others = sites.where(~F.col("core")).select("site_id", "x", "y", "cx", "cy")
    candidates = _near_boxes(_around(others, cores.select("cx", "cy").distinct()),
                             boxes.select("cx", "cy", "sx", "sy", "sw", "box", "cluster"))
    dmin, dmax = _box_distances(F.col("x"), F.col("y"), "box")
    candidates = candidates.withColumns({"sure": dmax <= eps2, "open": (dmin <= eps2) & (dmax > eps2)})
    sure = candidates.where(F.col("sure")).groupBy("site_id").agg(F.min("cluster").alias("best"))
    open_rows = (candidates.where(F.col("open")).join(sure, on="site_id", how="left")
                 .where(F.col("best").isNull() | (F.col("cluster") < F.col("best")))
                 .select("site_id", "x", "y", "bsx", "bsy", "cluster"))
    fine_sure, fine_open = _refine(open_rows, cores, eps2)
    pts = cores.select("fx", "fy", F.col("x").alias("ox"), F.col("y").alias("oy"))
    dx, dy = F.col("x") - F.col("ox"), F.col("y") - F.col("oy")
    checked = (fine_open.select("site_id", "x", "y", "fx", "fy", "cluster").join(pts, on=["fx", "fy"])
               .where(dx * dx + dy * dy <= eps2).select("site_id", "cluster"))
    found = fine_sure.select("site_id", "cluster").unionByName(checked) \
        .select("site_id", F.col("cluster").alias("best"))
    return sure.unionByName(found).groupBy("site_id").agg(F.min("best").alias("cluster"))


def dbscan_sites(points: DataFrame, id_col: str, x: str, y: str, eps: float, min_samples: int) -> DataFrame:
    """(x, y, site_id, w, core, cluster) per distinct coordinate; cluster -1 is noise.

    ``points`` must have non-null coordinates; ``id_col`` is a unique comparable id.
    """
    eps2 = eps * eps
    work_root(points.sparkSession)
    # The site table feeds several branches below; materialise it so the points are read once.
    sites = _sites(points, id_col, x, y, eps).checkpoint()
    sites = core_sites(sites, eps, min_samples).checkpoint()
    cores = sites.where(F.col("core"))
    cores = cores.join(_cell_clusters(cores, eps2), on=["cx", "cy"]).checkpoint()
    border = _border_clusters(sites, cores, eps2)
    labelled = (sites.join(cores.select("site_id", F.col("cluster").alias("core_cluster")), on="site_id", how="left")
                .join(border, on="site_id", how="left"))
    return labelled.select("x", "y", "site_id", "w", "core",
                           F.coalesce(F.col("core_cluster"), F.col("cluster"), F.lit(-1).cast("long")).alias("cluster"))


def dbscan(points: DataFrame, id_col: str, x: str, y: str, eps: float, min_samples: int) -> DataFrame:
    """(id, cluster, role) for every point; role is 'core', 'border' or 'noise'."""
    sites = dbscan_sites(points, id_col, x, y, eps, min_samples)
    joined = points.select(id_col, F.col(x).alias("x"), F.col(y).alias("y")).join(
        sites.select("x", "y", "core", "cluster"), on=["x", "y"])
    role = F.when(F.col("core"), "core").when(F.col("cluster") >= 0, "border").otherwise("noise")
    return joined.select(id_col, F.col("cluster").cast("long").alias("cluster"), role.alias("role"))
