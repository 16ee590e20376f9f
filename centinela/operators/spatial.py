"""Grid operators: range semi-join of points to cells, presence update, geometry.

Points fall in a cell when they lie in the closed square of half-width
`half` around its centre. Points are bucketed on a regular lattice of
side 2 * half; each cell is replicated to the (at most 3 x 3) lattice
buckets its square touches, and the join is an equi-join on the bucket
with the exact inclusive test on top. A point on an edge hits both
cells, on a corner all four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centinela.functions.geo import mercator_rings, ring_centroid
from centinela.schemas import CONFIRMED

# Grid layers up to this many cells, copies for several buckets counted, are broadcast to the point scan.
MAX_BROADCAST_CELLS = 2_000_000
# So many cell IDs share one map document, which one task puts together.
COLLECTION_CELLS = 50_000


def _bucket_range(lo, hi, width: float):
    return F.sequence(F.floor(lo / width).cast("bigint"), F.floor(hi / width).cast("bigint"))


def located_points(cases: DataFrame) -> DataFrame:
    """Confirmed cases with usable coordinates (not NULL, not NaN)."""
    usable = (F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
              & ~F.isnan("latitud") & ~F.isnan("longitud"))
    return cases.where((F.col("estado") == CONFIRMED) & usable)


def cells_with_points(grid: DataFrame, points: DataFrame, half: float = 0.25,
                      group: list[str] | None = None) -> DataFrame:
    """(FID, *group, n_points) for cells whose closed square holds at least one point."""
    group = group or []
    width = 2.0 * half
    cells = (grid.where(F.col("xcoord").isNotNull() & F.col("ycoord").isNotNull()
                        & ~F.isnan("xcoord") & ~F.isnan("ycoord"))
             .select("FID", "xcoord", "ycoord")
             .withColumn("bx", F.explode(_bucket_range(F.col("xcoord") - half, F.col("xcoord") + half, width)))
             .withColumn("by", F.explode(_bucket_range(F.col("ycoord") - half, F.col("ycoord") + half, width))))
    pts = points.select(*group, "longitud", "latitud",
                        F.floor(F.col("longitud") / width).cast("bigint").alias("bx"),
                        F.floor(F.col("latitud") / width).cast("bigint").alias("by"))
    if cells.count() <= MAX_BROADCAST_CELLS:
        cells = F.broadcast(cells)
    joined = pts.join(cells, ["bx", "by"], "inner").where(
        (F.abs(F.col("longitud") - F.col("xcoord")) <= half) & (F.abs(F.col("latitud") - F.col("ycoord")) <= half))
    return joined.groupBy("FID", *group).agg(F.count(F.lit(1)).alias("n_points"))


def update_presence(grid: DataFrame, cases: DataFrame, half: float = 0.25, disease: str = "Dengue",
                    label: str = "dengue_SA") -> DataFrame:
    """Cells with presence before and after: a hit turns 0 into 1; presence never reverts, NULL stays."""
    points = located_points(cases).where(F.col("evento") == disease)
    hit = cells_with_points(grid, points, half).select("FID", F.lit(True).alias("_hit"))
    before = F.col(label)
    joined = grid.join(hit, "FID", "left")
    is_hit = F.coalesce(F.col("_hit"), F.lit(False))
    after = F.when(is_hit & before.isin(0, 1), F.lit(1)).otherwise(before)
    return joined.select("*", before.alias(f"{label}_before"), after.alias("_after"),
                         (is_hit & F.coalesce(before == 0, F.lit(False))).alias("newly_marked")) \
        .drop("_hit", label).withColumnRenamed("_after", label)


def layer_centre(grid: DataFrame) -> DataFrame:
    """Mean of the cells' first-ring area centroids, and the cell count."""
    c = ring_centroid(F.element_at("geometry", 1))
    return grid.select(c.alias("c")).agg(
        F.avg("c.cx").alias("cx"), F.avg("c.cy").alias("cy"), F.count(F.lit(1)).alias("n_cells"))


def reproject_cells(grid: DataFrame) -> DataFrame:
    return grid.select("FID", mercator_rings("geometry").alias("geometry_3857"))


def colour(v):
    """'#rr00bb' with r = floor(255 v) and b = 255 - r, lower-case hex."""
    r = F.floor(F.lit(255) * v).cast("int")
    return F.format_string("#%02x00%02x", r, F.lit(255) - r)


def map_features(grid: DataFrame, risk: DataFrame) -> DataFrame:
    """One GeoJSON feature text per cell, with favourability v and its colour."""
    joined = grid.select("FID", "geometry").join(risk.select("FID", "v"), "FID", "left")
    col = colour(F.col("v"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("FID"), F.col("v").alias("favourability"), col.alias("color")).alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry")))
    return joined.select("FID", "v", col.alias("color"), feature.alias("feature"))


def feature_collections(features: DataFrame, cells: int = COLLECTION_CELLS) -> DataFrame:
    """The layer as complete FeatureCollection documents, one per block of `cells` cell IDs; an empty layer is one, too."""
    opening, closing = '{"type": "FeatureCollection", "features": [', "]}"
    blocks = features.groupBy(F.floor(F.col("FID") / cells).alias("block")).agg(F.concat(
        F.lit(opening),
        F.concat_ws(", ", F.sort_array(F.collect_list(F.struct("FID", "feature"))).getField("feature")),
        F.lit(closing)).alias("value")).select("value")
    empty = features.agg(F.count(F.lit(1)).alias("n")).where("n = 0").select(F.lit(opening + closing).alias("value"))
    return blocks.union(empty)
