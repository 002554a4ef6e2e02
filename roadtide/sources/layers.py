"""GIS layer export: CSV with a `WKT` column and a `.prj` sidecar for each part file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, size

from roadtide.functions import lines, wkb
from roadtide.operators.numbering import number_rows
from roadtide.sources.files import Location

# WKT definition of the EPSG:2163 equal-area projection.
PLANE_PRJ = (
    'PROJCS["US National Atlas Equal Area",GEOGCS["Clarke 1866 Authalic Sphere",'
    'DATUM["Not_specified_based_on_Clarke_1866_Authalic_Sphere",'
    'SPHEROID["Clarke 1866 Authalic Sphere",6370997,0]],PRIMEM["Greenwich",0],'
    'UNIT["degree",0.0174532925199433]],PROJECTION["Lambert_Azimuthal_Equal_Area"],'
    'PARAMETER["latitude_of_center",45],PARAMETER["longitude_of_center",-100],'
    'PARAMETER["false_easting",0],PARAMETER["false_northing",0],UNIT["metre",1],'
    'AUTHORITY["EPSG","2163"]]'
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish(features: DataFrame, path: str, as_points: bool) -> DataFrame:
    """Overwrite a layer with features (`feature_id, xs, ys`), numbered and sorted by ID.

    Return the written features with their WKB `geom`, point count, length and bounding box.
    """
    spark = features.sparkSession
    coords_sql = "array_join(zip_with(xs, ys, (x, y) -> concat(x, ' ', y)), ',')"
    wkt = expr(
        f"concat('{'POINT' if as_points else 'LINESTRING'}(', {coords_sql}, ')')"
    )
    numbered = number_rows(features, "feature_no", ["feature_id"]).orderBy("feature_no")
    layer = numbered.withColumn("WKT", wkt).drop("xs", "ys", "out_of")
    layer.write.options(**_CSV_OPTIONS).csv(path, "overwrite")
    for part_file in Location(spark, path).files():
        Location(spark, f"{part_file.removesuffix('.csv')}.prj").write_text(PLANE_PRJ)

    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, layer.schema, pathGlobFilter="*.csv"
    )
    axis_sql = "transform(split(split(WKT, '[()]')[1], ','), p -> double(split_part(p, ' ', {})))"
    df = df.withColumns(
        {"xs": expr(axis_sql.format(1)), "ys": expr(axis_sql.format(2))}
    )
    bbox_exprs = (
        f"array_{agg}({axis}s) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    return df.select(
        *layer.drop("WKT").columns,
        wkb.encode_standard_wkb(col("xs"), col("ys"), as_points).alias("geom"),
        size("xs").alias("n_points"),
        (lit(0.0) if as_points else lines.length()).alias("length_m"),
        *map(expr, bbox_exprs),
    )
