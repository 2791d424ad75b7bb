"""Jobs that process downloaded files, either from the landing table or from `read_folder`.

Files are validated independently: an invalid file is reported with a reason and does not block the others.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, literal
from ampatlas.operators.boundaries import (
    REGION_CHECKS,
    from_wkb,
    inspect_geometries,
    count_release_violations,
)
from ampatlas.operators.checks import CheckFailed, require_equal
from ampatlas.operators.cleaning import clean_register
from ampatlas.operators.crs import GDA2020, with_epsg
from ampatlas.operators.downloads import current_copies
from ampatlas.operators.joins import measure
from ampatlas.operators.population import extract_population, validate_workbooks
from ampatlas.operators.regions import RegionIndex
from ampatlas.schemas import REGION_ATTRIBUTES
from ampatlas.session import checkpoint
from ampatlas.settings import DEFAULT_STUDY, StudyConfig
from ampatlas.sources.delimited import decode_correspondences, decode_registers
from ampatlas.sources.files import accepted, of_kind, rejected_files
from ampatlas.sources.published import GeoTable, Table
from ampatlas.sources.shapefiles import decode_zipped_shapefiles, shapefile_problems
from ampatlas.sources.storage import AnyPath
from ampatlas.sources.workbooks import decode_workbooks

LINE_ID = ("file_id", "line_no")


def find_problems(landed: DataFrame) -> DataFrame:
    """Return the landed files that their reader rejects or flags, with the reason in `problem`."""
    problems = (
        rejected_files(decode_registers(of_kind(landed, "register")))
        .union(
            rejected_files(decode_correspondences(of_kind(landed, "correspondence")))
        )
        .union(rejected_files(decode_workbooks(of_kind(landed, "population"))))
        .union(
            shapefile_problems(decode_zipped_shapefiles(of_kind(landed, "boundaries")))
        )
    )
    return landed.select("file_id", "file_path", "kind", "source_url").join(
        measure(problems).for_join(), "file_id"
    )


def publish_register_files(
    files: DataFrame,
    aliases: DataFrame,
    regions: DataFrame,
    folder: AnyPath,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Clean the latest copy of each CSV file, assign regions, and publish `records` and `rejected_files`."""
    spark = files.sparkSession
    # One file may hold much of the register, so repartition by line before processing to avoid skew.
    decoded = checkpoint(decode_registers(current_copies(files)).repartition(*LINE_ID))
    raw = accepted(decoded)
    cleaned = clean_register(raw, aliases, LINE_ID, stored=True)
    located = (
        RegionIndex(regions, study.tolerance_m, row_id=LINE_ID)
        .assign(cleaned)
        .drop("sa4_match_distance_m")
    )

    records_table = Table(spark, f"{folder}/records")
    version = records_table.stage(located)
    require_equal("rows_preserved", version.rows, raw.count())
    Table(spark, f"{folder}/rejected_files").publish(rejected_files(decoded))
    version.publish()
    return records_table.read()


def publish_boundary_files(
    archives: DataFrame, folder: AnyPath, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Publish the state's regions from each valid archive as GeoParquet, and return every archive's `status`."""
    decoded = checkpoint(inspect_geometries(decode_zipped_shapefiles(archives)))
    features = accepted(decoded)
    validation_statuses = count_release_violations(
        features, study.state, ["file_id"]
    ).selectExpr(
        "file_id",
        "feature_count",
        "region_count",
        f"""CASE
            WHEN region_count = 0 THEN 'no_regions'
            WHEN {" + ".join(REGION_CHECKS)} > 0 THEN 'failed_checks'
            ELSE 'published' END AS status""",
    )
    rejected_statuses = rejected_files(decoded).selectExpr(
        "file_id",
        "0L",
        "0L",
        "if(problem IN ('bad_archive', 'incomplete'), problem, 'no_features')",
    )
    statuses = checkpoint(validation_statuses.union(rejected_statuses))

    valid_file_ids = measure(statuses.filter("status = 'published'").select("file_id"))
    state_features = features.filter(
        f"ste_code26 = {literal(study.state)} AND status = 'valid'"
    )
    publishable_features = state_features.join(valid_file_ids.for_join(), "file_id")
    regions = publishable_features.selectExpr(
        "file_id", *REGION_ATTRIBUTES, "geometry_wkb AS geometry"
    )
    GeoTable(archives.sparkSession, folder, "MultiPolygon").publish(
        with_epsg(regions, "geometry", GDA2020)
    )
    return statuses


def publish_workbooks(
    workbooks: DataFrame, folder: AnyPath, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Publish the state's populations from each workbook that reconciles, and return every workbook's `status`."""
    decoded = checkpoint(decode_workbooks(workbooks))
    cells = accepted(decoded)
    read_results = workbooks.select("file_id").join(
        rejected_files(decoded), "file_id", "left"
    )
    statuses = checkpoint(
        validate_workbooks(read_results, cells, study.state, study.year)
    )

    valid_file_ids = measure(statuses.filter("status = 'ok'").select("file_id"))
    population = extract_population(
        cells.join(valid_file_ids.for_join(), "file_id"), ["file_id"], study.year
    )
    Table(workbooks.sparkSession, folder).publish(
        population.filter(f"state_code = {literal(study.state)}")
    )
    return statuses


def boundaries_from_shapefile(decoded: DataFrame) -> DataFrame:
    """Convert a decoded shapefile to the boundary table that `publish_regions` expects. Fail on any problem."""
    decoded = checkpoint(decoded)
    if problem_row := shapefile_problems(decoded).first():
        raise CheckFailed(problem_row.problem, "the shapefile cannot be used")
    shapefiles = decoded.select("file_id", "epsg").distinct().take(2)
    require_equal("one_shapefile", len(shapefiles), 1)
    features = with_columns(decoded, geometry=from_wkb("geometry_wkb")).select(
        *REGION_ATTRIBUTES, "geometry"
    )
    return with_epsg(features, "geometry", shapefiles[0].epsg)
