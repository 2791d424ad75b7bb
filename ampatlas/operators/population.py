"""Extract resident populations from workbook cells and reconcile them against the workbook's control totals.

Columns are resolved by header, so their positions may change between editions. Pass `by` to process multiple
workbooks at once. Cells are only collected per sheet header or row, so group size is bounded by sheet width.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, literal, aliased_columns

# The layout of the population workbook.
REGION_SHEET = "Table 3"
STATE_SHEET = "Table 5"
YEAR_ROW = 5
HEADER_ROW = 6
STATE_COLUMN = 1
CODE_HEADER = "SA4 code"
NAME_HEADER = "SA4 name"

IS_VALID_POPULATION = (
    "ifnull(resident_population > 0 AND resident_population % 1 = 0, false)"
)


def _cell_value_expr(column: object, value_field: str = "number_value") -> str:
    return f"array_max(filter(cells, cell -> cell.col_no = {column}).{value_field})"


def _integer_string_expr(number_expr: str) -> str:
    return f"string(try_cast({number_expr} AS bigint))"


def _unpivot_years(
    cells: DataFrame, sheet: str, by: Sequence[str], year: int | None
) -> DataFrame:
    """Unpivot a sheet to one row per data row and year, with `state`, `code`, `name` and that year's `value`."""
    keys = [*by, "sheet"]
    cells = cells.filter(f"sheet = {literal(sheet)}")
    is_year_header = f"row_no = {YEAR_ROW} AND number_value " + (
        "IS NOT NULL" if year is None else f"= {int(year)}"
    )
    headers = (
        cells.filter(f"row_no IN ({YEAR_ROW}, {HEADER_ROW})")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                code_column=f"min(col_no) FILTER (WHERE row_no = {HEADER_ROW} AND text_value = '{CODE_HEADER}')",
                name_column=f"min(col_no) FILTER (WHERE row_no = {HEADER_ROW} AND text_value = '{NAME_HEADER}')",
                years=f"sort_array(collect_list(struct(number_value AS year, col_no)) FILTER (WHERE {is_year_header}))",
            )
        )
    )
    data_rows = (
        cells.filter(f"row_no > {HEADER_ROW}")
        .groupBy(*keys, "row_no")
        .agg(
            *aliased_columns(
                cells="collect_list(struct(col_no, number_value, text_value))"
            )
        )
    )
    # The latest year is also the header of a growth column, so keep only the leftmost column for each year.
    year_columns_expr = "filter(years, (y, i) -> i = 0 OR y.year != years[i - 1].year)"
    values_expr = f"transform({year_columns_expr}, y -> named_struct('year', y.year, 'value', {_cell_value_expr('y.col_no')}))"
    parsed_rows = data_rows.join(headers, keys).selectExpr(
        *by,
        "row_no",
        f"{_cell_value_expr(STATE_COLUMN)} AS state",
        f"if(name_column IS NULL, NULL, {_cell_value_expr('code_column')}) AS code",
        f"{_cell_value_expr('name_column', 'text_value')} AS name",
        f"{values_expr} AS by_year",
    )
    return parsed_rows.selectExpr("*", "inline(by_year)").drop("by_year")


def extract_population(
    cells: DataFrame, by: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Extract each 2021 region's unvalidated population for one or all years, skipping subtotals and footnotes."""
    return (
        _unpivot_years(cells, REGION_SHEET, by, year)
        .filter("state IS NOT NULL AND code IS NOT NULL")
        .selectExpr(
            *by,
            "row_no",
            "try_cast(year AS bigint) AS population_year",
            f"{_integer_string_expr('state')} AS state_code",
            f"{_integer_string_expr('code')} AS sa4_code_2021",
            "name AS population_sa4_name",
            "value AS resident_population",
        )
    )


def extract_control_totals(
    cells: DataFrame, by: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Extract the `control_total` for each state and year from the state's first row in the totals sheet."""
    return (
        _unpivot_years(cells, STATE_SHEET, by, year)
        .filter("state % 1 = 0 AND year % 1 = 0")
        .groupBy(
            *by,
            *aliased_columns(
                state_code=_integer_string_expr("state"),
                population_year="try_cast(year AS bigint)",
            ),
        )
        .agg(*aliased_columns(control_total="min_by(value, row_no)"))
    )


def reconcile_population(
    cells: DataFrame, by: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Compare the sum of regional populations with the control total for each state and year."""
    keys = [*by, "state_code", "population_year"]
    state_totals = (
        extract_population(cells, by, year)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                region_count="count(*)",
                bad_value_count=f"count_if(NOT {IS_VALID_POPULATION})",
                population_sum="sum(resident_population)",
            )
        )
    )
    return with_columns(
        state_totals.join(extract_control_totals(cells, by, year), keys, "left"),
        difference="population_sum - control_total",
        reconciled="ifnull(population_sum - control_total = 0, false)",
    )


def validate_workbooks(
    workbooks: DataFrame, cells: DataFrame, state: str, year: int
) -> DataFrame:
    """Return a `status` and reconciliation metrics per workbook (`file_id`, `problem`) for one state and year."""
    reconciliation = reconcile_population(cells, ["file_id"], year).filter(
        f"state_code = {literal(state)}"
    )
    return workbooks.join(reconciliation, "file_id", "left").selectExpr(
        "file_id",
        """CASE
            WHEN problem IS NOT NULL THEN 'unreadable'
            WHEN region_count IS NULL THEN 'no_regions'
            WHEN bad_value_count > 0 THEN 'bad_values'
            WHEN control_total IS NULL THEN 'no_total'
            WHEN NOT reconciled THEN 'mismatch'
            ELSE 'ok' END AS status""",
        "region_count",
        "bad_value_count",
        "population_sum",
        "control_total",
    )
