"""Import a forecast delivered as a results workbook, without its raw inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently, scratch_scope
from workhorizon.functions.columns import quoted
from workhorizon.functions.text import snake_case_name
from workhorizon.operators.reshape import union_all, unique_names
from workhorizon.plans.forecast.results import find_category_column
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.workbook_tables import ROW_NUMBER, read_workbook


def import_workbook(
    spark: SparkSession, path: str, output: str | None = None
) -> TableFolder:
    """Save each workbook sheet as a table and register a temporary view named after the sheet.

    Sheets and schemas are inferred from the workbook; see :func:`read_workbook`. The tables in
    ``output`` are replaced atomically, and are left unchanged if the workbook is unreadable.
    """
    sheet_store = TableFolder(spark, output)
    with scratch_scope(spark), sheet_store.transaction(replace_all=True):
        sheets = read_workbook(spark, path)
        table_names = dict(
            zip(sheets, unique_names([snake_case_name(sheet) for sheet in sheets]))
        )
        run_concurrently(
            lambda sheet: sheet_store.replace(
                table_names[sheet], sheets[sheet], sheet=sheet
            ),
            sheets,
        )
    for sheet, df in read_imported_sheets(sheet_store).items():
        df.createOrReplaceTempView(quoted(sheet))
    return sheet_store


def read_imported_sheets(sheet_store: TableFolder) -> dict[str, DataFrame]:
    """Read the tables of an imported workbook, keyed by sheet name."""
    return {
        sheet_store.properties(name)["sheet"]: sheet_store.read(name)
        for name in sheet_store
    }


def read_imported_figures(sheet_store: TableFolder) -> DataFrame:
    """Union all sheets of an imported results workbook into the schema used by charts."""

    def select_chart_columns(sheet: str, df: DataFrame) -> DataFrame:
        def cast_optional_column(name: str, data_type: str) -> Column:
            return (
                (F.col(name) if name in df.columns else F.lit(None))
                .cast(data_type)
                .alias(name)
            )

        return df.select(
            F.lit(sheet).alias("sheet"),
            ROW_NUMBER,
            cast_optional_column("area", "string"),
            cast_optional_column("position", "int"),
            cast_optional_column(
                find_category_column(df) or "component", "string"
            ).alias("category"),
            cast_optional_column("value", "double"),
            cast_optional_column("job_openings", "double"),
        )

    return union_all(
        select_chart_columns(*entry)
        for entry in read_imported_sheets(sheet_store).items()
    )
