"""Templates that define the file names and column headers of the workbooks sent to staff."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from rxtally.functions.layout import file_safe
from rxtally.operators.frames import single_row_df
from rxtally.periods import reporting_period
from rxtally.sinks.workbooks import ROWS_PER_SHEET, column_letters, render_sheets
from rxtally.sources.workbooks import SheetLayout


@dataclass(frozen=True)
class WorkbookTemplate:
    """Template for one workbook type. Per-department file names are prefixed with the department."""

    name: str
    title: str
    headers: Mapping[str, str]
    per_department: bool = False
    number_columns: tuple[str, ...] = ()

    @property
    def layout(self) -> SheetLayout:
        """The sheet layout used to read the workbook back."""
        columns = {
            name: column_letters(index) for index, name in enumerate(self.headers)
        }
        return SheetLayout(
            columns,
            banner_rows=1,
            number_columns=self.number_columns,
            keep_blank_rows=True,
        )

    def dated_title(self, today: date) -> Column:
        """Return a column with each row's target file name, without the extension."""
        base_title = lit(
            self.title.format(today=today, period=reporting_period(today).label())
        )
        title = (
            concat(file_safe(col("department")), base_title)
            if self.per_department
            else base_title
        )
        return title.alias("title")

    def render(
        self,
        df: DataFrame,
        departments: DataFrame,
        today: date,
        rows_per_sheet: int = ROWS_PER_SHEET,
    ) -> DataFrame:
        """Render rows into sheets by `position`. Every expected workbook is included, even if empty."""
        title = self.dated_title(today)
        spark = df.sparkSession
        expected_titles = (
            departments.select(title)
            if self.per_department
            else single_row_df(spark, title)
        )
        titled_rows = df.select(title, "position", *self.headers)
        return render_sheets(titled_rows, expected_titles, self.headers, rows_per_sheet)


MERGED_REGISTER = WorkbookTemplate(
    "merged_register",
    "",
    {
        "unit": "Отделение",
        "rx_number": "Серия и номер",
        "issued_raw": "Дата выписки",
        "doctor": "ФИО врача",
        "insurance_id": "СНИЛС",
        "patient_raw": "ФИО пациента",
        "category_code": "Код категории",
        "address": "Адрес",
        "drug": "Препарат",
        "quantity": "Количество",
    },
    per_department=True,
    number_columns=("quantity",),
)
MISSING_BOOKING = WorkbookTemplate(
    "report_missing_booking",
    " - нет записи в кабинет выписки рецептов на {today}",
    {
        "unit": "Отделение",
        "issue_date": "Дата выписки",
        "insurance_id": "СНИЛС",
        "patient": "ФИО пациента",
    },
    per_department=True,
)
UNMARKED_ATTENDANCE = WorkbookTemplate(
    "report_unmarked_attendance",
    "_Не проставлена явка о приеме, но выписан рецепт",
    {
        "site": "Подразделение",
        "cabinet": "Кабинет",
        "patient": "ФИО пациента",
        "slot_label": "Время приема по записи",
    },
)
UNIT_COMPLIANCE = WorkbookTemplate(
    "report_unit_compliance",
    "_Свод по выписанным рецептам не по регламенту {period}",
    {
        "unit": "Отделение",
        "total": "Всего рецептов",
        "compliant": "Из них по регламенту",
        "pct": "% по регламенту",
    },
)
DASHBOARD = WorkbookTemplate(
    "report_indicator_dashboard",
    "agg_22",
    {"division": "Подразделение", "value": "% по показателю 22"},
)
