"""Date dimension and rollups over the date hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerosift.functions.literals import quoted
from aerosift.operators.joins import sum_by_group, union_all


def build_date_dimension(df: DataFrame, date_column: str) -> DataFrame:
    """Build a daily date dimension covering full years, from the earliest date to the latest."""
    quoted_date = quoted(date_column)
    return (
        df.agg(
            expr(
                f"sequence(year(min({quoted_date})), year(max({quoted_date}))) AS years"
            )
        )
        .selectExpr("explode(years) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
        .selectExpr(
            "day AS calendar_date",
            "year(day) AS calendar_year",
            "quarter(day) AS quarter_no",
            "concat('Qtr ', quarter(day)) AS quarter_label",
            "month(day) AS month_no",
            "date_format(day, 'MMMM') AS month_name",
            "day(day) AS day_of_month",
        )
    )


def rollup_by_period(df: DataFrame, date_column: str) -> DataFrame:
    """Sum all other columns per ``drill_level`` and ``period``, from grand total down to day.

    Rows are pre-aggregated by day, so only the daily totals are replicated across the five levels.
    """
    quoted_date = quoted(date_column)
    periods_df = sum_by_group(df, [date_column]).selectExpr(
        f"""stack(5, 'ALL', 'ALL',
                     'YEAR', substring({quoted_date}, 1, 4),
                     'QUARTER', concat(substring({quoted_date}, 1, 4), '-Q', quarter({quoted_date})),
                     'MONTH', substring({quoted_date}, 1, 7),
                     'DAY', string({quoted_date})) AS (drill_level, period)""",
        f"* EXCEPT ({quoted_date})",
    )
    grand_total_df = df.sparkSession.sql("SELECT 'ALL' AS drill_level, 'ALL' AS period")
    return sum_by_group(
        union_all([periods_df, grand_total_df]), ["drill_level", "period"]
    )
