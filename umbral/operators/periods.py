"""Classification of every period with the official parameter set of that period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from umbral.operators.parameters import attach_official_parameters
from umbral.operators.rules import ParamColumns, classify
from umbral.schema import FINAL_RESULTS_COLUMNS

ALL_PERIODS_COLUMNS = [*FINAL_RESULTS_COLUMNS, "param_set"]


def classified(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Rows whose well-formed period lies in exactly one official window, with all of the
    rules' columns beside their own. Other rows are left out."""
    return attach_official_parameters(rows, parameters).transform(classify, ParamColumns.from_columns())


def final_results_all_periods(earnings: DataFrame, parameters: DataFrame) -> DataFrame:
    """Classify every row whose well-formed period lies in exactly one official window.

    Rows with NULL, malformed or uncovered periods are left out. The rule chain is
    the one of the single-period classification, fed with per-row parameter columns.
    """
    return classified(earnings, parameters).select(*ALL_PERIODS_COLUMNS)
