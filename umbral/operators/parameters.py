"""Attach the parameter set in force to each earnings row.

The named sets are read once and become one array constant of the query. Each row picks the
set whose window covers its period, in a projection: no join, no shuffle, in batch and
in streams alike, for any number of sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.functions.periods import is_month_text
from umbral.schema import MONEY, PARAMETER_COLUMNS, PARAMETER_SCHEMA, RATE

VALUE_COLUMNS = {
    "threshold_amount": MONEY,
    "category_a_multiplier": RATE,
    "category_b_multiplier": RATE,
    "category_c_multiplier": RATE,
    "fallback_multiplier": RATE,
    "tax_discrepancy_tolerance": RATE,
    "iva_reference_rate": RATE,
    "presumptive_base": MONEY,
}


def covers(period: Column, first: Column, last: Column) -> Column:
    """Period within the inclusive window; a NULL last period is open-ended."""
    return is_month_text(period) & (period >= first) & (last.isNull() | (period <= last))


def set_constants(parameters: DataFrame) -> Column:
    """The parameter sets as one array of structs. The table has a row for each set that people named."""
    rows = parameters.select(*PARAMETER_COLUMNS).orderBy("param_set").collect()
    types = {f.name: VALUE_COLUMNS.get(f.name, f.dataType).simpleString() for f in PARAMETER_SCHEMA.fields}
    # As SQL text, which Spark folds into one constant.
    value = lambda v: "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    sets = [", ".join(f"'{c}', CAST({value(row[c])} AS {kind})" for c, kind in types.items()) for row in rows]
    none = ", ".join(f"'{c}', CAST(NULL AS {kind})" for c, kind in types.items())
    return F.expr(f"array({', '.join(f'named_struct({s})' for s in sets)})" if sets else f"slice(array(named_struct({none})), 1, 0)")


def attach_parameter_sets(earnings: DataFrame, parameters: DataFrame) -> DataFrame:
    """Rows whose period lies in exactly one window of ``parameters``, with that set's
    name (``param_set``) and values as columns. Other rows (NULL, malformed or
    uncovered periods, or periods covered twice) are left out; repeats stay."""
    period = F.col("period")
    in_force = F.filter(set_constants(parameters), lambda s: (period >= s["first_period"]) & (s["last_period"].isNull() | (period <= s["last_period"])))
    found = earnings.where(is_month_text(period)).withColumn("_sets", in_force).where(F.size("_sets") == 1)
    return found.withColumns({c: F.get("_sets", F.lit(0))[c] for c in ["param_set", *VALUE_COLUMNS]}).drop("_sets")


def attach_official_parameters(earnings: DataFrame, parameters: DataFrame) -> DataFrame:
    """As :func:`attach_parameter_sets`, over the official sets only."""
    return attach_parameter_sets(earnings, parameters.where(F.col("is_official")))
