"""Cast incoming values to a table's schema and report validation errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_integer, parse_money, parse_time
from starloom.functions.text import exceeds_max_length
from starloom.functions.times import instant_to_utc, round_to_minute
from starloom.model.specs import Field, Table

# The category of each type, as used in error codes such as "not_money".
_TYPE_CATEGORIES = {
    "bigint": "integer",
    "int": "integer",
    "decimal": "money",
    "timestamp_ntz": "time",
}


def _type_category(field: Field) -> str:
    base_type = field.type.partition("(")[0]
    return _TYPE_CATEGORIES.get(base_type, base_type)


def _try_cast_field(field: Field, source_type: str | None) -> Column:
    value = F.col(field.name)
    if source_type is None:
        return F.lit(field.default).cast(field.type)
    if source_type == field.type:
        return value
    match source_type, _type_category(field):
        case "string", "integer":
            return parse_integer(value, field.type)
        case "string", "money":
            return parse_money(value, field.type)
        case "string", "time":
            return parse_time(value)
        case "timestamp", "time":
            return instant_to_utc(value)
    return value.try_cast(field.type)


def try_cast_columns(df: DataFrame, table: Table) -> dict[str, Column]:
    """Build a cast to the declared type for each table column. Failed casts yield null."""
    source_types = dict(df.dtypes)
    cast_columns = {}
    for field in table.fields:
        value = _try_cast_field(field, source_types.get(field.name))
        cast_columns[field.name] = (
            round_to_minute(value) if field.whole_minutes else value
        )
    return cast_columns


def coerce_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns and add any that are missing. Other columns pass through."""
    return df.withColumns(try_cast_columns(df, table))


def domain_errors(df: DataFrame, table: Table) -> dict[str, Column]:
    """Return an error code per column: ``too_long``, ``not_<category>``, or null if valid."""
    source_types = dict(df.dtypes)
    errors = {}
    for field in table.fields:
        error = F.lit(None).cast("string")
        if field.name in source_types:
            cast_value = _try_cast_field(field, source_types[field.name])
            if field.width is not None:
                error = F.when(exceeds_max_length(cast_value, field.width), "too_long")
            elif source_types[field.name] != field.type:
                cast_failed = F.col(field.name).isNotNull() & cast_value.isNull()
                error = F.when(cast_failed, f"not_{_type_category(field)}")
        errors[field.name] = error
    return errors


def validation_errors(df: DataFrame, table: Table) -> dict[str, Column]:
    """Return ``domain_errors``, plus ``missing`` where a required column is null."""
    errors = domain_errors(df, table)
    for column in table.required_columns:
        value = F.col(column) if column in df.columns else F.lit(table[column].default)
        errors[column] = F.when(value.isNull(), "missing").otherwise(errors[column])
    return errors


def bad_columns(df: DataFrame, table: Table) -> Column:
    """List a row's invalid columns as a sorted, comma-separated string; empty if none."""
    errors = sorted(validation_errors(df, table).items())
    return F.concat_ws(
        ",", *(F.when(error.isNotNull(), name) for name, error in errors)
    )


def format_validation_errors(df: DataFrame, table: Table) -> Column:
    """A row's problems as text, such as ``order_amount: not_money``; empty if it has none."""
    errors = validation_errors(df, table).items()
    return F.concat_ws(
        "; ", *(F.concat(F.lit(f"{name}: "), error) for name, error in errors)
    )
