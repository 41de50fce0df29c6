"""Schema evolution: reconcile a table's schema with that of an incoming batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyflow.errors import SchemaConflictError
from tallyflow.functions.columns import any_of, column

# A type can widen to any later type in its chain: Parquet reads the narrower type as the wider one losslessly.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
# Within each type family, incoming values are cast to the stored type, provided the cast is lossless.
_CONVERTIBLE_TYPES = (
    NumericType,
    (DateType, TimestampNTZType),
    (DateType, TimestampType),
)
# Integer maximums that round up when cast to floating point. The cast back saturates, which hides the precision loss.
_SATURATING_CAST_LIMITS = {
    (IntegerType(), FloatType()): 2**31 - 1,
    (LongType(), FloatType()): 2**63 - 1,
    (LongType(), DoubleType()): 2**63 - 1,
}


def evolve_schema(
    stored: StructType, incoming: StructType, widen: bool = False, prefix: str = ""
) -> StructType:
    """Merge two schemas: stored columns first, then new ones, all nullable. Names match case-insensitively.

    Nested structs are merged recursively. With `widen`, integers and floats are widened to the incoming type.
    Otherwise, a top-level column with a numeric or date/timestamp mismatch keeps its stored type (see
    `has_lossy_cast`). Any other mismatch raises `SchemaConflictError`, whereas a union would silently cast one side.
    """
    incoming_by_name = {field.name.lower(): field for field in incoming}
    if len(incoming_by_name) != len(incoming):
        raise SchemaConflictError(
            f"column names differ only in case: {', '.join(prefix + n for n in incoming.names)}"
        )
    field_pairs = [
        (field, incoming_by_name.pop(field.name.lower(), field)) for field in stored
    ]
    fields = []
    for field, incoming_field in (
        *field_pairs,
        *((new_field, new_field) for new_field in incoming_by_name.values()),
    ):
        stored_type = field.dataType
        incoming_type = incoming_field.dataType
        keep_stored_type = (
            not prefix
            and _needs_conversion(stored_type, incoming_type)
            and not (widen and _can_widen(stored_type, incoming_type))
        )
        fields.append(
            StructField(
                field.name,
                (
                    stored_type
                    if keep_stored_type
                    else _common_type(
                        stored_type, incoming_type, widen, prefix + field.name
                    )
                ),
            )
        )
    return StructType(fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align the columns of `df` with the casing, order and types in `schema`. Missing columns are not added."""
    input_columns = {name.lower() for name in df.columns}
    if conversions := _get_type_conversions(df, schema):
        df = df.withColumns(
            {
                field.name: column(field.name).try_cast(stored_type)
                for field, stored_type in conversions
            }
        )
    return df.to(
        StructType([field for field in schema if field.name.lower() in input_columns])
    )


def has_lossy_cast(df: DataFrame, schema: StructType) -> Column:
    """Return a predicate matching rows where a round-trip cast through the types in `schema` would change a value."""
    loss_conditions = []
    for field, stored_type in _get_type_conversions(df, schema):
        value = column(field.name)
        loss_conditions.append(
            ~value.try_cast(stored_type).try_cast(field.dataType).eqNullSafe(value)
        )
        for type_pair in {
            (field.dataType, stored_type),
            (stored_type, field.dataType),
        } & _SATURATING_CAST_LIMITS.keys():
            loss_conditions.append(
                value.try_cast(type_pair[0]).eqNullSafe(
                    _SATURATING_CAST_LIMITS[type_pair]
                )
            )
    return any_of(loss_conditions)


def _get_type_conversions(
    df: DataFrame, schema: StructType
) -> list[tuple[StructField, DataType]]:
    stored_types = {field.name.lower(): field.dataType for field in schema}
    candidates = (
        (field, stored_types.get(field.name.lower(), field.dataType))
        for field in df.schema
    )
    return [
        (field, stored_type)
        for field, stored_type in candidates
        if _needs_conversion(stored_type, field.dataType)
    ]


def _can_widen(from_type: DataType, to_type: DataType) -> bool:
    return from_type == to_type or any(
        from_type in chain and to_type in chain[chain.index(from_type) :]
        for chain in _WIDENING_CHAINS
    )


def _needs_conversion(stored: DataType, incoming: DataType) -> bool:
    same_family = any(
        isinstance(stored, family) and isinstance(incoming, family)
        for family in _CONVERTIBLE_TYPES
    )
    return same_family and not _can_widen(incoming, stored)


def _common_type(
    stored: DataType, incoming: DataType, widen: bool, field_path: str
) -> DataType:
    match stored, incoming:
        case NullType(), NullType():
            raise SchemaConflictError(
                f"column {field_path} has no type; cast its nulls to one"
            )
        case _, NullType():
            return stored
        case StructType(), StructType():
            return evolve_schema(stored, incoming, widen, f"{field_path}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                _common_type(
                    stored.elementType, incoming.elementType, widen, f"{field_path}[]"
                )
            )
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            return MapType(
                stored.keyType,
                _common_type(
                    stored.valueType, incoming.valueType, widen, f"{field_path}[]"
                ),
            )
    if _can_widen(incoming, stored):
        return stored
    if widen and _can_widen(stored, incoming):
        return incoming
    raise SchemaConflictError(
        f"column {field_path} is stored as {stored.simpleString()} but arrives as {incoming.simpleString()}"
    )
