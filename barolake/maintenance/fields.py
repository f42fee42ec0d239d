"""Schema evolution for silver: add fields sent by newer boards without rewriting existing rows."""

from collections.abc import Sequence

from pyspark.sql.types import DataType

from barolake.operators.decode import LEVELS, AddedField
from barolake.schemas import BRONZE, ENVELOPE, INT, READING, SILVER, STRING, schema
from barolake.sources.tables import SILVER_NAME, Lake, Table, create_single_row_df

_FIELD_SCHEMA = schema(position=INT, **dict.fromkeys(AddedField._fields, STRING))


def add_fields(lake: Lake, fields: Sequence[AddedField]) -> None:
    """Register additional fields for the silver stream to decode and store when it next starts.

    Existing rows read as null in the new columns, and ``lake.silver`` still returns all rows with
    the base schema. Re-adding a field is a no-op; redefining one raises ``ValueError``.
    """
    fields_by_name = {field.name.lower(): field for field in get_added_fields(lake)}
    reserved_names = schema(BRONZE, ENVELOPE, READING, SILVER).names
    n_existing = len(fields_by_name)
    for field in fields:
        field = field._replace(
            data_type=DataType.fromDDL(field.data_type).simpleString()
        )
        if field.level not in LEVELS:
            raise ValueError(f"a message has no level {field.level}")
        if (
            field.name.lower() in reserved_names
            or fields_by_name.setdefault(field.name.lower(), field) != field
        ):
            raise ValueError(f"the column {field.name} exists and cannot be changed")
    for position, field in list(enumerate(fields_by_name.values()))[n_existing:]:
        _registry_table(lake).append(
            create_single_row_df(
                lake.spark, _FIELD_SCHEMA, position=position, **field._asdict()
            )
        )


def get_added_fields(lake: Lake) -> list[AddedField]:
    """Return the fields added to the lake's silver table, oldest first."""
    registry = _registry_table(lake)
    rows = registry.read().collect() if registry.folder.exists() else []
    return [AddedField(*field) for _, *field in sorted(rows)]


def extended_silver_table(
    lake: Lake, added_fields: Sequence[AddedField] | None = None
) -> Table:
    """Return the silver table with the added columns appended to its base schema."""
    added_fields = get_added_fields(lake) if added_fields is None else added_fields
    columns = {field.name: DataType.fromDDL(field.data_type) for field in added_fields}
    return lake.table(SILVER_NAME, schema(SILVER, **columns), lake.silver_layout)


def _registry_table(lake: Lake) -> Table:
    return lake.table("_added_fields", _FIELD_SCHEMA)
