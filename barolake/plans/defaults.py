"""Default job settings. Values are fixed so that results do not depend on wall-clock time."""

from datetime import UTC, datetime

from barolake.operators.decode import AddedField

TOPIC_NAME = "room-climate"

# Cutoff between the silver snapshot and new messages.
AS_OF = datetime(2025, 3, 31, tzinfo=UTC)

# Train/test split: models are trained on earlier readings and tested on the rest.
TEST_FROM = datetime(2025, 3, 30, tzinfo=UTC)

# Micro-batch boundaries for replaying the silver table.
BATCH_CUTS = (datetime(2025, 3, 28, tzinfo=UTC), datetime(2025, 3, 30, tzinfo=UTC))

# Fields that newer firmware sends in addition to the base schema.
NEWER_FIELDS = (
    AddedField("humidity", "reading", "double"),
    AddedField("on_battery", "reading", "boolean"),
    AddedField("firmware", "envelope", "string"),
)
