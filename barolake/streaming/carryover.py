"""State persisted between micro-batches, for window logic that spans batch boundaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barolake.sources.folders import Folder
from barolake.sources.tables import Lake, Table


@dataclass(frozen=True)
class BatchStateStore:
    """Double-buffered state: two tables in the checkpoint folder that batches write alternately.

    A batch never writes the table it reads, so a retry sees the same input as the first attempt.
    Every batch must call ``save``.
    """

    checkpoint: Folder
    schema: StructType

    def load(self, batch_id: int) -> DataFrame:
        """Load the previous batch's state, or an empty DataFrame for the first batch."""
        return self._table(batch_id - 1).read()

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save ``state_df`` for the next batch."""
        self._table(batch_id).replace(state_df)

    def _table(self, batch_id: int) -> Table:
        lake = Lake(self.checkpoint.spark, (self.checkpoint / "carryover").uri)
        return lake.table("odd" if batch_id % 2 else "even", self.schema)
