"""Steps that are computed once, although later ones read them several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geodemand.session import checkpoint_dir, work_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so neither their plans nor a lost executor
    reach back further. Spark removes the files with the result, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(rows.sparkSession) or f"{work_root(rows.sparkSession)}/checkpoints")
    return rows.checkpoint()
