"""Cut lineage where a plan reads the same intermediate result more than once.

``checkpointed`` writes the DataFrame to the cluster-shared checkpoint folder
(``spark.checkpoint.dir``) and returns a DataFrame reading it back, so later
branches do not recompute (or rescan) its inputs, and a lost executor costs a
re-read rather than a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        path = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)
