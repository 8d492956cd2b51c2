"""Checkpointed corpus pipelines that resume from the last completed stage after an interruption."""

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.inputs import compute_fingerprint
from shelfcast.sources.stored_table import StoredTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    *,
    inputs: Sequence[str] = ("documents",),
) -> dict[str, StoredTable]:
    """Run the `documents` table through `stages` and return the stored results by stage name.

    A completed result in `output_dir` is reused if the stage names up to that point and the files
    of the `inputs` tables are unchanged. Code changes are not detected, so use a new `output_dir`
    after modifying a stage. Existing results are never overwritten or deleted.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    lineage = [compute_fingerprint(spark, data_dir, name) for name in inputs]
    results = {}
    for name, stage in stages:
        lineage.append(name)
        digest = sha256("\n".join(lineage).encode()).hexdigest()[:16]
        result = results[name] = StoredTable(
            spark, f"{output_dir.rstrip('/')}/{name}-{digest}"
        )
        if result.version():
            _log.info("Stage %s is finished already.", name)
        else:
            _log.info("Running stage %s.", name)
            result.replace(stage(spark, docs, data_dir))
        docs = result.read()
    return results
