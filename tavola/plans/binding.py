"""Turn a DataFrame analysis into an entry point over a folder of tables."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tavola.sources.tables import Snapshot


def on_tables(analysis: Callable[..., DataFrame], **inputs: str) -> Callable[..., DataFrame]:
    """Make ``fn(spark, data_dir, snapshot=None, **params)`` feeding ``analysis`` from a snapshot.

    ``inputs`` maps each DataFrame argument of ``analysis`` to a table or derived view of
    ``Snapshot``. Passing ``snapshot`` lets several analyses share one read (and any
    materialised views) of the same tables.
    """

    @functools.wraps(analysis)
    def run(spark: SparkSession, data_dir: str, snapshot: Snapshot | None = None, **params) -> DataFrame:
        snap = snapshot if snapshot is not None else Snapshot(spark, data_dir)
        frames = {arg: snap.get(view) for arg, view in inputs.items()}
        return analysis(**frames, **params)

    run.__name__ = f"{analysis.__name__}_at"
    run.__qualname__ = run.__name__
    run.__doc__ = (f"Run ``{analysis.__name__}`` on the tables under ``data_dir`` "
                   f"(inputs: {', '.join(f'{k}={v}' for k, v in inputs.items())}).\n\n{analysis.__doc__ or ''}")
    run.analysis = analysis
    run.inputs = dict(inputs)
    return run
