"""Replay stored rows through a streaming job in batches (``waves``) to backfill its tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ntile, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from weekledger.session import new_scratch_path
from weekledger.sources.csv_batches import write_csv_batches
from weekledger.sources.feed import MAX_BATCH_BYTES
from weekledger.sources.storage import Folder
from weekledger.streaming.runner import StreamOptions

StreamJob = Callable[[DataFrame, StreamOptions], StreamingQuery]

NUM_REPLAY_BATCHES = 3


def _assign_replay_batches(
    df: DataFrame, arrival_order: Column, boundaries: Sequence
) -> DataFrame:
    """Add the batch index ``wave``: the number of batches that end before the row's ``arrival_order``."""
    boundary_flags = [
        when(arrival_order > boundary, 1).otherwise(0) for boundary in boundaries[:-1]
    ]
    return df.withColumn("wave", sum(boundary_flags, lit(0)))


def _replay_batches(
    folder: Folder,
    source: DataFrame | str,
    job: Callable[..., StreamingQuery],
    waves: Iterable[int],
) -> None:
    """Move each batch into the input folder in turn, then run the job from its checkpoint until it catches up."""
    for batch_index in waves:
        if folder.exists(f"waiting/wave={batch_index}"):
            folder.move(f"waiting/wave={batch_index}", f"inbox/{batch_index}")
        job(source, StreamOptions(f"{folder.uri}/checkpoint")).awaitTermination()


def _get_batch_boundaries(df: DataFrame, arrival_order: Column, waves: int) -> list:
    percentiles = [i / waves for i in range(1, waves + 1)]
    return (
        df.select(percentile_approx(arrival_order, percentiles, 100)).first()[0] or []
    )


def _stage_replay_batches(
    df: DataFrame, arrival_order: Column, boundaries: Sequence
) -> tuple[Folder, DataFrame]:
    """Stage the batches in a new scratch folder and return it with a stream over its input folder."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    folder.create("inbox")
    _assign_replay_batches(df, arrival_order, boundaries).write.partitionBy(
        "wave"
    ).parquet(f"{folder.uri}/waiting")
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return folder, reader.parquet(f"{folder.uri}/inbox")


def replay_rows(
    df: DataFrame,
    arrival_order: Column,
    job: StreamJob,
    waves: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay all rows through a job as a Parquet file stream, batched by the numeric column ``arrival_order``."""
    _replay_batches(
        *_stage_replay_batches(
            df, arrival_order, _get_batch_boundaries(df, arrival_order, waves)
        ),
        job,
        range(waves),
    )


def replay_with_breakpoints(
    df: DataFrame, arrival_order: Column, job: StreamJob, breakpoints: Collection[int]
) -> Iterator[int]:
    """Replay like :func:`replay_rows`, yielding each breakpoint once exactly the rows up to it have been processed."""
    boundaries = [
        *sorted({*breakpoints, *_get_batch_boundaries(df, arrival_order, 2)[:1]}),
        None,
    ]
    folder, source = _stage_replay_batches(df, arrival_order, boundaries)
    for batch_index, boundary in enumerate(boundaries):
        if boundary is None or folder.exists(f"waiting/wave={batch_index}"):
            _replay_batches(folder, source, job, [batch_index])
        if boundary in breakpoints:
            yield boundary


def replay_csv(
    raw_df: DataFrame,
    job: Callable[[str, StreamOptions], StreamingQuery],
    waves: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay all raw text rows as CSV batches, delivered in file name order to a folder that the job watches."""
    spark = raw_df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    folder.create("inbox")
    file_name = col("file_name")
    files = (
        raw_df.select(file_name)
        .distinct()
        .withColumn("wave", ntile(waves).over(Window.orderBy(file_name)))
    )
    boundaries = sorted(
        last_file
        for _, last_file in files.groupBy("wave").agg(F.max(file_name)).collect()
    )
    write_csv_batches(
        _assign_replay_batches(raw_df, file_name, boundaries),
        f"{folder.uri}/waiting",
        group_by=["wave"],
    )
    _replay_batches(folder, f"{folder.uri}/inbox", job, range(waves))
