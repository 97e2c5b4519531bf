"""The execution context and job state available to each micro-batch."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sinks.commits import INITIAL_LOAD
from tillhouse.storage import Location, ScratchDir
from tillhouse.streaming.store import KeyedStore

FIRST_COMMIT = INITIAL_LOAD + 1

Plan = Callable[[DataFrame], DataFrame]


class JobState(ExitStack):
    """A job's state directory and the keyed stores that stay open across batches."""

    def __init__(self, folder: Location):
        super().__init__()
        self.folder = folder
        self._stores: dict[str, KeyedStore] = {}

    def store(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedStore:
        if name not in self._stores:
            self._stores[name] = self.enter_context(
                KeyedStore(self.folder / name, schema, key_columns)
            )
        return self._stores[name]


class MicroBatch(ExitStack):
    """The context for one micro-batch: its input `rows`, commit `id` and temporary resources.

    After a failure, Spark retries the batch with the same rows and ID, and every sink skips data that
    is already committed. This lets a job recover without losing or duplicating rows.
    """

    def __init__(self, df: DataFrame, commit_id: int, state: JobState):
        super().__init__()
        self.rows = df
        self.id = commit_id
        self.spark = state.folder.spark
        self.state_folder = state.folder
        self.store = state.store

    @property
    def is_first(self) -> bool:
        return self.id == FIRST_COMMIT

    @cached_property
    def _scratch(self) -> ScratchDir:
        return self.enter_context(ScratchDir(self.spark))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as a staging table that is deleted when the batch ends."""
        return self._scratch.stage(df)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` until the batch ends. If an executor is lost, Spark recomputes its partitions."""
        self.callback(df.unpersist)
        return df.persist()

    def meanwhile(self, write_fn: Callable[[], object]) -> None:
        """Start an async write that only later batches read. The batch waits for it on exit and fails if it fails."""
        pool = self.enter_context(ThreadPoolExecutor(1))
        self.callback(
            pool.submit(inheritable_thread_target(self.spark)(write_fn)).result
        )
