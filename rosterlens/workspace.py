"""Working space on the cluster's shared storage, the folder named by ``spark.checkpoint.dir``."""

import atexit
import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from rosterlens.session import run_concurrently
from rosterlens.sources import storage

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlens-"))
        folder = context.getCheckpointDir()
    return storage.qualify_path(spark, folder)


@functools.cache
def _create_process_temp_folder(shared: str) -> str:
    """Create this process's staging folder. It is deleted at exit because it contains employee data."""
    folder = f"{shared}/rosterlens-staging-{uuid.uuid4().hex}"
    atexit.register(storage.create_folder(folder))
    return folder


def get_staging_folder(spark: SparkSession) -> str:
    """Return the innermost :func:`scratch` block's folder, falling back to the process's staging folder."""
    return _scratch_folder.get() or _create_process_temp_folder(
        get_shared_folder(spark)
    )


@contextlib.contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Stage intermediate results in a temporary folder that is deleted when the block exits.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    parent = get_staging_folder(spark)
    folder = f"{parent}/{uuid.uuid4().hex}"
    cleanup = storage.create_folder(folder)
    token = _scratch_folder.set(folder)
    try:
        yield functools.partial(_materialize_in, parent)
    finally:
        _scratch_folder.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, so they are computed only once.

    The result survives executor loss and stays valid until the enclosing :func:`scratch` block exits, or
    until process exit if there is none. Unlike a row-based checkpoint, it supports column pruning and
    gives the planner accurate size statistics.
    """
    return _materialize_in(get_staging_folder(rows.sparkSession), rows)


def _materialize_in(parent: str, rows: DataFrame) -> DataFrame:
    folder = f"{parent}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function to get its row count after a write, avoiding an extra job."""
    observation = Observation()
    return (
        rows.observe(observation, count(lit(1)).alias("rows")),
        lambda: observation.get["rows"],
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    rows, get_row_count = observe_row_count(rows)
    return materialize(rows), get_row_count()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [functools.partial(materialize, df) for df in dfs]
    )


class Workspace:
    """Unique output paths and tables for one run, used when the caller specifies no destination."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self._root = f"{get_shared_folder(spark)}/rosterlens-runs/{self._name}"

    def path(self, name: str) -> str:
        """Return the path of a file or folder under this run's root."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this run's database."""
        return f"{self._database}.{name}"

    @functools.cached_property
    def _database(self) -> str:
        self._spark.sql(
            f"CREATE DATABASE {self._name} LOCATION {{folder}}",
            folder=self.path("tables"),
        )
        return self._name
