"""Run each model once in dependency order, reusing stored tables that are up to date."""

import hashlib
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import cache
from os import PathLike

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from routemart import __version__
from routemart.plans.model import Model
from routemart.session import (
    WAREHOUSE_SETTINGS,
    prepare_session,
    scale_shuffle_partitions,
)
from routemart.settings import DEFAULT_RUN_DATE
from routemart.sources.catalog import SALES_DATA, Source
from routemart.sources.origins import FolderSourceProvider, SourceProvider
from routemart.sources.scratch import materialize, new_scratch_dir
from routemart.sources.store import TableStore

log = logging.getLogger(__name__)

Node = Model | Source


class Warehouse:
    """A single warehouse run over the raw tables in ``source``, a directory or source provider.

    Tables are stored in ``target_dir``, each with a stamp: a hash of the source files, run date and
    library version it was built from. A table whose stamp still matches is read instead of rebuilt,
    which also lets an interrupted run resume. Without ``target_dir``, tables are written to a new
    scratch directory that exists for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | SourceProvider,
        target_dir: str | None = None,
        run_date: date | None = None,
    ):
        self.spark = prepare_session(spark, WAREHOUSE_SETTINGS)
        self.origin = (
            FolderSourceProvider(spark, source)
            if isinstance(source, str | PathLike)
            else source
        )
        if isinstance(self.origin, FolderSourceProvider):
            scale_shuffle_partitions(spark, self.origin.size(SALES_DATA))
        self.run_date = run_date or _default_run_date()
        self.store = TableStore(spark, target_dir or new_scratch_dir(spark))
        self._outlives_run = target_dir is not None
        self._fingerprints: dict[str, str] = {}

    def build(self, *models: Model, force: bool = False) -> None:
        """Build and store ``models``. ``force`` rebuilds them and their inputs even if up to date."""
        self._run(
            models, to_store=models, forced=_collect_lineage(models) if force else ()
        )

    def publish(self, model: Model) -> DataFrame:
        """Rebuild ``model``, overwrite its table and return the stored rows."""
        return self._run([model], to_store=[model], forced=[model])[0]

    def frame(
        self, node: Node, given: Mapping[Node, DataFrame] | None = None
    ) -> DataFrame:
        """Return a model or source as a lazy DataFrame over the tables it depends on.

        ``given`` overrides sources or models with other DataFrames. Models downstream of an
        override are computed from it and not stored in the warehouse; the rest use the warehouse
        as usual.
        """
        return self._run([node], given=given)[0]

    def frames(
        self, *nodes: Node, given: Mapping[Node, DataFrame] | None = None
    ) -> list[DataFrame]:
        """Like :meth:`frame` for multiple nodes, sharing their upstream computation."""
        return self._run(nodes, given=given)

    def stamp(self, model: Model) -> str:
        """Return a hash that changes whenever any dependency of ``model`` changes."""
        lineage = _collect_lineage([model])
        self._fingerprint(lineage)
        sources = sorted(node.name for node in lineage if isinstance(node, Source))
        uses_run_date = any(
            node.takes_run_date for node in lineage if isinstance(node, Model)
        )
        hash_inputs = [
            __version__,
            uses_run_date and self.run_date,
            *map(self._fingerprints.get, sources),
        ]
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def is_up_to_date(self, model: Model) -> bool:
        """Return whether ``model`` has a stored table that can be reused without rebuilding."""
        return self.store.stamp(model.name) == self.stamp(model)

    def _run(
        self,
        targets: Sequence[Node],
        to_store: Collection[Model] = (),
        forced: Collection[Node] = (),
        given: Mapping[Node, DataFrame] | None = None,
    ) -> list[DataFrame]:
        given = given or {}
        models = {
            node
            for node in _collect_lineage(targets).difference(given)
            if isinstance(node, Model)
        }
        override_dependents = {
            model for model in models if not model.upstream.isdisjoint(given)
        }
        self._fingerprint(_collect_lineage(models - override_dependents))
        outdated = override_dependents | {
            model
            for model in models - override_dependents
            if model in forced or not self.is_up_to_date(model)
        }
        reader_counts = _count_readers(targets, outdated)
        sources = [node for node in reader_counts if isinstance(node, Source)]
        futures: dict[Node, Future[DataFrame]] = {}

        def resolve(node: Node) -> DataFrame:
            if node not in outdated:
                return given[node] if node in given else self._read(node)
            # Wait for all sources so a validation failure stops the run before anything is built.
            for source in sources:
                futures[source].result()
            df = self._apply(
                node, [futures[upstream].result() for upstream in node.inputs]
            )
            if node in to_store or node.is_worth_storing(reader_counts[node]):
                return (
                    materialize(df)
                    if node in override_dependents
                    else self._store(node, df)
                )
            return df

        # One thread per node, blocking on its inputs, lets Spark run independent models concurrently.
        with ThreadPoolExecutor(max(len(reader_counts), 1)) as pool:
            for node in sorted(
                reader_counts, key=lambda node: len(_collect_lineage([node]))
            ):
                futures[node] = pool.submit(
                    inheritable_thread_target(self.spark)(resolve), node
                )
        return [futures[node].result() for node in targets]

    def _read(self, node: Node) -> DataFrame:
        if isinstance(node, Source):
            return self.origin.read(node)
        return self.store.read(node.name)

    def _apply(self, model: Model, inputs: Sequence[DataFrame]) -> DataFrame:
        self.spark.sparkContext.setJobDescription(model.name)
        return (
            model(*inputs, run_date=self.run_date)
            if model.takes_run_date
            else model(*inputs)
        )

    def _store(self, model: Model, df: DataFrame) -> DataFrame:
        log.info("building %s", model.name)
        with self.store.transaction() as tx:
            tx.replace(model.table, df, self.stamp(model))
        log.info("stored %s", model.name)
        return self.store.read(model.name)

    def _fingerprint(self, nodes: Collection[Node]) -> None:
        """Fingerprint each source's files once per run, unless the output tables are temporary."""
        sources = (node for node in nodes if isinstance(node, Source))
        uncached = [
            source for source in sources if source.name not in self._fingerprints
        ]
        if uncached and self._outlives_run:
            self._fingerprints |= self.origin.fingerprints(uncached)


@cache
def _default_run_date() -> date:
    log.warning("no run date was given, so jobs run as of %s", DEFAULT_RUN_DATE)
    return DEFAULT_RUN_DATE


def _collect_lineage(nodes: Collection[Node]) -> set[Node]:
    """Return the nodes and all of their upstream dependencies."""
    return set(nodes).union(
        *(node.upstream for node in nodes if isinstance(node, Model))
    )


def _count_readers(
    targets: Sequence[Node], outdated: Collection[Node]
) -> Counter[Node]:
    """Count the reads of each node needed for ``targets`` if only outdated models are recomputed."""
    reader_counts, pending = Counter(), list(targets)
    while pending:
        node = pending.pop()
        reader_counts[node] += 1
        if reader_counts[node] == 1 and node in outdated:
            pending += node.inputs
    return reader_counts
