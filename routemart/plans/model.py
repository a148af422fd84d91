"""Models: plain DataFrame functions with declared input tables."""

import inspect
from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import DataFrame

from routemart.operators.fiscal import month_start_sql
from routemart.sources.catalog import Source
from routemart.sources.store import Table


class Model:
    """A named transformation that can also be called directly on any DataFrames."""

    def __init__(
        self,
        transform: Callable[..., DataFrame],
        table: Table,
        inputs: tuple["Model | Source", ...],
        stored: bool | None,
    ):
        update_wrapper(self, transform)
        self.transform = transform
        self.table = table
        self.name = table.name
        self.inputs = inputs
        self.stored = stored
        self.takes_run_date = "run_date" in inspect.signature(transform).parameters
        self.upstream = frozenset(inputs).union(
            *(node.upstream for node in inputs if isinstance(node, Model))
        )

    def __call__(self, *args, **kwargs) -> DataFrame:
        return self.transform(*args, **kwargs)

    def is_worth_storing(self, reader_count: int) -> bool:
        return reader_count > 1 if self.stored is None else self.stored

    def as_stored(self) -> "Model":
        """Return a copy of this model that is materialized before it is read."""
        return Model(self.transform, self.table, self.inputs, stored=True)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Model) and other.name == self.name

    def __hash__(self) -> int:
        return hash(self.name)

    def __repr__(self) -> str:
        return f"Model({self.name})"


def model(
    name: str,
    *inputs: Model | Source,
    stored: bool | None = None,
    dated_by: str | None = None,
    laid_out: bool = False,
) -> Callable[[Callable[..., DataFrame]], Model]:
    """Declare the decorated function as the model ``name``, receiving ``inputs`` in order.

    With ``stored=True``, the model is materialized before it is read. Dimensions use this so that
    Spark knows their size and broadcasts them only while they are small. With ``stored=False``, it
    is inlined into downstream query plans, for models that are cheaper to recompute than to write.
    By default, it is materialized if it has multiple readers. A model is always written when it is
    built or published directly.

    A daily table is partitioned by the fiscal month of the ``dated_by`` column. Set ``laid_out`` if
    the function already clusters its output by month. A function with a ``run_date`` parameter
    receives the run date.
    """
    table = Table(name, dated_by and month_start_sql(dated_by), laid_out)
    return lambda transform: Model(transform, table, inputs, stored)
