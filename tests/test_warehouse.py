"""Tests for model builds: table reuse, staleness, resuming, and source schema validation."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from routemart.models.build import warehouse_build
from routemart.plans import Warehouse, model
from routemart.sources.catalog import SchemaMismatchError, Source
from routemart.sources.store import TableStore
from tests.support import (
    append_source,
    make_arrow_table,
    to_multiset,
    day,
    write_source,
)

NUMBERS_SOURCE = Source("numbers", "n int")


class RecordingProject:
    """Test project with three chained models that record each time they are computed."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.source = root_dir / "source"
        self.target = root_dir / "target"
        self.computed, self.broken = [], False
        write_source(self.source, NUMBERS_SOURCE, [(1,), (2,)])

        @model("doubled", NUMBERS_SOURCE, stored=True)
        def double_numbers(numbers_df):
            self.computed.append("doubled")
            return numbers_df.selectExpr("n * 2 AS n")

        @model("dated", double_numbers, stored=True)
        def add_run_date(df, run_date):
            self.computed.append("dated")
            return df.withColumn("d", F.lit(run_date))

        @model("total", add_run_date)
        def compute_total(df):
            self.computed.append("total")
            return df.selectExpr(
                "int(raise_error('lost')) n" if self.broken else "sum(n) n"
            )

        self.total = compute_total

    def warehouse(self, run_date=day(0)) -> Warehouse:
        self.computed.clear()
        return Warehouse(self.spark, str(self.source), str(self.target), run_date)


@pytest.fixture
def project(spark, tmp_path):
    return RecordingProject(spark, tmp_path)


def test_failed_build_resumes_from_unfinished_models(project):
    project.broken = True
    with pytest.raises(Exception, match="lost"):
        project.warehouse().build(project.total)
    assert project.warehouse().store.table_names == ["dated", "doubled"]

    project.broken = False
    project.warehouse().build(project.total)
    assert project.computed == ["total"]
    project.warehouse().build(project.total)
    assert project.computed == []
    project.warehouse().build(project.total, force=True)
    assert project.computed == ["doubled", "dated", "total"]


def test_source_or_run_date_change_invalidates_dependent_tables(project):
    project.warehouse().build(project.total)
    project.warehouse(run_date=day(1)).build(project.total)
    assert project.computed == ["dated", "total"]

    write_source(project.source, NUMBERS_SOURCE, [(1,), (3,)])
    assert project.warehouse(run_date=day(1)).frame(project.total).first().n == 8
    assert project.computed == ["doubled", "dated", "total"]


def test_results_from_overridden_inputs_are_not_persisted(spark, project):
    warehouse = project.warehouse()
    result_df = warehouse.frame(
        project.total, given={NUMBERS_SOURCE: spark.range(10, 11).toDF("n")}
    )
    assert result_df.first().n == 20
    assert warehouse.store.table_names == []
    assert warehouse.publish(project.total).first().n == 6


@pytest.mark.parametrize(
    "schema, problem", [("m int", "missing"), ("n string", "string")]
)
def test_missing_column_or_wrong_type_fails_build(project, schema, problem):
    pq.write_table(make_arrow_table(schema, []), NUMBERS_SOURCE.path(project.source))
    with pytest.raises(
        SchemaMismatchError, match=f"numbers: n should be int but is {problem}"
    ):
        project.warehouse().build(project.total)


ALL_TYPES_SOURCE = Source(
    "typed", "s string, i int, b bigint, f double, m decimal(18,2), d date"
)


@pytest.mark.parametrize("column", "sibfmd")
def test_schema_is_validated_in_every_source_file(spark, tmp_path, column):
    row = ("a", 1, 1, 1.0, Decimal(1), day(0))
    for rows in ([row], [row], [{}]):
        append_source(tmp_path, ALL_TYPES_SOURCE, rows)
    assert ALL_TYPES_SOURCE.read(spark, str(tmp_path)).count() == 3

    second_file = f"{ALL_TYPES_SOURCE.path(tmp_path)}/1.parquet"
    table_without_column = pq.read_table(second_file).drop_columns(column)
    pq.write_table(table_without_column, second_file)
    with pytest.raises(SchemaMismatchError, match=f"{column} is missing in 1.parquet"):
        ALL_TYPES_SOURCE.read(spark, str(tmp_path))
    pq.write_table(table_without_column.append_column(column, [[True]]), second_file)
    with pytest.raises(SchemaMismatchError, match="its files differ"):
        ALL_TYPES_SOURCE.read(spark, str(tmp_path))


def test_nested_column_is_required_in_every_source_file(spark, tmp_path):
    nested_source = Source(
        "log", f"exported date, entry struct<{ALL_TYPES_SOURCE.schema}>"
    )
    for entry in ({"s": "a"}, {"s": None}, None):
        append_source(tmp_path, nested_source, [(day(0), entry)])
    assert nested_source.read(spark, str(tmp_path)).count() == 3

    second_file = f"{nested_source.path(tmp_path)}/1.parquet"
    pq.write_table(pq.read_table(second_file).drop_columns("entry"), second_file)
    with pytest.raises(SchemaMismatchError, match="entry is missing in 1.parquet"):
        nested_source.read(spark, str(tmp_path))


def test_builds_only_selected_models_and_their_dependencies(spark, messy_dir, tmp_path):
    selected_models = ["dim_area", "relationship_customer_vendor"]
    counts_df = warehouse_build(spark, messy_dir, str(tmp_path), models=selected_models)
    store = TableStore(spark, str(tmp_path))
    assert store.table_names == [
        "dim_area",
        "dim_vendor",
        "relationship_customer_vendor",
    ]
    assert to_multiset(counts_df) == to_multiset(
        (name, store.read(name).count()) for name in selected_models
    )
    with pytest.raises(ValueError, match="dim_nothing"):
        warehouse_build(spark, messy_dir, models=["dim_nothing"])
