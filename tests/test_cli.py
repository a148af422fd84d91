import shutil

import pytest

from routemart import jobs
from routemart.cli import main
from routemart.sources.catalog import VISIT_PLAN_APPEND
from routemart.sources.store import TableStore
from tests.support import DuckDBReference


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == jobs.__all__
    assert all(line.endswith(".") for line in lines)


def test_run_uses_run_date_and_rejects_unsupported_cutoff(spark, messy_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "dim_asm",
            "--source",
            messy_dir,
            "--run-date",
            "2020-01-01",
            "--output",
            output,
        ]
    )
    assert {row["__is_active"] for row in spark.read.parquet(output).collect()} == {1}
    with pytest.raises(SystemExit, match="takes no cutoff"):
        main(["run", "dim_asm", "--source", messy_dir, "--cutoff", "2021-01-01"])


def test_replaced_directory_is_listed_as_unused_after_forced_build(
    messy_dir, tmp_path, capsys
):
    build_args = [
        "build",
        "--source",
        messy_dir,
        "--target",
        str(tmp_path),
        "--models",
        "dim_area",
    ]
    main(build_args)
    [original_dir] = (tmp_path / "dim_area").iterdir()
    main([*build_args, "--force"])
    assert "dim_area" in capsys.readouterr().out
    main(["unused", "--target", str(tmp_path)])
    assert capsys.readouterr().out.split() == [str(original_dir)]


def test_stream_processes_available_data_and_stops(spark, messy_dir, tmp_path):
    landing = tmp_path / "landing"
    target = str(tmp_path / "tables")
    (landing / VISIT_PLAN_APPEND.name).mkdir(parents=True)
    shutil.copy(VISIT_PLAN_APPEND.path(messy_dir), landing / VISIT_PLAN_APPEND.name)
    path_args = ["--landing", str(landing), "--source", messy_dir, "--target", target]
    main(["stream", "valid_visit_plans", *path_args])
    actual = TableStore(spark, target).read("valid_visit_plans")
    DuckDBReference(messy_dir).assert_matches(actual, "FROM valid_visit_plans")
