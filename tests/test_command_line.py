import inspect

import pytest

from syllabase import __main__ as command_line
from syllabase import catalog
from syllabase.jobs import jobs
from tests.support import at, to_multiset, write_landing_tables, make_page


def test_runs_job_with_cli_options(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda: spark)
    pages = [make_page(day, at(day), {"id": day, "title": "t"}) for day in (1, 2)]
    source = write_landing_tables(tmp_path / "landing", practice_pages=pages)
    output = str(tmp_path / "result")
    options = ["--source", source, "--warehouse", store.folder, "--day", "2024-03-02"]
    command_line.main(["stg_practice", *options, "--output", output])
    assert to_multiset(spark.read.parquet(output), "id", "title") == to_multiset(
        [(2, "t")]
    )
    assert store.read(catalog.STG_PRACTICE.history).count() == 1


def test_every_job_has_docstring_and_cli_options_for_required_parameters():
    for job in jobs().values():
        _, *parameters = inspect.signature(job).parameters.values()
        assert {
            p.name for p in parameters if p.default is p.empty
        } <= command_line.OPTIONS.keys()
        assert inspect.getdoc(job)


@pytest.mark.parametrize(
    "arguments",
    [["cdm_plans"], ["no_such_job"]],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        command_line.build_parser().parse_args(arguments)
