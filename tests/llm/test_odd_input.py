"""Edge cases common to all operators and stages: nulls, long texts, duplicates and extra columns."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from syllabase.llm import (
    decontamination,
    line_dedup,
    quality,
    queries,
    token_counts,
    toxicity,
)
from syllabase.llm.corpus import read_table
from tests.llm.support import generate_text, write_tables
from tests.support import to_multiset, get_executed_plan

REPEATED = generate_text(1, 60)
ITEM = generate_text(2, 20)
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "en", "a", 3),
    (4, REPEATED, "en", "a", 9),
    (4, REPEATED, "en", "a", 9),
    # The email address is synthetic.
    (4, f"{generate_text(3, 30)} someone@example.org", "en", "b", 9),
    (None, generate_text(4, 30), "en", None, 9),
    (None, None, None, None, None),
    (5, f"{generate_text(5, 100_000)} {ITEM}", None, "b", 9),
]
# Names that collide with the operators' intermediate columns.
EXTRA_COLUMNS = "id variant doc words lines place count row key node at first origin pattern".split()
EXTRA_COLUMNS += ["stratum", "own", "cut", "verdict"]
# Names that collide with result columns. Stages must pass these through unchanged too.
RESULT_COLUMNS = "score passages n_removed size target repeats".split()


def run_quality_filter(docs, load_table):
    metrics_df = quality.compute_quality_metrics(docs)
    return quality.apply_rules(
        metrics_df, quality.calibrate(metrics_df, load_table("labels"))
    )


def run_toxicity_scoring(docs, load_table):
    return toxicity.score_toxicity(
        docs, toxicity.ToxicityModel.train(docs, load_table("labels"))
    )


# Expected output rows for each stage.
EXPECTED_KEPT_ROWS = {
    "toxicity": ROWS,
    "line_dedup": ROWS[:4] + ROWS[5:],
    "near_duplicates": ROWS[:4] + ROWS[5:],
    "decontamination": ROWS[:-1],
    "mixing": ROWS[3:7] + ROWS[8:],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    labels = [
        (4, 1, 0),
        (4, 0, 0),
        (None, 1, 1),
        (5, None, None),
        (1, 1, 0),
        (77, 0, 1),
    ]
    benchmark = [(1, ITEM), (None, None)]
    edge_case_folder = write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=ROWS,
        labels=labels,
        benchmark=benchmark,
    )
    return {
        "odd": edge_case_folder,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


def read_with_extra_columns(spark, folder, column_names):
    sentinel_columns = {
        name: create_map(lit("own"), lit(name)) for name in [*column_names, "with.dot"]
    }
    return read_table(spark, folder, "documents").withColumns(sentinel_columns)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_token_counts(spark, folders, tokenizer_folder, kind):
    vocabulary = token_counts.Vocabulary.load(tokenizer_folder / queries.TOKENIZER_FILE)
    tokenizer = token_counts.Tokenizer.from_str(vocabulary.definition)
    actual = token_counts.count_tokens(
        read_with_extra_columns(spark, folders[kind], ["n_tokens"]), vocabulary
    )
    expected = [
        (row[0], len(tokenizer.encode(row[1] or ""))) for row in ROWS if kind == "odd"
    ]
    assert to_multiset(actual, "doc_id", "n_tokens") == to_multiset(expected)


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_KEPT_ROWS)
def test_stage_preserves_columns_and_keeps_expected_rows(
    spark, folders, concurrently, kind, name
):
    @concurrently
    def check(kind, name):
        docs = read_with_extra_columns(
            spark, folders[kind], EXTRA_COLUMNS + RESULT_COLUMNS
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, folders[kind])
        if name == "mixing":
            result = result.where("epoch = 1").drop("epoch")
        assert result.dtypes == docs.dtypes
        actual = result.collect()
        assert all(
            row[column] == {"own": column}
            for row in actual
            for column in EXTRA_COLUMNS + RESULT_COLUMNS
        )
        assert to_multiset(row[:5] for row in actual) == to_multiset(
            EXPECTED_KEPT_ROWS[name] if kind == "odd" else []
        )


@pytest.fixture(scope="module")
def written_plans():
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


UDF_FREE_JOBS = (
    "surrogate_texts benchmark_leaks source_mixture deduplicated_lines quality_verdicts"
)


@pytest.mark.parametrize("name", UDF_FREE_JOBS.split())
def test_physical_plans_have_no_python_udfs(
    spark, folders, written_plans, concurrently, name
):
    @concurrently
    def check(name):
        plans = [
            get_executed_plan(getattr(queries, name)(spark, folders["odd"])),
            *written_plans,
        ]
        assert not [
            keyword
            for keyword in ("Python", "Arrow", "Pandas")
            if keyword in "".join(plans)
        ]
