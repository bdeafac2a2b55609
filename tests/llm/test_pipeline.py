"""End-to-end test of the corpus pipeline. The toxic terms are made-up nonsense words."""

import corpus_pipeline
from tests.llm.support import apply_random_edits, generate_text, write_tables


def test_pipeline_removes_bad_content_and_mixes_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200, syllables=1) for n in range(100)}
    footer = generate_text("footer", 10)
    benchmark_item = generate_text("item", 20)
    toxic_texts = {
        n: f"{generate_text(n, 50, syllables=1)} zorgle xyphon zorgle"
        for n in range(100, 130)
    }
    texts = {
        **clean_texts,
        **toxic_texts,
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{apply_random_edits(footer, 1, 1)}",
        200: clean_texts[2],
        201: f"first {clean_texts[3]} last",
        202: f"{generate_text(202, 50)} {benchmark_item}",
    }
    folder = write_tables(
        tmp_path,
        documents=[
            (n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()
        ],
        labels=[(n, 1, int(n in toxic_texts)) for n in range(125)],
        benchmark=[(1, benchmark_item)],
    )
    output_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.text for row in output_rows} == {**clean_texts, 0: texts[0]}
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert {(row.source, row.epoch) for row in output_rows} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
    }
