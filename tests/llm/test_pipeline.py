"""Test the five-stage corpus pipeline end to end. The texts and the credential are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    write_input_folder,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    origins = [
        (lang, source) for lang in ("en", "de") for source in ("books", "web", None)
    ]
    clean = [
        (i, generate_text(rng, 200, origin[0]), *origin)
        for i, origin in enumerate(origins * 10)
    ]
    long_text = generate_text(rng, 30_000)
    prefix = generate_text(rng, 50)
    rows = [*clean, clean[0], (100, clean[1][1].upper())]
    rows += [(101, long_text), (102, f"{long_text} th")]
    rows += [
        (103, f"{prefix} password=madeup-secret", "en", "books"),
        (None, generate_text(rng, 50)),
    ]
    rows += [(200, None, "en"), (201, "", "en"), (202, "123 456", "en")]
    docs = add_conflicting_columns(
        documents(spark, rows), "score", "secrets", "position", "size"
    )
    output_dir = str(tmp_path / "stages")
    pieces = corpus_pipeline.run(
        spark, write_input_folder(tmp_path, documents=docs), output_dir
    )

    stages = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.columns == list(corpus_pipeline.OUTPUT_COLUMNS) for stage in stages
    )
    stage_rows = (
        Counter(to_sorted_tuples(stage, "doc_id", "text")) for stage in stages
    )
    lang_filtered, deduped, redacted, mixed = stage_rows
    assert lang_filtered == Counter(row[:2] for row in rows[:-3])
    assert sorted(doc_id for doc_id, _ in (lang_filtered - deduped).elements()) == [
        0,
        100,
        102,
    ]
    assert list(redacted - deduped) == [(103, f"{prefix} [REDACTED]")]
    assert redacted.total() == deduped.total()
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2

    first_piece_counts = Counter(to_sorted_tuples(pieces.filter("piece = 0"), "doc_id"))
    assert first_piece_counts == Counter((doc_id,) for doc_id, _ in mixed.elements())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    folder = write_input_folder(tmp_path, documents=documents(spark, []))
    assert corpus_pipeline.run(spark, folder).isEmpty()
