import os
import shutil
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.execution import materialize
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def texts(rows):
    return sorted(((row.doc_id, row.text) for row in rows), key=repr)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, folder, table_rows, with_clashing_columns, collect_intact, tokenizer_file
):
    input_rows = table_rows("documents", "doc_id", "text", "lang", "source", "n_chars")
    stage_dfs = [materialize(with_clashing_columns(input_rows, DOCUMENTS_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, stripped, deduplicated, decontaminated = map(
        collect_intact, stage_dfs[:-1]
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = table_rows("labels", "doc_id", "quality")
    assert set(filtered) < set(raw)
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)

    pages = {(row.text, row.source, row.text) for row in filtered}
    cleaned_texts = {row[:2]: row[-1] for row in brute_force.without_boilerplate(pages)}
    expected = sorted(
        ((row.doc_id, cleaned_texts[row.text, row.source]) for row in filtered),
        key=repr,
    )
    assert texts(filtered) != texts(stripped) == expected
    assert all(row.n_chars == len(row.text) for row in stripped)

    canonical_ids = {
        row[2] for row in brute_force.find_near_duplicates(texts(stripped))
    }
    assert texts(deduplicated) == texts(
        row for row in stripped if row.doc_id in canonical_ids
    )

    contamination_rows = brute_force.contamination(
        texts(deduplicated), table_rows("benchmark", "item_id", "text")
    )
    contaminated_ids = {row[0] for row in contamination_rows if row[-1]}
    assert contaminated_ids
    assert texts(decontaminated) == texts(
        row for row in deduplicated if row.doc_id not in contaminated_ids
    )

    expected_chunks = brute_force.tokenize_and_chunk(
        texts(decontaminated), Tokenizer.from_file(tokenizer_file)
    )
    assert_rows_equal(stage_dfs[-1].drop("sequence_id", "offset"), expected_chunks)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, folder, with_clashing_columns, collect_intact, odd_docs, name, stage
):
    rows = [(doc_id, text, None, None, None, 1, 2, 3, 4) for doc_id, text in odd_docs]
    schema = (
        f"{DOCUMENTS_SCHEMA}, score int, n_lines int, fingerprint int, contaminated int"
    )
    docs_df = with_clashing_columns(rows, schema)
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    output_rows = collect_intact(result_df)
    assert output_rows and all(row[5:9] == (1, 2, 3, 4) for row in output_rows)
    if name in ("line_dedup", "benchmark_decontamination"):
        assert len(output_rows) == len(rows)


def test_packing_handles_edge_case_rows(
    spark, folder, with_clashing_columns, odd_docs, tokenizer_file
):
    schema = "doc_id bigint, text string, length int, sequence_id int"
    docs_df = with_clashing_columns([(*doc, None, 7) for doc in odd_docs], schema)
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs_df, folder).dropna(
        subset="sequence_id"
    )
    expected_chunks = brute_force.tokenize_and_chunk(
        odd_docs, Tokenizer.from_file(tokenizer_file)
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected_chunks)


def test_keeps_one_intact_copy_of_heavily_duplicated_article(spark, folder, prose):
    article = f"{prose(40)}\n{prose(40)}"
    bodies = [article if i % 3 == 0 else prose(60) for i in range(90)]
    rows = [
        (n, f"{body}\nHome | About", "en", "site", 0) for n, body in enumerate(bodies)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert_rows_equal(
        docs_df.select("doc_id", "text"),
        {(bodies.index(body), body) for body in bodies},
    )


@pytest.fixture
def own_inputs(folder, tmp_path):
    for name in corpus_pipeline.INPUT_COLUMNS:
        shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_rerun_resumes_unless_input_changed(spark, own_inputs, monkeypatch):
    input_counts = []

    def drop_one_row(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise OSError("the cluster went away")
        return docs_df.limit(input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_one_row), ("second", drop_one_row)]
    )
    output_dir = f"{own_inputs}/output"
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, own_inputs, output_dir)
    total_rows = input_counts[0]
    for _ in range(2):
        assert (
            corpus_pipeline.run(spark, own_inputs, output_dir).count() == total_rows - 2
        )
        assert input_counts == [total_rows, total_rows - 1, total_rows - 1]
    os.utime(f"{own_inputs}/benchmark.parquet", (1, 1))
    corpus_pipeline.run(spark, own_inputs, output_dir)
    assert input_counts[3:] == [total_rows, total_rows - 1]


def test_invalid_input_schema_fails_before_any_stage_runs(spark, own_inputs, writes):
    shutil.copyfile(f"{own_inputs}/labels.parquet", f"{own_inputs}/benchmark.parquet")
    with pytest.raises(InputError, match="benchmark lacks"):
        corpus_pipeline.run(spark, own_inputs)
    assert writes == []


def test_cli_writes_sequences_matching_packing_plan(spark, folder, tmp_path, capsys):
    corpus_pipeline.main([folder, str(tmp_path), "--sequences"])
    output_tables = TableFolder(spark, str(tmp_path))
    plan = output_tables.read("best_fit_packing").collect()
    sequences = {
        row.sequence_id: row.ids for row in output_tables.read("sequences").collect()
    }
    assert f"best_fit_packing: {len(plan):,} rows" in capsys.readouterr().out
    assert (
        sum(map(len, sequences.values())) == 4 * sum(chunk.length for chunk in plan) > 0
    )
    for chunk in plan:
        chunk_bytes = sequences[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
