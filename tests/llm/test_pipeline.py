"""Test the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablemill.scratch import written
from tablemill.sources.tables import load_table, table_from_rows
from tests.llm.corpora import table, generate_dirty_corpus, add_conflicting_columns
from tests.llm.test_jaccard_join import reference_connected_components
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_tokens import WORDS, encoder
from tests.support import to_multiset, get_data_folder


def test_each_stage_processes_previous_stage_output(spark, tmp_path, own_scratch):
    folder = get_data_folder("sf0.001")
    stage_dfs = [load_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[:-1]
    )

    assert 0.7 * len(raw) < len(filtered) and set(filtered) < {
        row for row in raw if not reference_quality_metrics(row[1])[-1]
    }
    assert sorted(exact_deduped) == sorted(
        {
            text: (doc_id, text) for doc_id, text in sorted(filtered, reverse=True)
        }.values()
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        {label for *_, label in reference_connected_components(exact_deduped, 5, 80)}
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    assert to_multiset(
        stage_dfs[-1].filter("start = 0").select("doc_id")
    ) == to_multiset((doc_id,) for doc_id, _ in mixed)

    existing_paths = set(own_scratch.iterdir())
    chunks = corpus_pipeline.run(spark, folder, f"{tmp_path}/sequences").collect()
    assert to_multiset(chunks) == to_multiset(stage_dfs[-1])
    assert [
        path.name.partition("-")[0]
        for path in set(own_scratch.iterdir()) - existing_paths
    ] == ["packing"]

    stored_rows = spark.read.parquet(f"{tmp_path}/sequences").collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in stored_rows}
    unpacked_tokens = defaultdict(list)
    assert all(
        len(ids).bit_count() == 1 and len(ids) <= 2048 for ids in sequences.values()
    )
    for chunk in sorted(chunks):
        unpacked_tokens[chunk.doc_id, chunk["copy"]] += sequences[chunk.sequence_id][
            chunk.offset :
        ][: chunk.length].tolist()
    copies = (
        (row, copy_index)
        for row, count in Counter(mixed).items()
        for copy_index in range(count)
    )
    assert unpacked_tokens == {
        (row.doc_id, copy_index): [*encoder(WORDS)(row.text), 1]
        for row, copy_index in copies
    }


def test_stages_are_independent_of_row_order(spark):
    rows = generate_dirty_corpus() + [(7, "one text " * 3), (7, "another text")]
    rows = [(*row, "ab"[len(row[1] or "") % 2], i) for i, row in enumerate(rows * 2)]
    forward_df, reversed_df = (
        table_from_rows(
            spark, rows[::step], "doc_id long, text string, source string, extra int"
        ).coalesce(2 + step)
        for step in (1, -1)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert to_multiset(
            stage(spark, forward_df, get_data_folder("sf0.001"))
        ) == to_multiset(stage(spark, reversed_df, get_data_folder("sf0.001")))


@pytest.mark.parametrize(
    "rows", [generate_dirty_corpus(), []], ids=["odd rows", "no rows"]
)
def test_stages_handle_dirty_and_empty_input(spark, tmp_path, rows):
    docs_df = add_conflicting_columns(table(spark, rows)).withColumn(
        "source", F.nullif(F.substring("text", 1, 1), F.lit("m"))
    )
    labels_df = table_from_rows(
        spark, [(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    *selected_dfs, packed_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    for selected_df in selected_dfs:
        selected_rows = set(to_multiset(selected_df))
        assert (
            selected_df.columns == docs_df.columns
            and selected_rows <= set(to_multiset(docs_df))
            and bool(selected_rows) == bool(rows)
        )
    assert packed_df.filter("start = 0").count() == len(rows)


def test_packing_triggers_full_jvm_garbage_collection(spark):
    jvm_object = spark._jvm.java.util.ArrayList()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    # Promote the object to the old generation so that frequent minor GCs cannot collect it.
    spark._jvm.System.gc()
    spark.sparkContext._gateway.detach(jvm_object)
    corpus_pipeline.pack(
        spark, table(spark, [(1, "a few words")]), get_data_folder("sf0.001")
    )
    assert weak_ref.get() is None
