from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

import corpus_pipeline
from riskloom.llm.corpus import stage
from riskloom.llm.mixing import allocate_capped_budget
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_dirty_df,
    words_of,
    write_corpus,
)
from tests.support import to_pandas


def word_counts_by_source(documents: pd.DataFrame):
    return documents.text.map(lambda text: len(words_of(text))).groupby(
        documents.source.fillna("~last")
    )


def test_each_stage_processes_previous_stage_output(spark, medium_tables):
    sample = pd.merge(
        *(
            pd.read_parquet(f"{medium_tables}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
    # Add a single-line text and a near-duplicate that only the similarity join can detect.
    original = " ".join(
        sample[(sample.quality == 1) & (sample.n_chars > 3000)]
        .text.iloc[0]
        .split()[::-1]
    )
    near_duplicates = [(5000, original, "src1"), (5001, f"{original} the end", "src1")]
    edge_cases = [(6000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    documents = make_dirty_df(
        corpus(
            spark,
            [
                *zip(sample.doc_id, sample.text, sample.source),
                *near_duplicates,
                *edge_cases,
            ],
        )
    )
    stage_df, results = documents, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == documents.dtypes
        stage_df = stage(apply_stage(spark, stage_df, medium_tables))
        results.append(to_pandas(stage_df))
    filtered, line_deduped, doc_deduped, mixed, packed = results

    assert (sample.doc_id.isin(filtered.doc_id) == (sample.quality == 1)).mean() > 0.99
    assert (
        sorted(line_deduped.doc_id) == sorted(filtered.doc_id)
        and line_deduped.n_chars.sum() < filtered.n_chars.sum()
    )
    lines = (
        line for text in line_deduped.text.dropna() for line in set(text.split("\n"))
    )
    doc_frequencies = Counter(line for line in lines if len(line.strip()) >= 20)
    assert max(doc_frequencies.values()) == 2
    assert 5000 in set(doc_deduped.doc_id) and 5001 in set(line_deduped.doc_id) - set(
        doc_deduped.doc_id
    )
    assert set(zip(mixed.doc_id, mixed.text)) < set(
        zip(doc_deduped.doc_id, doc_deduped.text)
    )
    assert mixed.doc_id.value_counts().max() == 3
    before, after = (word_counts_by_source(pdf) for pdf in (doc_deduped, mixed))
    source_sizes = before.sum()
    targets = allocate_capped_budget(
        np.resize([1.0, 2.0, 3.0], len(source_sizes)),
        3 * source_sizes.to_numpy(),
        source_sizes.sum(),
    )
    assert (
        (after.sum().reindex(source_sizes.index, fill_value=0) - targets).abs()
        <= before.max() / 2 + targets / 100
    ).all()
    assert Counter(packed.drop_duplicates("copy_id").doc_id) == Counter(mixed.doc_id)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
