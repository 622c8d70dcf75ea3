"""Tests that each pipeline stage removes or rewrites only the records it targets."""

import pytest

import corpus_pipeline
from pitwall.llm.queries import SECRET_CONFIG_KEY
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words

# Synthetic test data.
ADDRESS = "ada.byron@example.org"
INSULTS = "numbskull dimwit"


def test_drops_bad_documents_at_expected_stage_and_keeps_clean_ones(
    spark, tmp_path, configure, monkeypatch
):
    configure({SECRET_CONFIG_KEY: "not a real key"})
    benchmark_item = generate_text("item", 25)
    texts = {n: generate_text(n, 120) for n in range(100)}
    low_quality = {n: "### ".join(words(n, 120)) for n in range(100, 130)}
    toxic = {n: f"{generate_text(n, 120)} {INSULTS}" for n in range(130, 160)}
    duplicates = {160: texts[3], 161: f"{texts[4]} again"}
    contaminated = {162: f"{generate_text(162, 120)} {benchmark_item}"}
    texts[5] += f" {ADDRESS}"
    all_texts = texts | low_quality | toxic | duplicates | contaminated
    data_dir = corpora.write(
        tmp_path,
        documents=[
            (n, text, "en", f"source {n % 3}", len(text))
            for n, text in all_texts.items()
        ],
        labels=[
            (n, int(n not in low_quality), int(n in toxic)) for n in range(160) if n % 4
        ],
        benchmark=[(1, benchmark_item)],
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.toArrow()
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mix = corpus_pipeline.run(spark, data_dir).collect()

    expected_inputs = [
        all_texts,
        texts | duplicates | contaminated,
        texts | contaminated,
        texts,
        texts,
    ]
    assert [sorted(docs["doc_id"].to_pylist()) for docs in stage_inputs] == [
        sorted(ids) for ids in expected_inputs
    ]
    assert all(docs.schema == stage_inputs[0].schema for docs in stage_inputs)
    final_texts = {row["doc_id"]: row["text"] for row in stage_inputs[-1].to_pylist()}
    assert [n for n in texts if final_texts[n] != texts[n]] == [
        5
    ] and ADDRESS not in final_texts[5]
    assert all(passage.text in final_texts[passage.doc_id] for passage in mix)
    assert abs(sum(passage.n_words for passage in mix) - 1.5 * 12_001) <= 1.5


@pytest.mark.parametrize(
    "name", ["quality", "near_dedup", "decontamination", "pii", "mixing"]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, configure, name
):
    configure({SECRET_CONFIG_KEY: "not a real key"})
    benchmark = [(None, None), (1, generate_text("item", 25)), (2, "short item")]
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = corpora.write(tmp_path, benchmark=benchmark)
    rows = [
        *enumerate(
            [
                *corpora.EDGE_CASE_TEXTS,
                generate_text("long", corpora.LONG_DOC_WORD_COUNT),
            ]
        ),
        (None, "no id", "en", "a", -1),
    ]
    conflicting_columns = (
        "doc new_text row size kept lot content text_hash leaked source_no offset"
    )
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", [*rows, rows[3]]), conflicting_columns
    )
    result, empty_result = (stage(spark, df, data_dir) for df in (docs, docs.limit(0)))
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    if name == "mixing":
        assert sum(row.n_words for row in result.collect()) == pytest.approx(
            1.5 * 60_310, abs=1
        )
    else:
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            result, collect_rows(docs.distinct() if name == "near_dedup" else docs)
        )


def test_replaces_pii_on_cluster_without_configured_key(spark, monkeypatch):
    docs = corpora.documents(spark, [ADDRESS, ADDRESS])
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    spark.conf.unset(SECRET_CONFIG_KEY)
    with pytest.warns(UserWarning, match="random key"):
        first, second = corpus_pipeline.replace_personal_data(spark, docs, "").collect()
    assert first.text == second.text != ADDRESS
