"""The documents, toxic term and benchmark item in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import FOREIGN_TEXTS, documents, with_clashing_columns
from tests.support.tables import collect_values

# The document columns, plus columns whose names collide with those the operators add.
COLUMNS = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "lang_pred", "toxicity", "document"], pa.string()),
}
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def site(
    data_dir: Path, texts: list[tuple], toxicity_labels: list[tuple], items: list[str]
) -> str:
    data_dir.mkdir()
    docs = [
        dict(zip(COLUMNS, (doc_id, text, "xx", "own", "own", "own")))
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, pa.schema(COLUMNS)), data_dir / "documents.parquet"
    )
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in toxicity_labels
    ]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)

    def random_text(num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(["ka", "lo", "mi", "ren", "tu", "sha"], k=3))
            for _ in range(num_words)
        )

    clean_docs = {n: random_text(80) for n in range(100)} | {100: random_text(50_000)}
    benchmark_item = random_text(20)
    dropped_by_stage = {
        "language_id": {200: None, 201: "", 202: "123 456"},
        "toxicity": {
            300 + n: f"{random_text(30)} blorp {random_text(30)}" for n in range(20)
        },
        "near_duplicates": {400: clean_docs[1], 401: clean_docs[2].upper() + " kalomi"},
        "decontamination": {
            500: f"{random_text(40)} {benchmark_item} {random_text(40)}"
        },
    }
    remaining = clean_docs | {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    labels = [(n, 0) for n in range(80)] + [(300 + n, 1) for n in range(15)]
    data_dir = site(
        tmp_path / "site",
        [*remaining.items(), (3, clean_docs[3])],
        labels,
        [benchmark_item],
    )

    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    for stage, cases in dropped_by_stage.items():
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in cases
        }
        result = pq.read_table(tmp_path / "out" / stage)
        assert result.column_names == list(COLUMNS) and set(
            result["toxicity"].to_pylist()
        ) == {"own"}
        assert (
            dict(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
            == remaining
        ), stage
    assert sorted(collect_values(packed_df.filter("start = 0"), "doc_id")) == sorted(
        clean_docs
    )


def test_language_filter_drops_unknown_and_keeps_known_languages(spark, sample):
    sample_df = spark.read.parquet(f"{sample}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df = sample_df.union(
        documents(
            spark, [(-1, "the thing of that"), *((-2, text) for text in FOREIGN_TEXTS)]
        )
    )
    retained_ids = collect_values(
        corpus_pipeline.keep_known_languages(spark, docs_df, sample), "doc_id"
    )
    assert min(retained_ids) == -1 and len(retained_ids) > 0.99 * sample_df.count()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "the thing of that"),
    (3, "the thing of that"),
    (None, "the " * 300_000),
]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [2, 3, 4]),
        ("toxicity", range(5)),
        ("near_duplicates", [0, 1, 2, 4]),
        ("decontamination", range(5)),
    ],
)
def test_each_filter_handles_null_empty_duplicate_and_long_texts(
    spark, sample, stage, kept
):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS),
        "lang_fits",
        "toxicity",
        "quotations",
        "component_id",
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, sample)
    assert result_df.columns == docs_df.columns
    assert sorted(collect_values(result_df, "doc_id", "text"), key=str) == [
        EDGE_CASE_ROWS[i] for i in kept
    ]


def test_packing_emits_end_token_for_null_and_empty_texts(spark, sample):
    packed_df = corpus_pipeline.pack(
        spark,
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS), "ids", "start"),
        sample,
    )
    lengths = sorted(
        collect_values(packed_df.filter("doc_id IS NOT NULL"), "doc_id", "length")
    )
    assert lengths[:2] == [(1, 1), (2, 1)] and lengths[2:] == [(3, lengths[2][1])] * 2


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_output_is_empty_without_valid_documents(spark, tmp_path, texts):
    assert (
        collect_values(
            corpus_pipeline.run(spark, site(tmp_path / "site", texts, [], [])), "ids"
        )
        == []
    )
