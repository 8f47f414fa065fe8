"""Test the corpus jobs on sample tables and the pipeline on a synthetic corpus with known cases."""

import hashlib
import html
import os
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from tokenizers import Tokenizer

import corpus_pipeline
from pricepanel.llm import queries
from pricepanel.llm.queries_sql import EXACT_DUPLICATE_GROUPS, SUBSTRING_DEDUP_REPORT
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import generate_text


def sample(data_dir, table_name, *columns):
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def docs(small_market):
    return sample(small_market, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.substring_dedup_report, SUBSTRING_DEDUP_REPORT),
        (queries.exact_duplicate_groups, EXACT_DUPLICATE_GROUPS),
    ],
    ids=["substrings", "exact copies"],
)
def test_report_matches_reference_sql(spark, small_market, job, sql):
    with connect() as conn:
        conn.read_parquet(f"{small_market}/documents.parquet").create_view("documents")
        expected = conn.sql(sql).to_arrow_table()
    report = job(spark, small_market).toArrow()
    assert (report.schema.names, report.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(report, expected)


def test_suffix_report_matches_brute_force(spark, small_market, docs):
    reference = zip(
        docs,
        brute_force.deduplicate_byte_spans(docs, 400),
        brute_force.deduplicate_byte_spans(docs, 250),
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
            size - len(unique_bytes),
        )
        for (doc_id, text), (kept_bytes, spans), (unique_bytes, _) in reference
    ]
    assert_rows_equal(queries.suffix_dedup_report(spark, small_market), expected)


def test_contamination_report_matches_brute_force(spark, small_market, docs):
    reference = brute_force.compute_contamination(
        [text for _, text in docs], sample(small_market, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_contaminated,
            len(items),
            sha256(",".join(items).encode()),
            0 < n_contaminated >= n_words / 20,
        )
        for (doc_id, _), (n_words, n_contaminated, items) in zip(docs, reference)
    ]
    assert_rows_equal(queries.contamination_report(spark, small_market), expected)


def test_near_duplicate_groups_match_brute_force(spark, small_market, docs):
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in docs]
    groups = brute_force.hamming_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, small_market), expected)


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out_fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
        (queries.quality_scores, "quality", 3, 1, 0.5),
    ],
    ids=["toxicity", "quality"],
)
def test_scores_predict_held_out_labels_without_leakage(
    spark, market, tmp_path, job, label, folds, held_out_fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % folds == held_out_fold

    labels = dict(sample(market, "labels", "doc_id", label))
    scores = to_tuples(job(spark, market))
    assert sorted(row[:1] for row in scores) == sorted(
        sample(market, "documents", "doc_id")
    )
    assert scores == [
        (doc_id, is_held_out(doc_id), score, int(score >= threshold))
        for doc_id, _, score, _ in scores
    ]
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95 and all(
        0 <= score <= 1 for _, _, score, _ in scores
    )
    assert (queries.TOXICITY_THRESHOLD, queries.QUALITY_THRESHOLD) == (0.3, 0.5)

    flipped_labels = [value ^ is_held_out(doc_id) for doc_id, value in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{market}/documents.parquet", tmp_path)
    assert_rows_equal(job(spark, str(tmp_path)), scores, tolerance=1e-6)


def test_nearest_embeddings_reach_target_recall(spark, small_market):
    ids, vectors = map(
        np.array, zip(*sample(small_market, "embeddings", "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T - np.diag([np.inf] * len(ids))
    expected = {
        (ids[query], rank, ids[neighbour]): scores[query, neighbour]
        for query in np.flatnonzero(ids % 20 == 0)
        for rank, neighbour in enumerate(np.argsort(-scores[query])[:20], start=1)
    }
    actual = to_tuples(queries.nearest_embeddings(spark, small_market))
    assert sorted(row[:2] for row in actual) == sorted(key[:2] for key in expected)
    assert (
        np.mean(
            [
                row[3] == pytest.approx(expected.get(row[:3]), rel=1e-12)
                for row in actual
            ]
        )
        >= 0.9
    )


def test_page_texts_match_article_elements(spark, market):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h[1-6]|li|ul)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        lines = (
            " ".join(
                html.unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            )
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = sample(market, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, market), expected)


def token_ids(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]


def test_packed_pieces_contain_each_token_once_without_gaps(spark, small_market, docs):
    tokens = dict(
        zip([doc_id for doc_id, _ in docs], token_ids(text for _, text in docs))
    )
    position = 0
    packed_counts = dict.fromkeys(tokens, 0)
    for piece in (
        queries.packed_pieces(spark, small_market)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = tokens[piece.doc_id]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(position, 4096),
            packed_counts[piece.doc_id],
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
        position, packed_counts[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}


def write_corpus(data_dir, texts, labels, benchmark_items, doc_ids=None):
    """Write the input tables as Parquet. The extra ``score`` and ``n_removed`` columns collide with operator outputs."""
    n_docs = len(texts)
    doc_columns = {
        "doc_id": pa.array(doc_ids or range(n_docs), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array((["web", "web", None] * n_docs)[:n_docs], pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        **dict.fromkeys(
            ("score", "n_removed", "row"), pa.array(["kept"] * n_docs, pa.string())
        ),
    }
    pq.write_table(pa.table(doc_columns), data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_pipeline_stage_affects_only_expected_documents(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(120, "passage")
    item = generate_text(20, "item")
    texts = [
        generate_text(100 + i, i).replace(" ", " " if i % 4 else " | ")
        for i in range(80)
    ]
    prefix_a = f"{generate_text(200, 'one')}:"
    prefix_b = f"{generate_text(200, 'two')};"
    texts += [
        texts[1],
        f"{prefix_a}{passage}<",
        f"{prefix_b}{passage}>",
        passage[50:600],
        f"{generate_text(99, 'x')} {item}",
        None,
        "",
    ]
    texts.append(generate_text(20_000, "long"))
    # Invert the held-out labels so that label leakage would cause misclassification.
    labels = {
        i: int((i % 4 > 0) != (zlib.crc32(b"%d" % i) % 3 == 1)) for i in range(80)
    }
    stage_inputs = []

    def capture_inputs(stage):
        return lambda spark, df, data_dir: stage_inputs.append(df.collect()) or stage(
            spark, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts, labels, [item])
    ).collect()

    ids = [{row.doc_id for row in rows} for rows in stage_inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(0, 80, 4)),
        {80, 86},
        {83},
        {84},
    ]
    changed_rows = set(stage_inputs[-1]) - set(stage_inputs[0])
    assert changed_rows == {
        (doc_id, text, "web", len(text), *["kept"] * 3)
        for doc_id, text in ((81, f"{prefix_a}<"), (82, f"{prefix_b}>"))
    }
    tokens = dict(
        zip(
            [row.doc_id for row in stage_inputs[-1]],
            token_ids(row.text for row in stage_inputs[-1]),
        )
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_pipeline_keeps_null_ids_and_treats_duplicate_rows_as_repeated_passages(
    spark, tmp_path
):
    text_a = generate_text(90, 1)
    text_b = generate_text(90, 2)
    short_text = generate_text(9, 3)
    rows = [
        (1, text_a),
        (None, text_a),
        (None, text_a),
        (None, None),
        (2, text_b),
        (2, text_b),
        (3, short_text),
        (3, short_text),
    ]
    ids, texts = zip(*rows)
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, {}, [], ids))
    expected = [
        (doc_id, len(tokens))
        for doc_id, tokens in zip(ids, token_ids(texts))
        if doc_id != 2
    ]
    assert_rows_equal(
        pieces.filter("start = 0").select("doc_id", "doc_tokens"), expected
    )


def test_pipeline_removes_repeated_passages_just_over_fifty_words(spark):
    passages = [
        generate_text(n_words, f"passage {n_words}") for n_words in range(51, 71)
    ]
    parts = [
        (
            generate_text(80, i) + "<["[i % 2],
            passages[i // 2],
            ">]"[i % 2] + generate_text(9, -i),
        )
        for i in range(40)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(map("".join, parts))), "doc_id long, text string"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert_rows_equal(
        deduplicated_df,
        [(i, prefix + suffix) for i, (prefix, _, suffix) in enumerate(parts)],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).collect() == []
    )
