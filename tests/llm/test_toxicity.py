"""Test toxicity matching, scoring and lexicon learning. Insults are synthetic and target nobody."""

from __future__ import annotations

import zlib
from math import exp, log1p
from random import Random
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexharvest.llm import queries
from lexharvest.llm.lexicon_learning import learn_lexicon
from lexharvest.llm.stretches import STRETCH_LENGTH
from lexharvest.llm.toxicity import Lexicon, to_normalized_words, score_toxicity
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.tables import read_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER!!",
        "l0$3r",
        "1o5er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "lösér",
        "𝐥𝐨𝐬𝐞𝐫",
        "!loser$$$ 42",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert to_normalized_words(disguise) == to_normalized_words("loser")


def reference_weight(words: list[str], lexicon: Lexicon) -> float:
    def get_match_length(entry: str, pos: int) -> int:
        entry_words = entry.removesuffix("*").split()
        candidate = " ".join(words[pos : pos + len(entry_words)])
        is_match = (
            candidate.startswith(entry[:-1])
            if entry.endswith("*")
            else candidate == entry
        )
        return len(entry_words) if is_match else 0

    positions = range(len(words))
    exception_spans = [
        (pos, pos + get_match_length(phrase, pos))
        for phrase in lexicon.exceptions
        for pos in positions
    ]

    def is_hit(term: str, pos: int) -> bool:
        length = get_match_length(term, pos)
        return length and not any(
            start <= pos and pos + length <= end for start, end in exception_spans
        )

    return sum(
        max(
            (weight for term, weight in lexicon.terms.items() if is_hit(term, pos)),
            default=0,
        )
        for pos in positions
    )


def test_scores_match_brute_force_reference(spark):
    rng = Random(1)
    terms = {"scum": 1.0, "scum*": 0.5, "trash": 0.7, "utter trash": 2.0}
    lexicon = Lexicon(
        terms, ("pond scum", "trash can*", "a trash bag"), intercept=-3, slope=0.8
    )
    vocabulary = "scum scummy ascum pond trash trashy can cans utter a bag".split()
    texts = [rng.choices(vocabulary, k=rng.randrange(14)) for _ in range(400)]
    obfuscated_texts = (
        " - ".join(words).upper().replace("TRA", "7R@") for words in texts
    )
    scored_df = score_toxicity(documents(spark, enumerate(obfuscated_texts)), lexicon)
    densities = [
        1000 * reference_weight(words, lexicon) / (len(words) + 50) for words in texts
    ]
    expected = [1 / (1 + exp(3 - 0.8 * log1p(density))) for density in densities]
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_only_accented_terms_are_accent_sensitive(spark):
    texts = ["GRUÑ0", "grun\u0303o", "gruno", "fnörd"]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)), Lexicon({"gruño": 1, "fnord": 1})
    )
    assert [
        hits for _, hits in collect_sorted_tuples(scored_df, "doc_id", "n_hits")
    ] == [1, 1, 0, 1]


def test_terms_and_exceptions_match_across_chunk_boundaries(spark):
    padding_counts = range(STRETCH_LENGTH // 2 - 20, STRETCH_LENGTH // 2 + 2)
    docs_df = documents(
        spark, [(n, "x " * n + "pond scum 42 utter gruñ0!") for n in padding_counts]
    )
    scored_df = score_toxicity(docs_df, Lexicon({"scum": 1.0, "utter gruño": 2.0}))
    assert collect_sorted_tuples(scored_df, "doc_id", "density") == [
        (n, 2000 / (n + 4 + 50)) for n in padding_counts
    ]


def test_scores_edge_cases_in_one_pass_without_truncation(spark):
    rows = [*edge_case_rows(), (9, random_text(Random(1), 50_000) + " scum")]
    docs_df = with_clashing_columns(documents(spark, rows))
    scored_df = score_toxicity(docs_df, Lexicon({"scum": 1.0, "": 1.0}))
    assert collect_sorted_tuples(scored_df, "n_hits", "terms") == [(0, [])] * len(
        edge_case_rows()
    ) + [(1, ["scum"])]
    assert all(
        0 < score < 0.1 for (score,) in collect_sorted_tuples(scored_df, "score")
    )
    assert_preserves_clashing_columns(scored_df, "score")
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("read_texts(") == 1
    )
    assert score_toxicity(documents(spark, []), Lexicon({}, ())).isEmpty()


def test_learned_lexicon_generalizes_stems_and_ignores_incidental_words_in_duplicates(
    spark,
):
    rng = Random(2)
    suffixes = ["a", "en", "ox", "ut", "ie", "yr"]
    toxic_texts = [
        " ".join(
            f"{random_text(rng, 10)} {word}"
            for word in (f"grumx{suffix}", "fnord", "do")
        )
        for suffix in suffixes * 6
    ]
    toxic_texts += [
        f"{random_text(rng, 2)} grumxa fnord bystander {random_text(rng, 2)}"
        for _ in range(200)
    ]
    texts = [*toxic_texts, *(random_text(rng, 30) for _ in range(900)), None]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (5, None),
        (-1, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, enumerate(texts)), table(spark, LABELS_SCHEMA, labels)
    )
    assert set(lexicon.terms) == {"grumx*", "fnord"}
    unseen_df = documents(spark, enumerate(["gruMXopod fn0rd", "a bystander"]))
    scores = collect_sorted_tuples(
        score_toxicity(unseen_df, lexicon), "doc_id", "score"
    )
    assert [score > 0.7 for _, score in scores] == [True, False]


@pytest.mark.parametrize("labels", [[], [(-4, 1)], [(-4, 1), (-1, 0), (-5, 0)]])
def test_learns_no_terms_from_too_few_labels(spark, labels):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    lexicon = learn_lexicon(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert (
        not lexicon.terms
        and score_toxicity(docs_df, lexicon).filter("score >= 0.7").isEmpty()
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels")
    ground_truth = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in ground_truth)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert rows == sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    held_out = [row for row in rows if row.doc_id in ground_truth]
    assert all(row.held_out for row in held_out)
    # Exclude low-quality documents, which keep their toxic label even if the toxic words are lost.
    high_quality_toxic_ids = {
        row["doc_id"] for row in labels if row["quality"] and row["toxic"]
    }
    assert (
        mean(row.predicted for row in held_out if row.doc_id in high_quality_toxic_ids)
        > 0.9
    )
    assert (
        mean(row.predicted for row in held_out if not ground_truth[row.doc_id]) < 0.02
    )
