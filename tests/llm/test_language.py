"""Tests for language identification: gradient checks and accuracy on held-out documents."""

from random import Random

import numpy as np
import pytest

from stintlake.llm.language import (
    Training,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from stintlake.llm.recurrent import PAD, BidirectionalGRU
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
LANGUAGE_SYLLABLES = {
    "fore": ("abc", "def", "ghi"),
    "back": ("cba", "fed", "ihg"),
    "rare": ("ñu", "zé", "ko"),
}


def generate_labelled_documents(seed, class_sizes):
    rng = Random(seed)
    labels = [
        lang for lang, size in zip(LANGUAGE_SYLLABLES, class_sizes) for _ in range(size)
    ]
    return [
        (
            doc_id,
            generate_text(rng, rng.randint(4, 150), LANGUAGE_SYLLABLES[lang]),
            lang,
        )
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model():
    invalid_rows = [(None, "unlabelled"), (900, None, "fore"), (901, "123", "digits")]
    return train_language_model(
        documents(generate_labelled_documents(1, (400, 100, 5)) + invalid_rows),
        Training(max_documents=90, steps=150),
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(weights.astype(float) for weights in BidirectionalGRU.untrained(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 3], [3, PAD], [1, PAD]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, labels, [0, 1]])[
            symbols != PAD
        ].mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_classifies_held_out_documents_including_rare_language(model):
    predictions = collect_sorted_rows(
        identify_languages(
            documents(generate_labelled_documents(2, (60, 60, 60))), model
        ),
        "lang",
        "lang_pred",
        "score",
    )
    assert (
        np.mean([label == prediction for label, prediction, _ in predictions]) >= 0.98
    )
    assert all(0 < score <= 1 for *_, score in predictions)


def test_pooling_covers_entire_long_text_and_is_independent_of_batch(model):
    rng = Random(3)
    text = f"{generate_text(rng, 20_000, LANGUAGE_SYLLABLES['fore'])} {generate_text(rng, 60_000, LANGUAGE_SYLLABLES['back'])}".encode()
    (unbatched_scores,) = model.pooled([text])
    assert unbatched_scores[model.languages.index("back")] == pytest.approx(
        0.75, abs=0.03
    )
    assert model.pooled([b"abc", text, b""])[1] == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(model):
    docs_df = documents(
        [
            *make_edge_case_rows(),
            (None, "abcdef ghi"),
            (None, "abcdef ghi"),
            (1, "12 + 3!"),
            (2, "cbafed ihgcba"),
        ]
    )
    undetermined_df = identify_languages(docs_df, model).filter(
        "lang_pred = 'und' AND score = 0"
    )
    assert collect_sorted_rows(undetermined_df, "doc_id") == [
        (1,),
        (9000,),
        (9001,),
        (9002,),
        (9004,),
    ]
    filtered_df = filter_by_language(
        docs_df.filter("coalesce(doc_id, 0) <= 9002"), model, languages=["fore"]
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [(None, "extra")] * 2


def test_model_without_labels_predicts_undetermined_and_empty_input_returns_no_rows(
    model,
):
    docs_df = documents([(1, "abc"), (2, "123")])
    untrained_model = train_language_model(docs_df)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(), model).isEmpty()
