from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from barcast.errors import ModelError
from barcast.llm import queries
from barcast.llm.__main__ import main
from barcast.llm.model_store import load_quality_model, load_toxicity_model, save_model
from barcast.llm.quality_classifier import (
    QualityTrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from barcast.llm.toxicity import (
    ConstantModel,
    ToxicityTrainingConfig,
    fit_toxicity_model,
)
from barcast.llm.toxicity_features import FEATURES, FOLDS, toxicity_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)

SMALL_TRAINING_CONFIG = ToxicityTrainingConfig(trees=4)


def compute_held_out_recalls(spark, sf_dir, scores_df, label_col, condition="true"):
    """Return the per-class recall on held-out documents."""
    holdout_df = (
        scores_df.filter("held_out")
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
        .filter(condition)
    )
    return dict(
        holdout_df.groupBy(label_col)
        .agg(avg(expr(f"int(predicted = {label_col})")))
        .collect()
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        generate_text(seed, 60).replace(" ", "$$$ " if seed % 4 == 0 else " ")
        for seed in range(120)
    ]
    labels_df = labels(
        spark, "quality", [int(seed % 4 > 0) for seed in range(120)] + [1, 1, None]
    )
    return fit_quality_model(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS)),
        labels_df.union(labels_df),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # "Grobnik" is an insult made up for this test.
    texts = [
        generate_text(seed, 40) + " grobnik" * (seed % 4 == 0) for seed in range(200)
    ]
    labels_df = labels(
        spark, "toxic", [int(seed % 4 == 0) for seed in range(200)] + [0, 0, None]
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS)),
        labels_df.union(labels_df),
        SMALL_TRAINING_CONFIG,
    )


def test_quality_recall_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    recalls = compute_held_out_recalls(
        spark, sf_dir, queries.quality_scores(spark, sf_dir), "quality"
    )
    assert recalls[0] > 0.95 and recalls[1] > 0.99


def test_toxicity_recall_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir)
    recalls = compute_held_out_recalls(spark, sf_dir, scores_df, "toxic")
    assert recalls[0] > 0.99 and recalls[1] > 0.9
    # Some low-quality documents are labelled toxic but contain no toxic words, so the text cannot predict their label.
    recalls = compute_held_out_recalls(
        spark, sf_dir, scores_df, "toxic", "toxic <= quality"
    )
    assert recalls[0] > 0.99 and recalls[1] > 0.95


@pytest.mark.parametrize(
    "query, holdout",
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
)
def test_scores_ignore_held_out_labels_metadata_and_file_layout(
    spark, data_root, tmp_path, query, holdout
):
    sf_dir = str(data_root / "sf0.001")
    flipped_labels = {
        name: col(name).bitwiseXOR(holdout.contains().cast("int"))
        for name in ("quality", "toxic")
    }
    queries.read_table(spark, sf_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        queries.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert index_by_id(query(spark, str(tmp_path))) == index_by_id(query(spark, sf_dir))


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_scoring_handles_edge_case_rows(spark, request, name):
    model = request.getfixturevalue(name)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, None, None))
    scored_df = model.score(docs.union(docs))
    assert sorted(scored_df.columns) == sorted(
        docs.columns
    ) and scored_df.count() == 2 * len(EDGE_CASE_TEXTS)
    rows = index_by_id(scored_df.distinct())
    assert all(0 <= row.score <= 1 and row.features == "extra" for row in rows.values())
    assert rows[0].score == rows[1].score == rows[2].score
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks, good, toxic",
    [([], True, False), ([1, 1], True, True), ([0, None], False, False)],
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, marks, good, toxic
):
    docs = documents(spark, ["one text", "another text", None])
    for fit, label_col, expected in (
        (fit_quality_model, "quality", good),
        (fit_toxicity_model, "toxic", toxic),
    ):
        assert {
            row.score >= 0.5
            for row in fit(docs, labels(spark, label_col, marks)).score(docs).collect()
        } == {expected}


def test_too_few_labels_give_empty_lexicon_and_valid_scores(spark):
    docs = documents(spark, ["one text", None, "another"])
    model = fit_toxicity_model(
        docs, labels(spark, "toxic", [0, 1]), SMALL_TRAINING_CONFIG
    )
    assert len(model.lexicon) == 0 and all(
        0 <= row.score <= 1 for row in model.score(docs).collect()
    )


@pytest.mark.parametrize(
    "name, load",
    [("quality_model", load_quality_model), ("toxicity_model", load_toxicity_model)],
)
def test_reloaded_model_returns_identical_scores(spark, request, tmp_path, name, load):
    model = request.getfixturevalue(name)
    docs = documents(spark, [*EDGE_CASE_TEXTS, "ba$$$ de$$$", "you grobnik"])
    save_model(spark, model, f"{tmp_path}/model")
    assert index_by_id(load(spark, f"{tmp_path}/model").score(docs)) == index_by_id(
        model.score(docs)
    )


def test_model_store_rejects_overwrites_and_mismatched_or_incomplete_models(
    spark, tmp_path
):
    save_model(spark, ConstantModel(0.0), f"{tmp_path}/model")
    with pytest.raises(ModelError, match="already exists"):
        save_model(spark, ConstantModel(1.0), f"{tmp_path}/model")
    assert load_toxicity_model(spark, f"{tmp_path}/model") == ConstantModel(0.0)
    with pytest.raises(ModelError, match="other inputs"):
        load_quality_model(spark, f"{tmp_path}/model")
    (tmp_path / "stopped" / "summary").mkdir(parents=True)
    for name in ("absent", "stopped"):
        with pytest.raises(ModelError, match="no complete model"):
            load_toxicity_model(spark, f"{tmp_path}/{name}")


def test_cli_fits_model_and_scores_unlabelled_corpus(spark, tmp_path):
    for subdir in ("labelled", "new"):
        documents(spark, ["one text", None]).write.parquet(
            f"{tmp_path}/{subdir}/documents.parquet"
        )
    labels(spark, "quality", [0, 0]).write.parquet(
        f"{tmp_path}/labelled/labels.parquet"
    )
    model_path = f"{tmp_path}/model"
    scores_path = f"{tmp_path}/scores"
    main(["quality-model", "--source", f"{tmp_path}/labelled", "--output", model_path])
    main(
        [
            "quality-scores",
            "--source",
            f"{tmp_path}/new",
            "--model",
            model_path,
            "--output",
            scores_path,
        ]
    )
    assert [row.predicted for row in spark.read.parquet(scores_path).collect()] == [
        0,
        0,
    ]


def test_quality_model_generalises_to_unseen_words(spark, quality_model):
    rows = index_by_id(
        quality_model.score(
            documents(
                spark, ["quite new words here", "quite$$$ new$$$ words$$$ here$$$"]
            )
        )
    )
    assert rows[0].score > 0.5 > rows[1].score


def test_detects_learned_insult_when_obfuscated_or_at_end_of_long_text(
    spark, toxicity_model
):
    texts = [
        generate_text(900, 40),
        f"{generate_text(901, 20)} GR0B.N1K!! {generate_text(902, 20)}",
        generate_text(903, 20_000) + " grobnik",
    ]
    rows = index_by_id(toxicity_model.score(documents(spark, texts)))
    assert [rows[doc_id].score >= 0.5 for doc_id in range(3)] == [False, True, True]


def test_toxicity_features_match_hand_computed_values(spark):
    lexicon = pa.table({"term": ["grobnik"], "weights": [[0.0] * FOLDS + [0.8]]})
    # Synthetic example of toxic text.
    docs = documents(
        spark, ["idiot", "YOU are an 1d1ot!! fine grobnik, so there"]
    ).coalesce(1)
    rows = docs.select(toxicity_features(lexicon, lit(FOLDS))).collect()
    other_features, features = (
        dict(zip(FEATURES, row[0], strict=True)) for row in rows
    )
    assert other_features["second_person_proximity"] == 0
    rate_names = (
        "insult_density",
        "second_person_density",
        "capitals_rate",
        "obfuscation_rate",
        "obfuscated_insult_rate",
    )
    assert [features[name] for name in rate_names] == [1 / 8] * 5
    assert (
        features["exclamation_rate"],
        features["punctuation_rate"],
        features["strongest_word"],
    ) == (2 / 8, 2 / 8, 0.8)
    assert features["second_person_proximity"] == pytest.approx(1 / 3 / 8)


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array(row) for row in ([0, 1], [0, 1], [0, 1, 2], [1])]
    ratios = log_count_ratios(
        rows,
        np.array([1, 1, 1, 0]),
        QualityTrainingConfig(smoothing=2, min_documents=2),
    )
    assert ratios[:4] == pytest.approx([np.log(3), 0, 0, 0])


def test_coordinate_descent_minimises_the_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((60, 3))
    targets = np.sign(points[:, 0] + 0.5 + rng.standard_normal(60))
    config = replace(
        QualityTrainingConfig(), cost=1.0, tolerance=1e-8, max_epochs=20_000
    )
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], targets, 3, config
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(0, 1 - targets * (points @ params[:3] + params[3])).sum()
        )

    fitted_params = np.append(weights, bias)
    assert all(
        objective(fitted_params) < objective(fitted_params + delta)
        for delta in 0.01 * rng.standard_normal((500, 4))
    )
