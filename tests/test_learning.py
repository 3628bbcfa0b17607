import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from plymill.learning import queries
from plymill.learning.opening_names import classify_openings
from plymill.learning.opening_vectors import similar_openings
from plymill.learning.result_model import predict_results
from plymill.learning.styles import cluster_styles
from plymill.learning.unusual_games import unusual_game_scores
from tests.naive_board import random_game
from tests.support import (
    create_df,
    game,
    move,
    make_moves,
    movetext,
    parse_plies,
    raw_game,
    read_rows,
    tuples,
)

RESULTS = ["1-0", "1/2-1/2", "0-1"]
LONG_GAME = movetext(random_game(random.Random(0), 30))


def test_result_model_beats_class_prior_baseline(spark, large_sample_dir, tmp_path):
    rows = read_rows(large_sample_dir, "raw_games")
    rows = [
        row
        for row in rows
        if row["result"] in RESULTS and len(parse_plies(row["an"])) > 20
    ]
    train_counts = Counter(row["result"] for row in rows if row["src_row"] % 5)
    predictions = tuples(queries.predict_result(spark, large_sample_dir, str(tmp_path)))

    assert [row[:2] for row in predictions] == sorted(
        (r["src_row"], r["result"]) for r in rows if r["src_row"] % 5 == 0
    )
    assert all(
        min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in predictions
    )
    log_loss = np.mean(
        [-math.log(row[2 + RESULTS.index(row[1])]) for row in predictions]
    )
    baseline_loss = np.mean(
        [-math.log(train_counts[row[1]] / train_counts.total()) for row in predictions]
    )
    assert log_loss < 0.97 * baseline_loss
    metrics = spark.read.parquet(str(tmp_path / "result_model" / "metrics")).first()
    assert tuple(metrics) == pytest.approx(
        (len(predictions), log_loss, baseline_loss), rel=1e-3
    )


@pytest.mark.parametrize("seen", [[], ["0-1"], ["1-0", "1/2-1/2"], ["1-0", "0-1"]])
def test_unseen_results_have_nonzero_probability(spark, folder, seen):
    rows = [raw_game(i + 1, LONG_GAME, result=result) for i, result in enumerate(seen)]
    held_out = raw_game(0, LONG_GAME, event=None, opening=None, white_elo=None)
    [(_, _, *probabilities)] = tuples(
        predict_results(create_df(spark, "raw_games", [*rows, held_out]), folder)
    )
    assert probabilities == pytest.approx(
        [(seen.count(result) + 1) / (len(seen) + 3) for result in RESULTS], abs=0.01
    )
    assert sum(probabilities) == pytest.approx(1)


def test_opening_classifier_accuracy_on_held_out_games(spark, sample_dir, tmp_path):
    rows = {
        row["src_row"]: row
        for row in read_rows(sample_dir, "raw_games")
        if parse_plies(row["an"])
    }
    predictions = tuples(queries.classify_opening(spark, sample_dir, str(tmp_path)))
    assert {row[0] for row in predictions} == {
        src_row
        for src_row, row in rows.items()
        if src_row % 5 == 0 or row["opening"] is None
    }
    labels_by_prefix = defaultdict(set)
    for src_row, _, predicted in predictions:
        labels_by_prefix[tuple(parse_plies(rows[src_row]["an"])[:10])].add(predicted)
    assert all(
        len(labels) == 1 and None not in labels for labels in labels_by_prefix.values()
    )
    accuracy = np.mean(
        [
            opening == predicted
            for _, opening, predicted in predictions
            if opening is not None
        ]
    )
    assert accuracy > 0.6
    assert spark.read.parquet(
        str(tmp_path / "opening_names" / "metrics")
    ).first().accuracy == pytest.approx(accuracy)


def test_opening_classifier_backs_off_to_shorter_prefixes(spark, folder):
    train_rows = [
        raw_game(1, "e4 e5", opening="A"),
        raw_game(2, "d4 d5", opening="B"),
        raw_game(3, "d4 f5", opening="B"),
    ]
    test_rows = [
        raw_game(5, "e4 c5"),
        raw_game(6, "h3", opening=None),
        raw_game(10, None),
    ]
    predictions = classify_openings(
        create_df(spark, "raw_games", train_rows + test_rows), folder
    )
    assert tuples(predictions) == [(5, "Open", "A"), (6, None, "B")]
    assert tuples(
        classify_openings(create_df(spark, "raw_games", test_rows), folder)
    ) == [(5, "Open", None), (6, None, None)]


def test_style_clusters_meet_explained_variance_threshold(spark, sample_dir, tmp_path):
    games = {
        row["src_row"]: parse_plies(row["an"])
        for row in read_rows(sample_dir, "raw_games")
    }
    ids, features, labels = zip(
        *tuples(queries.cluster_game_styles(spark, sample_dir, str(tmp_path))),
        strict=True,
    )
    assert set(ids) == {src_row for src_row, plies in games.items() if len(plies) >= 20}
    for src_row, piece_shares in zip(ids, features, strict=True):
        initials = ["K" if ply.startswith("O-O") else ply[0] for ply in games[src_row]]
        moves_by_piece = Counter(
            initial if initial in "KQRBN" else "P" for initial in initials
        )
        assert piece_shares == [
            moves_by_piece[piece] / moves_by_piece.total() for piece in "KQRBNP"
        ]

    points, labels = np.array(features), np.array(labels)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert (
        distances[np.arange(len(points)), labels].sum()
        <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored_clusters = tuples(spark.read.parquet(str(tmp_path / "styles" / "clusters")))
    assert np.allclose([centroid for _, centroid, _ in stored_clusters], centroids)
    assert [size for _, _, size in stored_clusters] == list(np.bincount(labels))


def test_identical_games_share_one_cluster(spark, folder):
    clustered_df = cluster_styles(
        create_df(spark, "raw_games", [raw_game(i, LONG_GAME) for i in range(3)]),
        folder,
    )
    assert [row[2] for row in tuples(clustered_df)] == [0, 0, 0]


def test_halves_of_split_opening_are_nearest_neighbours(spark, sample_dir, folder):
    rows = [
        row for row in read_rows(sample_dir, "raw_games") if row["opening"] is not None
    ]
    common_openings = [
        opening
        for opening, count in Counter(row["opening"] for row in rows).items()
        if count >= 20
    ]
    split_rows = [
        {**row, "opening": f"{row['src_row'] % 2} {row['opening']}"} for row in rows
    ]
    neighbours = tuples(
        similar_openings(create_df(spark, "raw_games", split_rows), folder)
    )
    pairs = {(opening, neighbour) for opening, _, neighbour, _ in neighbours}
    assert len(common_openings) >= 10
    assert (
        np.mean(
            [(f"0 {opening}", f"1 {opening}") in pairs for opening in common_openings]
        )
        >= 0.9
    )
    assert all(opening != neighbour for opening, neighbour in pairs)


def test_corrupt_games_that_pass_quality_checks_rank_first(spark, sample_dir, folder):
    sequences = [parse_plies(row["an"]) for row in read_rows(sample_dir, "raw_games")]
    sequences = [
        [ply.rstrip("#") for ply in plies[:30]]
        for plies in sequences
        if len(plies) > 30
    ][:600]
    moves_by_game = {
        game_id: make_moves(game_id, plies, 100 * game_id)
        for game_id, plies in enumerate(sequences)
    }
    # Inject synthetic corruption. Only game 5 fails a rule-based quality check.
    moves_by_game[0][10] = move(10, 0, 11, "[%clk")
    moves_by_game[1] = moves_by_game[1][:5] + moves_by_game[1][12:]
    moves_by_game[2] += [
        move(290 + i, 2, i + 1, ply) for i, ply in enumerate(sequences[2][:4])
    ]
    moves_by_game[3][1]["piece_name"] = 3
    moves_by_game[4] = []
    moves_by_game[5][4]["player"] = None
    games = create_df(
        spark, "loaded_games", [game(game_id) for game_id in moves_by_game]
    )
    moves = create_df(
        spark, "loaded_moves", [row for rows in moves_by_game.values() for row in rows]
    )

    ranked = unusual_game_scores(games, moves, folder).orderBy("rank").collect()

    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert len(ranked) > 550 and 5 not in {row.game_id for row in ranked}
    reasons = {row.game_id: row.reason for row in ranked[:30]}
    assert [reasons.get(game_id) for game_id in range(5)] == [
        "odd_ply",
        "missing_plies",
        "resent_plies",
        "odd_ply",
        "no_moves",
    ]


def test_extreme_anomalies_are_ranked_by_magnitude(spark, folder):
    duplicate_counts = {0: 64, 1: 20_000, 2: 300, 3: 0}
    games = create_df(
        spark, "loaded_games", [game(game_id) for game_id in duplicate_counts]
    )
    rows = [
        move(100_000 * game_id + i, game_id, 1)
        for game_id, count in duplicate_counts.items()
        for i in range(count + 1)
    ]
    ranked = (
        unusual_game_scores(games, create_df(spark, "loaded_moves", rows), folder)
        .orderBy("rank")
        .collect()
    )
    assert [row.game_id for row in ranked] == [1, 2, 0, 3]
