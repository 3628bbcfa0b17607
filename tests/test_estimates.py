from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from plymill.analytics import queries
from tests.awkward_tables import generate_edge_case_tables
from tests.support import parse_plies, read_rows, tuples, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, large_sample_dir, tmp_path_factory):
    if request.param == "sample":
        return large_sample_dir
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def group_values(rows, value_fn):
    groups = defaultdict(list)
    for row in rows:
        if (value := value_fn(row)) is not None:
            groups["opening", row["opening"]].append(value)
            groups["all", None].append(value)
    return groups


def line_of(row):
    plies = parse_plies(row["an"])
    return tuple(plies[:12]) if len(plies) >= 12 else None


def assert_line_estimates_within_tolerance(estimates, rows):
    groups = group_values(rows, line_of)
    assert {(scope, opening) for scope, opening, _, _ in estimates} == set(groups)
    for scope, opening, game_count, estimate in estimates:
        lines = groups[scope, opening]
        assert game_count == len(lines)
        assert abs(estimate - len(set(lines))) <= max(2, 0.05 * len(set(lines)))


def test_length_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = group_values(
        read_rows(data_dir, "raw_games"),
        lambda row: None if row["an"] is None else len(row["an"]),
    )
    quantiles = tuples(queries.approx_length_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(groups)
    for scope, opening, percent, game_count, length in quantiles:
        lengths = sorted(groups[scope, opening])
        min_rank = bisect_left(lengths, length) + 1
        max_rank = bisect_right(lengths, length)
        tolerance = 0.01 * game_count + 1
        assert game_count == len(lengths)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= game_count * percent / 100 <= max_rank + tolerance
        )


def test_distinct_lines(spark, data_dir):
    estimates = tuples(queries.approx_distinct_lines(spark, data_dir))
    assert_line_estimates_within_tolerance(estimates, read_rows(data_dir, "raw_games"))


def test_line_sketches_are_updated_incrementally(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "raw_games")
    for batch_no, batch in ((0, rows[:1_200]), (1, rows[800:]), (1, rows[800:])):
        batch_dir = write_tables(tmp_path / f"in{batch_no}", raw_games=batch)
        estimates_df = queries.approx_distinct_lines(
            spark, batch_dir, str(tmp_path / "out"), batch_no
        )
    assert_line_estimates_within_tolerance(
        tuples(estimates_df), rows[:1_200] + rows[800:]
    )


def test_persisted_line_sketches_require_a_batch_number(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="need a batch_no"):
        queries.approx_distinct_lines(spark, sample_dir, str(tmp_path))


def test_frequent_sequences(spark, data_dir):
    games = [parse_plies(row["an"]) for row in read_rows(data_dir, "raw_games")]
    exact_counts = Counter(
        " ".join(plies[i : i + 3]) for plies in games for i in range(len(plies) - 2)
    )
    total = exact_counts.total()
    estimates = tuples(queries.approx_frequent_sequences(spark, data_dir))
    assert {seq for seq, count in exact_counts.items() if count >= 0.0002 * total} <= {
        seq for seq, _, _ in estimates
    }
    for seq, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[seq] >= 0.0001 * total
        assert abs(estimate - exact_counts[seq]) <= 0.0001 * total


def test_stratified_sample_preserves_opening_distribution(spark, data_dir):
    rows = {row["src_row"]: row for row in read_rows(data_dir, "raw_games")}
    stratum_sizes = Counter(row["opening"] for row in rows.values())
    sample = tuples(queries.stratified_game_sample(spark, data_dir))
    sample_counts = Counter(opening for _, opening, _, _ in sample)
    assert len({row[0] for row in sample}) == len(sample)
    assert all(
        abs(sample_counts[opening] - size * 0.0424) < 1
        for opening, size in stratum_sizes.items()
    )
    for src_row, *values in sample:
        assert values == [
            rows[src_row]["opening"],
            rows[src_row]["result"],
            stratum_sizes[values[0]],
        ]
