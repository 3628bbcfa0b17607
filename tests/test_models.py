import pytest
from plymill.models.definitions import stage_moves, next_move_sql
from plymill.models.publish import publish_models
from plymill.sources.tables import read_moves
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, run_reference_query, tuples, write_tables


@pytest.mark.parametrize("crowded_rows", [1, 7, 100])
def test_splitting_skewed_games_preserves_move_pairs(spark, tmp_path, crowded_rows):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    moves = stage_moves(read_moves(spark, data_dir).repartition(5))
    all_pairs = spark.sql(next_move_sql(crowded_rows=crowded_rows), staged_moves=moves)
    assert_same_rows(all_pairs, run_reference_query(data_dir, "next_move"))
    castling_pairs = spark.sql(
        next_move_sql("castling != 0", crowded_rows), staged_moves=moves
    )
    assert tuples(castling_pairs) == tuples(all_pairs.filter("castling != 0"))
    assert_same_rows(
        castling_pairs.filter("next_castling != 0").drop("move_id"),
        run_reference_query(data_dir, "mirror_castling"),
    )


def test_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="Unknown models"):
        publish_models(warehouse, as_tables=["typo"])
