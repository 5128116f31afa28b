"""Test the prediction formula against hand-calculated values and check its invariants."""

from decimal import Decimal
from random import Random

from pitchledger.config import PredictionConfig
from pitchledger.plans.predictions.formula import PREDICTION_COLUMNS, predict
from tests.builders import collect_sorted_rows

STANDING_SCHEMA = """struct<points: bigint, goals_diff: bigint, played: bigint,
    home_wins: bigint, home_draws: bigint, home_losses: bigint,
    away_wins: bigint, away_draws: bigint, away_losses: bigint>"""

# Final standings of a 38-game season, in STANDING_SCHEMA field order.
CHAMPION = (84, 45, 38, 14, 4, 1, 11, 5, 3)
RUNNER_UP = (74, 35, 38, 11, 6, 2, 9, 8, 2)
BOTTOM = (12, -60, 38, 1, 3, 15, 1, 3, 15)
NO_GAMES = (0,) * 9


def predictions(spark, pairs, **config_overrides):
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    df = spark.createDataFrame(
        indexed_pairs, f"number int, home {STANDING_SCHEMA}, away {STANDING_SCHEMA}"
    )
    scored_df = predict(df, PredictionConfig(**config_overrides))
    return [
        row[1:]
        for row in collect_sorted_rows(
            scored_df, "number", "home_bias", *PREDICTION_COLUMNS
        )
    ]


def test_predictions_match_hand_calculated_values(spark):
    expected = {
        (CHAMPION, RUNNER_UP): (Decimal("56.315792"), 41, 28, 31, "HOME"),
        (RUNNER_UP, CHAMPION): (Decimal("45.789472"), 33, 29, 38, "AWAY"),
        (CHAMPION, BOTTOM): (Decimal("90.999998"), 70, 20, 15, "HOME"),
        (BOTTOM, CHAMPION): (Decimal("10.263162"), 15, 20, 65, "AWAY"),
        (CHAMPION, None): (Decimal("85.105262"), 68, 20, 15, "HOME"),
        (None, BOTTOM): (Decimal("55.894736"), 40, 28, 32, "HOME"),
        (None, None): (50, 35, 30, 35, "HOME"),
        (NO_GAMES, None): (50, 35, 30, 35, "HOME"),
    }
    assert predictions(spark, expected) == list(expected.values())


def test_indices_round_half_up(spark):
    # Half a point per game gives a bias of 55, so the draw index is exactly 28.5.
    half_ppg_standing = (1, 0, 2, 0, 1, 0, 0, 0, 1)
    assert predictions(spark, [(half_ppg_standing, None)]) == [(55, 39, 29, 32, "HOME")]


def test_indices_are_clamped_for_extreme_inputs(spark):
    extreme_standing = (10**11, 10**11, 1, 2**62, 2**62, 2**62, 0, 0, 0)
    scored = predictions(spark, [(extreme_standing, None), (None, extreme_standing)])
    assert [row[1:] for row in scored] == [(70, 20, 15, "HOME"), (15, 20, 65, "AWAY")]


def test_invariants_hold_for_default_config(spark):
    rng = Random(5)

    def random_standing():
        return (rng.randint(-9, 99), rng.randint(-70, 70), *rng.choices(range(39), k=7))

    for _, home, draw, away, pick in predictions(
        spark, [(random_standing(), random_standing()) for _ in range(2000)]
    ):
        assert 15 <= home <= 70 and 20 <= draw <= 30 and 15 <= away <= 65
        assert home + draw + away == 100 or (away == 15 and home + draw + away <= 105)
        assert pick == ("HOME" if home >= away else "AWAY")


def test_custom_config_can_predict_draw(spark):
    scored = predictions(
        spark, [(None, None)], even_draw_index=40, ppg_weight=Decimal("7.25")
    )
    assert scored == [(50, 33, 35, 32, "DRAW")]
