"""Business settings shared across jobs."""

from dataclasses import dataclass
from decimal import Decimal

# Fixture status codes from the feed. Matching is exact: "ft" and "FT " are not recognized.
FINISHED_STATUSES = ("FT", "AET", "PEN")
PENDING_STATUSES = ("NS", "TBD", "PST")
UNPLAYED_STATUSES = ("NS", "TBD", "PST", "CANC")

# Status filter for requesting completed matches, in the feed API's format.
COMPLETED_FILTER = "FT-AET-PEN"

# Default competition for the performance mart and the dashboard.
FEATURED_COMPETITION = "Allsvenskan"

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1

LEAGUE_SEASON_KEY = ("league_id", "season")
TEAM_SEASON_KEY = ("league_id", "season", "team_id")


@dataclass(frozen=True)
class Feed:
    """API endpoint and snapshot folder of a dataset fetched for every league."""

    endpoint: str
    folder: str
    status_filter: str | None = None


STANDINGS_FEED = Feed("standings", "standings")
FIXTURES_FEED = Feed("fixtures", "fixtures_completed", COMPLETED_FILTER)
FEEDS = (STANDINGS_FEED, FIXTURES_FEED)


@dataclass(frozen=True)
class PredictionConfig:
    """Match prediction parameters: bias weights and index bounds.

    Use integers or ``Decimal`` values to keep the arithmetic exact.
    """

    ppg_weight: int | Decimal = 10
    goal_diff_weight: int | Decimal = 6
    win_rate_weight: int | Decimal = 8
    even_draw_index: int = 30
    draw_slope: Decimal = Decimal("0.15")
    draw_limits: tuple[int, int] = (20, 35)
    home_limits: tuple[int, int] = (15, 70)
    away_floor: int = 15

    @property
    def weights(self) -> tuple[int | Decimal, ...]:
        """The weights for points per game, goal difference per game and win rate."""
        return (self.ppg_weight, self.goal_diff_weight, self.win_rate_weight)


DEFAULT_PREDICTION_CONFIG = PredictionConfig()
