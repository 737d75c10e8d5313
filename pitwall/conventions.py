"""Column names and racing conventions shared across the library."""

PODIUM_PLACES = 3
# A pit-lane start is stored as grid 0 and counts as a start from the back of the grid.
BACK_OF_GRID = 20
FORM_WINDOW = 5
FIRST_VALIDATION_SEASON = 2015
FIRST_TEST_SEASON = 2020

LABEL = "is_podium"
SCORE = "p_podium"
# A score strictly above this predicts a podium.
DECISION_THRESHOLD = 0.5

# Model input columns, in feature vector order.
FEATURES = (
    "grid_position",
    "q3_seconds",
    "q3_gap_to_pole",
    "q1_seconds",
    "driver_avg_finish_last5",
    "constructor_avg_finish_last5",
    "driver_career_podium_rate",
    "points_gap_to_leader",
)

SESSIONS = ("q1", "q2", "q3")
SESSION_SECONDS = tuple(f"{session}_seconds" for session in SESSIONS)

# IDs are not chronological; they are only tie-breakers within a season and round.
RESULT_ORDER = ("season", "round_no", "result_id")
RACE_ORDER = ("season", "round_no", "race_id")
CHAMPIONSHIP_KEY = ("series_id", "season")
