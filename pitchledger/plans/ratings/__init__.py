"""Team ratings adjusted for opponent strength."""
