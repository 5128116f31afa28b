"""Formula-based predictions for upcoming matches and backtests on past ones."""
