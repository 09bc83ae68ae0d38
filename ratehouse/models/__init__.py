"""Models of currency returns: pegs and blocs, the common factor, risk classes, regimes and forecasts."""
