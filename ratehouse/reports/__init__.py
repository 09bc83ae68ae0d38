"""Exchange rate reports for analysts: dashboards, period aggregates, conversions, risk and correlation."""
