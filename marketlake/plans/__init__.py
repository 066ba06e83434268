"""Query plans: analytics over the warehouse, landing reports, loads and display reports."""
