"""Data quality checks: rule types, the check suite, reporting and additional audits."""
