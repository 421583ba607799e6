"""Multi-operator plans: batch settlement schedules and reports."""
