"""DataFrame operators: cleaning, behavior, indicators, reminders, decisions, reports and checks."""
